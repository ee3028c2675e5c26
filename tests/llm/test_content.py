"""Personal data, toxicity, vectors and tool calls on made-up rows."""

from __future__ import annotations

import numpy as np

from memberlens.llm import personal_data, tool_calls, toxicity, vector_dedup


def test_known_spans_by_kind(spark):
    # Made-up identifiers: test card numbers, documentation addresses, and near misses.
    rows = {
        1: ("mail a.b+c@x-y.example.org. and @no.example", "email:5:26"),
        2: ("a@b.co_x@y.zz", "email:0:6,email:6:13"),
        3: ("ü 192.0.2.1 and 1.2.3.256 and 1.2.3.4.5", "ip:2:11,ip:30:37"),
        4: ("4111-1111 1111 1111 or 4111111111111112", "card:0:19"),
        5: ("+1 (555) 010-9999 +12", "phone:0:17"),
        6: (None, ""), 7: ("", ""), 8: ("9" * 30_000, ""),
    }
    documents = spark.createDataFrame([(n, text, "x") for n, (text, _) in rows.items()], "doc_id long, text string, spans string")
    found = {r.doc_id: r.spans for r in personal_data.span_report(documents).collect()}
    assert found == {n: spans for n, (_, spans) in rows.items()}


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up member ids that stand where e-mail addresses usually do.
    rows = [(n, f"the member id is user{n}@mail.example now") for n in range(30)]
    rows += [(100 + n, f"the member id is M-{n:04d}, thanks") for n in range(3)] + [(200, "order id M-0001 of the day")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.span_report(documents).collect()}
    assert found[100] == "email:17:23" and found[200] == ""
    redacted = {r.doc_id: r.text for r in personal_data.redact(documents).collect()}
    assert redacted[100] == "the member id is <EMAIL>, thanks" and redacted[200] == rows[-1][1]


def test_discovered_identifiers_reveal_further_patterns(spark):
    # Made-up member ids: known from one context, they make another one telling, which alone reveals M-9999.
    rows = [f"the member id is user{n}@mail.example now" for n in range(30)]
    rows += [f"the member id is M-{n:04d}, thanks" for n in range(6)]
    rows += [f"we wrote to holder M-{n:04d}. bye" for n in range(6)]
    rows += ["we wrote to holder M-9999. bye", "we wrote to nobody M-9998. bye"]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    redacted = [r.text for r in personal_data.redact(documents).orderBy("doc_id").collect()]
    assert redacted[-2:] == ["we wrote to holder <EMAIL>. bye", rows[-1]]


def test_context_is_found_behind_long_words_and_spaces():
    near = personal_data._context_before("one two a@b.c", 8)
    assert near is not None and personal_data._context_before(f"one two{' ' * 5000}a@b.c", 5007) == near
    far = f"one {'x' * 3000} "
    assert personal_data._context_before(far, len(far)) == personal_data._context_before("zero " + far, len(far) + 5)
    assert personal_data._context_before("two a@b.c", 4) is None and personal_data._context_before("one two(a@b.c", 8) is None


def test_contexts_reveal_numbers_written_in_groups(spark):
    # Made-up phone numbers and test card numbers, well-formed ones first, then some of unknown form.
    cards = ["4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "5105 1051 0510 5100", "4222 2222 2222 2220"]
    texts = [f"please call me +1 (974) 555-{3000 + n} today" for n in range(20)] + [f"my card number {card} please" for card in cards * 2]
    unknown = {
        "please call me 555 010 9999 today": "please call me <PHONE> today",
        "please call me (555) 010-9998. 12 of us wait": "please call me <PHONE>. 12 of us wait",
        "please call me (555 010 9997) or 2nd": "please call me (<PHONE>) or 2nd",
        "my card number 4111 1111 1111 1112, 3 times": "my card number <CARD>, 3 times",
        "please call him 555 010 9999 today": "please call him 555 010 9999 today",
    }
    documents = spark.createDataFrame(list(enumerate([*texts, *unknown])), "doc_id long, text string")
    redacted = [r.text for r in personal_data.redact(documents).orderBy("doc_id").collect()]
    assert redacted[len(texts) :] == list(unknown.values())
    assert set(redacted[: len(texts)]) == {"please call me <PHONE> today", "my card number <CARD> please"}


def test_toxicity_is_learned_from_positives_and_unlabelled_text(spark):
    # Made-up vocabulary; "grumbol" and "vexit..." stand for insults.
    draw = np.random.default_rng(3)
    words = np.array([f"word{n}" for n in range(300)])
    rows, labels = [], []
    for n in range(1500):
        text = list(draw.choice(words, 40))
        toxic = n % 8 == 0
        if toxic:
            text[5:7] = ["grumbol", f"vexit{draw.integers(1e6)}"]
        rows.append((n, " ".join(text)))
        labels.append((n, int(toxic) if n % 2 == 0 else None))
    documents = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id long, text string")
    model = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score_documents(documents, model).collect()}
    held = [n for n in range(1500) if found[n].held_out]
    assert 250 < len(held) < 500
    right = [found[n].predicted == (n % 8 == 0) for n in held]
    assert np.mean(right) > 0.98 and found[9000].score == found[9001].score < 0.3
    empty = toxicity.train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(documents, empty).where("predicted = 1").count() == 0


def test_vector_links_equal_a_full_comparison(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(150, 16))
    close = base[2] + 1e-3 * draw.normal(size=(400, 16))  # so many partners that their shards are compared in full
    vectors = np.concatenate([base, base[:50] + 0.05 * draw.normal(size=(50, 16)), np.repeat(base[:1], 40, axis=0), close]).astype(np.float32)
    rows = [(n, [float(x) for x in v], n % 2 if n < 150 else (n - 150) % 2 if n < 200 else 0) for n, v in enumerate(vectors)]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(1000 + n, v, 0) for n, v in enumerate(bad)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(frame, shard_rows=200).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(vectors)]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert [found[n].n_links for n in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert found[239].component_id == 0 and not found[239].kept
    assert all(r.kept and r.n_links == 0 for n, r in found.items() if n >= 1000)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # A made-up conversation: the second call needs the first, the third and fourth each other.
    calls = [("b", "sum", '{"y":2, "x":"$a"}'), ("a", "sum", '{"x":1,"y":1.5}'), ("c", "sum", '{"x":"$d"}'), ("d", "none", '{"x":"$c"}')]
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, calls, None),
        (1, 2, "tool", "2.5", None, "a"),
        (1, 3, "tool", "again", None, "a"),
        (1, 4, "tool", "lost", None, "z"),
        (None, None, None, None, None, None),
    ]
    schema = "conv_id long, turn int, role string, text string, calls array<struct<id string, name string, arguments string>>, call_id string"
    tools = spark.createDataFrame([("sum", "x", "number", True), ("sum", "y", "number", True)], "tool string, name string, type string, required boolean")
    out = tool_calls.format_conversations(spark.createDataFrame(rows, schema), tools)
    found = out.where("conv_id = 1").orderBy("turn", "depth", "place", "part").collect()
    steps = {(r.kind, r.id, r.json): r.problems for r in found}
    assert steps["call", "a", '{"arguments":{"x":1,"y":1.5},"id":"a","name":"sum","type":"call"}'] == []
    problems = {r.id: r.problems for r in found if r.kind == "call"}
    assert problems["b"] == ["x is not number", "no result"]
    assert problems["c"] == ["missing y", "x is not number", "circular reference", "no result"]
    assert problems["d"][0] == "unknown tool"
    order = [(r.kind, r.id) for r in found]
    assert order.index(("call", "a")) + 1 == order.index(("result", "a")) < order.index(("call", "b"))
    assert sorted(r.problems[0] for r in found if r.kind == "result" and r.problems) == ["no call", "repeated result"]
    assert out.count() == 3 + len(calls) + 3  # messages, calls and results


def test_repeated_identifiers_and_results_are_kept_once_each(spark):
    # Made-up turns: two calls with one identifier, three results for it of which two are equal, and broken arguments.
    calls = [("a", "sum", '{"x":1'), ("a", "sum", '{"x":2}'), ("b", "sum", None), (None, "sum", "{}")]
    rows = [(1, 1, "assistant", None, calls, None), *[(1, 2, "tool", text, None, "a") for text in ("7", "7", "8")], (1, 3, "tool", "9", None, None)]
    schema = "conv_id long, turn int, role string, text string, calls array<struct<id string, name string, arguments string>>, call_id string"
    tools = spark.createDataFrame([("sum", "x", "number", False)], "tool string, name string, type string, required boolean")
    found = tool_calls.format_conversations(spark.createDataFrame(rows, schema).repartition(3), tools).collect()
    said = sorted((r.kind, r.id or "", r.json, "; ".join(r.problems)) for r in found if r.kind != "message")
    call = lambda arguments, id_: f'{{"arguments":{arguments},{id_}"name":"sum","type":"call"}}'
    assert said == sorted([
        ("call", "a", call('"{\\"x\\":1"', '"id":"a",'), "arguments are not an object"),
        ("call", "a", call('{"x":2}', '"id":"a",'), "repeated identifier"),
        ("call", "b", '{"id":"b","name":"sum","type":"call"}', "arguments are not an object; no result"),
        ("call", "", '{"arguments":{},"name":"sum","type":"call"}', "no result"),
        ("result", "a", '{"content":"7","id":"a","type":"result"}', ""),
        ("result", "a", '{"content":"7","id":"a","type":"result"}', "repeated result"),
        ("result", "a", '{"content":"8","id":"a","type":"result"}', "repeated result"),
        ("result", "", '{"content":"9","type":"result"}', "no call"),
    ])
