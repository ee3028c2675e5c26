"""Member flags and counts: post threshold, referrals, sign-up peaks, provider totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.text import count_char
from memberlens.operators.frequency import fresh_name, key_counts

DEFAULT_MIN_POSTS = 20


def high_poster_flag(df: DataFrame, threshold: int = DEFAULT_MIN_POSTS, *, posts: str = "numPosts",
                     out: str = "high_posts") -> DataFrame:
    """Append ``high_posts``: the post count is at least ``threshold``; NULL gives false."""
    return df.withColumn(out, F.coalesce(F.col(posts) >= F.lit(threshold), F.lit(False)))


def referral_count(df: DataFrame, *, referred: str = "referred", sep: str = "|",
                   out: str = "n_referred") -> DataFrame:
    """Append ``n_referred``: separator count plus one; 0 when NULL, empty or only spaces.

    Entries are not parsed, trimmed or deduplicated, so ``a||b`` gives 3 and a
    lone tab gives 1 (only U+0020 counts as blank). Counting characters avoids
    materialising arrays for lists with thousands of entries.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    c = F.col(referred)
    blank = c.isNull() | (F.trim(c) == "")
    return df.withColumn(out, F.when(blank, F.lit(0)).otherwise(count_char(c, sep) + 1).cast("int"))


def signup_year_counts(df: DataFrame, *, year: str = "yearSignup", out: str = "signups") -> DataFrame:
    """``(yearSignup, signups)``: rows per sign-up year, NULL years as one group."""
    return key_counts(df, F.col(year), year, out, drop_null=False)


def peak_signup_years(df: DataFrame, *, year: str = "yearSignup", out: str = "signups",
                      counts: DataFrame | None = None) -> DataFrame:
    """Every non-NULL year tied for the most sign-ups, with its count.

    The NULL group competes for the maximum but is never returned, so when it
    alone is the largest the result is empty, as it is for empty input. The
    plan stays lazy: the one-row maximum is broadcast into a join with the
    per-year counts. ``counts`` gives those where they are known already.
    """
    counts = signup_year_counts(df, year=year, out=out) if counts is None else counts
    top = fresh_name(counts, "top")
    best = counts.agg(F.max(out).alias(top))
    return (
        counts.join(F.broadcast(best), F.col(out) == F.col(top), "inner")
        .where(F.col(year).isNotNull())
        .select(year, out)
    )


def peak_signup_year_flag(df: DataFrame, *, year: str = "yearSignup", out: str = "maxYearSignup",
                          counts: DataFrame | None = None) -> DataFrame:
    """Append ``maxYearSignup``: the row's year is one of the peak years; NULL gives false.

    The peak years are a scalar subquery: one array, of a single year unless
    years tie. Member rows are therefore never joined or shuffled, and nothing
    runs before the result is asked for.
    """
    peaks = peak_signup_years(df, year=year, counts=counts).agg(F.collect_list(year)).scalar()
    return df.withColumn(out, F.coalesce(F.array_contains(peaks, F.col(year)), F.lit(False)))


def email_provider(email: str = "email"):
    """Text after the e-mail's first ``@`` up to the next ``@``; ``''`` without ``@``."""
    return F.split_part(F.col(email), F.lit("@"), F.lit(2))


def posts_by_provider(df: DataFrame, *, provider: str | None = None, email: str = "email",
                      posts: str = "numPosts") -> DataFrame:
    """``(provider, totalPosts)``: total posts per provider, NULL posts ignored.

    ``provider`` names an existing provider column; by default the provider is
    the e-mail's domain, exactly as stored. NULL and ``''`` are providers of
    their own; a provider whose posts are all NULL totals NULL.
    """
    key = F.col(provider) if provider else email_provider(email)
    return df.groupBy(key.alias("provider")).agg(F.sum(F.col(posts)).cast("long").alias("totalPosts"))


def provider_post_share(df: DataFrame, *, email: str = "email", posts: str = "numPosts") -> DataFrame:
    """``(provider, members, totalPosts, post_share)`` per e-mail provider.

    ``members`` counts rows (repeats included), ``totalPosts`` sums non-NULL
    posts (NULL when all are NULL) and ``post_share`` is ``totalPosts`` over
    the posts of all members (NULL when there are none). Providers are grouped
    as in :func:`posts_by_provider`; a dominant provider costs one partial row
    per task. The grand total is a scalar subquery over one column, so no join
    is needed.
    """
    grand = df.agg(F.sum(F.col(posts)).cast("long").alias("all_posts")).scalar()
    per_provider = df.groupBy(email_provider(email).alias("provider")).agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.col(posts)).cast("long").alias("totalPosts")
    )
    share = F.col("totalPosts") / F.nullif(grand, F.lit(0))
    return per_provider.select("provider", "members", "totalPosts", share.alias("post_share"))


def signup_cohort_activity(df: DataFrame, threshold: int = DEFAULT_MIN_POSTS) -> DataFrame:
    """``(yearSignup, members, totalPosts, avgPosts, highPosterShare)`` per sign-up year, NULL years as one.

    ``members`` counts rows. NULL posts count in ``members`` and, as not high,
    in ``highPosterShare``, but not in the total and the average, which are
    NULL for a year without any known post count.
    """
    total = F.sum("numPosts")
    high = F.count(F.when(F.col("numPosts") >= threshold, 1))
    return df.groupBy("yearSignup").agg(
        F.count(F.lit(1)).alias("members"),
        total.alias("totalPosts"),
        (total / F.nullif(F.count("numPosts"), F.lit(0))).alias("avgPosts"),
        (high / F.count(F.lit(1))).alias("highPosterShare"),
    )


def email_conflicts(df: DataFrame) -> DataFrame:
    """``(email, n_rows, n_variants)`` for each e-mail delivered with different values.

    A variant is a distinct combination of the other columns, NULLs being
    equal. Exact copies are merged first, so a much repeated row costs one
    partial row per task.
    """
    variants = df.where(F.col("email").isNotNull()).groupBy("email", "numPosts", "yearSignup", "referred", "ipAddress").count()
    per_email = variants.groupBy("email").agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
    return per_email.where("n_variants > 1")


# Items kept per sketch level: ranks are off by less than 0.1% of the rows, and years of fewer rows are exact.
SKETCH_ITEMS = 8000


def post_sketches(df: DataFrame) -> DataFrame:
    """``(yearSignup, n_posts, sketch)``: the posts of each sign-up year as a KLL quantile sketch.

    Sketches of several deliveries can be stored and merged (``kll_merge_agg_bigint``).
    ``n_posts`` counts the rows with a post count.
    """
    sketch = F.expr(f"kll_sketch_agg_bigint(CAST(numPosts AS BIGINT), {SKETCH_ITEMS})")
    return df.groupBy("yearSignup").agg(F.count("numPosts").alias("n_posts"), sketch.alias("sketch"))


def signup_year_post_percentiles(df: DataFrame) -> DataFrame:
    """``(yearSignup, n_posts, p50, p90, p99)``: estimated percentiles of posts per sign-up year.

    Each estimate is a post count of that year. Years without any have NULL
    percentiles; a NULL year is a group of its own.
    """
    ranks = F.expr("CASE WHEN n_posts > 0 THEN kll_sketch_get_quantile_bigint(sketch, array(0.5D, 0.9D, 0.99D)) END")
    found = post_sketches(df).select("yearSignup", "n_posts", ranks.alias("found"))
    return found.select("yearSignup", "n_posts", *(F.col("found")[at].cast("int").alias(name) for at, name in enumerate(("p50", "p90", "p99"))))
