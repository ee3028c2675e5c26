"""Expected-result SQL (DuckDB dialect) stating what the table jobs in :mod:`memberlens.plans.jobs` return.

Each statement runs over views named ``members`` and ``birthdays`` and is
written independently of the Spark plans (window functions instead of joins,
list functions instead of regex splits), so that comparing the two checks the
jobs. Birthday statements use the jobs' default as-of dates.
"""

# Derived keys shared by several statements: the class C first octet and the /24 network.
_MEMBER_KEYS = r"""
WITH parsed AS (
  SELECT *,
    regexp_full_match(ipAddress, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AS ok,
    TRY_CAST(split_part(ipAddress, '.', 1) AS INTEGER) AS o1,
    TRY_CAST(split_part(ipAddress, '.', 2) AS INTEGER) AS o2,
    TRY_CAST(split_part(ipAddress, '.', 3) AS INTEGER) AS o3
  FROM members
), keyed AS (
  SELECT email, numPosts, yearSignup, referred, ipAddress,
    CASE WHEN ok AND o1 BETWEEN 192 AND 223 THEN o1 END AS class_c_octet,
    CASE WHEN ok AND o1 <= 255 AND o2 <= 255 AND o3 <= 255
         THEN CAST(o1 AS VARCHAR) || '.' || CAST(o2 AS VARCHAR) || '.' || CAST(o3 AS VARCHAR) END AS prefix24
  FROM parsed
)
"""

HIGH_POSTER_FLAG_SQL = """
SELECT *, coalesce(numPosts >= 20, false) AS high_posts FROM members
"""

REFERRAL_COUNT_SQL = """
SELECT *,
  CAST(CASE WHEN referred IS NULL OR trim(referred, ' ') = '' THEN 0
            ELSE length(referred) - length(replace(referred, '|', '')) + 1 END AS INTEGER) AS n_referred
FROM members
"""

CLASS_C_KEY_SQL = _MEMBER_KEYS + """
SELECT email, numPosts, yearSignup, referred, ipAddress, class_c_octet FROM keyed
"""

PREFIX24_KEY_SQL = _MEMBER_KEYS + """
SELECT email, numPosts, yearSignup, referred, ipAddress, prefix24 FROM keyed
"""

CLASS_C_FREQUENCY_SQL = _MEMBER_KEYS + """
SELECT email, numPosts, yearSignup, referred, ipAddress,
  CAST(CASE WHEN class_c_octet IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY class_c_octet) END AS BIGINT) AS freqIPv4CFirst
FROM keyed
"""

PREFIX24_FREQUENCY_SQL = _MEMBER_KEYS + """
SELECT email, numPosts, yearSignup, referred, ipAddress,
  CAST(CASE WHEN prefix24 IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY prefix24) END AS BIGINT) AS freqIPv4First3Octets
FROM keyed
"""

CLASS_C_COUNTS_SQL = _MEMBER_KEYS + """
SELECT class_c_octet, CAST(count(*) AS BIGINT) AS freq FROM keyed
WHERE class_c_octet IS NOT NULL GROUP BY class_c_octet
"""

PREFIX24_COUNTS_SQL = _MEMBER_KEYS + """
SELECT prefix24, CAST(count(*) AS BIGINT) AS freq FROM keyed
WHERE prefix24 IS NOT NULL GROUP BY prefix24
"""

SIGNUP_YEAR_COUNTS_SQL = """
SELECT yearSignup, CAST(count(*) AS BIGINT) AS signups FROM members GROUP BY yearSignup
"""

PEAK_SIGNUP_YEARS_SQL = """
WITH c AS (SELECT yearSignup, count(*) AS n FROM members GROUP BY yearSignup)
SELECT yearSignup, CAST(n AS BIGINT) AS signups FROM c
WHERE yearSignup IS NOT NULL AND n = (SELECT max(n) FROM c)
"""

PEAK_SIGNUP_YEAR_FLAG_SQL = """
WITH c AS (SELECT yearSignup, count(*) AS n FROM members GROUP BY yearSignup),
peaks AS (SELECT yearSignup FROM c WHERE yearSignup IS NOT NULL AND n = (SELECT max(n) FROM c))
SELECT m.*, coalesce(m.yearSignup IN (SELECT yearSignup FROM peaks), false) AS maxYearSignup
FROM members m
"""

POSTS_BY_PROVIDER_SQL = """
SELECT CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') = 0 THEN ''
            ELSE split_part(email, '@', 2) END AS provider,
  CAST(sum(numPosts) AS BIGINT) AS totalPosts
FROM members GROUP BY 1
"""

# Every member row, repeats kept, under the five declared columns: what the
# conform step, a stored users table and a Parquet round trip all return.
PROVIDER_POST_SHARE_SQL = """
WITH p AS (
  SELECT CASE WHEN email IS NULL THEN NULL
              WHEN strpos(email, '@') = 0 THEN ''
              ELSE split_part(email, '@', 2) END AS provider,
    CAST(count(*) AS BIGINT) AS members, CAST(sum(numPosts) AS BIGINT) AS totalPosts
  FROM members GROUP BY 1
)
SELECT provider, members, totalPosts,
  CASE WHEN (SELECT sum(totalPosts) FROM p) <> 0
       THEN CAST(totalPosts AS DOUBLE) / (SELECT sum(totalPosts) FROM p) END AS post_share
FROM p
"""

MEMBER_ROWS_SQL = """
SELECT email, numPosts, yearSignup, referred, ipAddress FROM members
"""

ENRICH_MEMBERS_SQL = _MEMBER_KEYS + """
, years AS (SELECT yearSignup, count(*) AS n FROM members GROUP BY yearSignup),
peaks AS (SELECT yearSignup FROM years WHERE yearSignup IS NOT NULL AND n = (SELECT max(n) FROM years))
SELECT email, numPosts, yearSignup, referred, ipAddress,
  coalesce(numPosts >= 10000, false) AS high_posts,
  coalesce(yearSignup IN (SELECT yearSignup FROM peaks), false) AS maxYearSignup,
  CAST(CASE WHEN referred IS NULL OR trim(referred, ' ') = '' THEN 0
            ELSE length(referred) - length(replace(referred, '|', '')) + 1 END AS INTEGER) AS n_referred,
  CAST(CASE WHEN class_c_octet IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY class_c_octet) END AS BIGINT) AS freqIPv4CFirst,
  CAST(CASE WHEN prefix24 IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY prefix24) END AS BIGINT) AS freqIPv4First3Octets
FROM keyed
"""

# Birthday month-day and age as of a date, over the birthdays view.
_BIRTHDAY_KEYS = r"""
WITH parts AS (
  SELECT id, birth_date, string_split(birth_date, '-') AS p,
    regexp_extract(birth_date, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})([ T]|$)', ['y', 'm', 'd', 'rest']) AS ymd
  FROM {source}
), dated AS (
  SELECT id, birth_date,
    CASE WHEN len(p) >= 3 THEN p[2] || '-' || p[3] END AS month_day,
    CASE WHEN birth_date SIMILAR TO '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?$'
         THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(ymd.y AS INTEGER), TRY_CAST(ymd.m AS INTEGER),
                              TRY_CAST(ymd.d AS INTEGER)) AS DATE) END AS born
  FROM parts
), aged AS (
  SELECT *,
    CAST(trunc((DATE '{as_of}' - born) * 4 / 1461.0) AS INTEGER) AS age,
    CAST(trunc((DATE '{horizon}' - born) * 4 / 1461.0) AS INTEGER) AS horizon_age
  FROM dated
)
"""


def birthday_sql(body: str, as_of: str = "2024-06-15", horizon: str = "2025-05-15",
                 source: str = "birthdays") -> str:
    """``body`` over relation ``aged`` (id, birth_date, month_day, born, age, horizon_age) built from ``source``."""
    return _BIRTHDAY_KEYS.format(as_of=as_of, horizon=horizon, source=source) + body


BIRTHDAY_MONTH_DAY_SQL = birthday_sql("SELECT id, birth_date, month_day FROM aged")

AGE_AT_DATE_SQL = birthday_sql("SELECT id, birth_date, age FROM aged")

UPCOMING_BIRTHDAYS_SQL = birthday_sql(
    "SELECT id, birth_date, month_day FROM aged WHERE age <> horizon_age ORDER BY month_day, id NULLS FIRST, birth_date"
)

# As of the last day of April the eleven-month horizon is the last day of March.
UPCOMING_BIRTHDAYS_MONTH_END_SQL = birthday_sql(
    "SELECT id, birth_date, month_day FROM aged WHERE age <> horizon_age ORDER BY month_day, id NULLS FIRST, birth_date",
    as_of="2024-04-30",
    horizon="2025-03-31",
)

UPCOMING_BIRTHDAYS_BY_MONTH_SQL = birthday_sql(
    "SELECT CAST(CASE WHEN month(born) > 6 OR (month(born) = 6 AND day(born) >= 15) THEN 2024 ELSE 2025 END "
    "AS INTEGER) AS year, CAST(month(born) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS births "
    "FROM aged WHERE age <> horizon_age GROUP BY 1, 2 ORDER BY 1, 2"
)

BIRTHDAY_MONTH_DAY_COUNTS_SQL = birthday_sql(
    "SELECT month_day, CAST(count(*) AS BIGINT) AS birth_freq FROM aged "
    "WHERE month_day IS NOT NULL GROUP BY month_day"
)

TOP_BIRTHDAYS_SQL = birthday_sql(
    "SELECT month_day, CAST(count(*) AS BIGINT) AS birth_freq FROM aged "
    "WHERE month_day IS NOT NULL GROUP BY month_day ORDER BY birth_freq DESC, month_day LIMIT 3"
)

RAREST_UPCOMING_BIRTHDAYS_SQL = birthday_sql(
    "SELECT month_day, CAST(count(*) AS BIGINT) AS birth_freq FROM aged WHERE age <> horizon_age "
    "GROUP BY month_day ORDER BY birth_freq, month_day LIMIT 3"
)

# The three reports as one labelled relation over ``aged``.
BIRTHDAY_REPORTS_BODY = """
SELECT * FROM (
  SELECT 'top_birthdays' AS report, CAST(NULL AS INTEGER) AS id, CAST(NULL AS VARCHAR) AS birth_date,
    month_day, CAST(count(*) AS BIGINT) AS birth_freq
  FROM aged WHERE month_day IS NOT NULL GROUP BY month_day ORDER BY birth_freq DESC, month_day LIMIT 3)
UNION ALL
SELECT 'upcoming_birthdays', id, birth_date, month_day, CAST(NULL AS BIGINT) FROM aged WHERE age <> horizon_age
UNION ALL
SELECT * FROM (
  SELECT 'rarest_upcoming_birthdays', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), month_day,
    CAST(count(*) AS BIGINT) AS birth_freq
  FROM aged WHERE age <> horizon_age GROUP BY month_day ORDER BY birth_freq, month_day LIMIT 3)
"""

BIRTHDAY_REPORT_TABLE_SQL = birthday_sql(BIRTHDAY_REPORTS_BODY)

SIGNUP_COHORT_ACTIVITY_SQL = """
SELECT yearSignup, count(*) AS members, CAST(sum(numPosts) AS BIGINT) AS totalPosts, avg(numPosts) AS avgPosts,
  avg(CASE WHEN numPosts >= 20 THEN 1.0 ELSE 0.0 END) AS highPosterShare
FROM members GROUP BY yearSignup
"""

EMAIL_CONFLICTS_SQL = """
SELECT email, count(*) AS n_rows,
  count(DISTINCT {'p': numPosts, 'y': yearSignup, 'r': referred, 'i': ipAddress}) AS n_variants
FROM members WHERE email IS NOT NULL GROUP BY email HAVING n_variants > 1
"""

REFERRER_ACTIVITY_SQL = _MEMBER_KEYS + """
, entries AS (
  SELECT row_no, email, numPosts, prefix24, trim(unnest(string_split(referred, '|')), ' ') AS referrer
  FROM (SELECT *, row_number() OVER () AS row_no FROM keyed)
)
SELECT referrer, count(DISTINCT row_no) AS referrals, count(DISTINCT email) AS members,
  count(DISTINCT email) FILTER (numPosts >= 20) AS high_posters, count(DISTINCT prefix24) AS networks
FROM entries WHERE regexp_full_match(referrer, 'm[0-9]+') GROUP BY referrer
"""

HEAVY_NETWORKS_SQL = _MEMBER_KEYS + """
, counts AS (
  SELECT prefix24, count(*) AS n, split_part(prefix24, '.', 1) AS a, split_part(prefix24, '.', 2) AS b
  FROM keyed WHERE prefix24 IS NOT NULL GROUP BY prefix24
), total AS (SELECT count(*) AS n FROM members),
narrow AS (SELECT *, n * 100 > (SELECT n FROM total) AS heavy FROM counts),
middle AS (
  SELECT a, b, coalesce(sum(n) FILTER (NOT heavy), 0) AS own, sum(n) AS every,
    coalesce(sum(n) FILTER (NOT heavy), 0) * 100 > (SELECT n FROM total) AS heavy
  FROM narrow GROUP BY a, b
), wide AS (
  SELECT a, coalesce(sum(own) FILTER (NOT heavy), 0) AS own, sum(every) AS every FROM middle GROUP BY a
)
SELECT prefix24 || '.0/24' AS network, CAST(n AS BIGINT) AS own_members, CAST(n AS BIGINT) AS all_members FROM narrow WHERE heavy
UNION ALL SELECT a || '.' || b || '.0.0/16', CAST(own AS BIGINT), CAST(every AS BIGINT) FROM middle WHERE heavy
UNION ALL SELECT a || '.0.0.0/8', CAST(own AS BIGINT), CAST(every AS BIGINT) FROM wide WHERE own * 100 > (SELECT n FROM total)
"""

# Distinct (referrer, email) pairs over the members view.
_REFERRALS = """
WITH referrals AS (
  SELECT DISTINCT referrer, email
  FROM (SELECT email, trim(unnest(string_split(referred, '|')), ' ') AS referrer FROM members WHERE email <> '')
  WHERE regexp_full_match(referrer, 'm[0-9]+')
)
"""

TOP_REFERRER_OVERLAP_SQL = _REFERRALS + """
, top AS (SELECT referrer, count(*) AS n FROM referrals GROUP BY referrer ORDER BY n DESC, referrer LIMIT 100)
SELECT a.referrer AS referrer_a, b.referrer AS referrer_b, any_value(ta.n) AS members_a, any_value(tb.n) AS members_b, count(*) AS shared
FROM referrals a JOIN referrals b ON a.email = b.email AND a.referrer < b.referrer
JOIN top ta ON ta.referrer = a.referrer JOIN top tb ON tb.referrer = b.referrer
GROUP BY a.referrer, b.referrer
"""

MEMBERS_RELEASE_SQL = _MEMBER_KEYS + """
, r AS (
  SELECT yearSignup, email, numPosts >= 20 AS high, prefix24 || '.0/24' AS narrow,
    split_part(prefix24, '.', 1) || '.' || split_part(prefix24, '.', 2) || '.0.0/16' AS middle,
    split_part(prefix24, '.', 1) || '.0.0.0/8' AS wide
  FROM keyed WHERE email IS NOT NULL
), p1 AS (
  SELECT yearSignup, narrow AS network, count(DISTINCT email) AS members, count(DISTINCT email) FILTER (high) AS high_posters
  FROM r WHERE narrow IS NOT NULL GROUP BY 1, 2 HAVING members >= 20
), r1 AS (SELECT * FROM r WHERE NOT EXISTS (FROM p1 WHERE network = narrow AND p1.yearSignup IS NOT DISTINCT FROM r.yearSignup)),
p2 AS (
  SELECT yearSignup, middle AS network, count(DISTINCT email) AS members, count(DISTINCT email) FILTER (high) AS high_posters
  FROM r1 WHERE middle IS NOT NULL GROUP BY 1, 2 HAVING members >= 20
), r2 AS (SELECT * FROM r1 WHERE NOT EXISTS (FROM p2 WHERE network = middle AND p2.yearSignup IS NOT DISTINCT FROM r1.yearSignup)),
p3 AS (
  SELECT yearSignup, wide AS network, count(DISTINCT email) AS members, count(DISTINCT email) FILTER (high) AS high_posters
  FROM r2 WHERE wide IS NOT NULL GROUP BY 1, 2 HAVING members >= 20
), r3 AS (SELECT * FROM r2 WHERE NOT EXISTS (FROM p3 WHERE network = wide AND p3.yearSignup IS NOT DISTINCT FROM r2.yearSignup))
FROM p1 UNION ALL FROM p2 UNION ALL FROM p3 UNION ALL
SELECT yearSignup, '*', count(DISTINCT email) AS members, count(DISTINCT email) FILTER (high)
FROM r3 GROUP BY yearSignup HAVING count(DISTINCT email) >= 20
"""

DELIVERY_GAPS_SQL = """
WITH files AS (
  SELECT feed, file, min(arrived_at) AS came, count(*) AS lines
  FROM (SELECT 'member_lines' AS feed, file, arrived_at FROM member_lines
    UNION ALL SELECT 'member_update_lines', file, arrived_at FROM member_update_lines
    UNION ALL SELECT 'birthday_lines', file, arrived_at FROM birthday_lines)
  GROUP BY feed, file
), marked AS (
  SELECT *, coalesce(came > lag(came) OVER (PARTITION BY feed ORDER BY came) + INTERVAL 12 HOUR, true) AS new FROM files
), numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY feed ORDER BY came) AS burst FROM marked),
bursts AS (
  SELECT feed, burst, min(came) AS started_at, max(came) AS ended_at, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines
  FROM numbered GROUP BY feed, burst
)
SELECT feed, started_at, ended_at, files, lines, lag(ended_at) OVER (PARTITION BY feed ORDER BY burst) AS silent_since FROM bursts
"""
