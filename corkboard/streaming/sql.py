"""DuckDB reference queries for each streaming job's result once all of its input is consumed."""

from __future__ import annotations

from corkboard.audience.sql import CLICKS
from corkboard.operators.sql import (
    KINDS,
    PINS,
    RAW_KEYS,
    age_group,
    cleaned,
    union_all_kinds,
    parse_timestamp,
    json_number,
    filter_non_null_keys,
    stream_records,
    streamed,
    truncate_and_cast,
    with_json_object,
)
from corkboard.plans.sql import analysis_report

_CLEANED_TABLES = {kind: cleaned(kind, streamed(kind)) for kind in KINDS}
_PINS, _GEOS, _USERS = (filter_non_null_keys(_CLEANED_TABLES[kind]) for kind in KINDS)
_PIN_RECORDS, _GEO_RECORDS, _USER_RECORDS = map(stream_records, KINDS)
_CONVERTED_COLUMNS = {
    "pin": "follower_count",
    "geo": '"timestamp"',
    "user": "date_joined",
}

STREAM_CLEAN_PIN = f"SELECT * FROM {_CLEANED_TABLES['pin']}"
STREAM_CLEAN_GEO = f"SELECT * FROM {_CLEANED_TABLES['geo']}"
STREAM_CLEAN_USER = f"SELECT * FROM {_CLEANED_TABLES['user']}"

STREAM_INGEST_ALL = union_all_kinds(lambda kind: f"""
    SELECT 'acct01_{kind}_table' AS table_name, 'query_acct01_{kind}_table' AS query_name, count(*) AS stored_rows,
           count(*) - count(ind) AS keyless_rows, min(ind) AS min_ind, max(ind) AS max_ind,
           count({_CONVERTED_COLUMNS[kind]}) FILTER (ind IS NOT NULL) AS converted_rows
    FROM {_CLEANED_TABLES[kind]}""")

_USERS_WITH_INTEGER_AGES = f"(SELECT * REPLACE ({truncate_and_cast('age', 'BIGINT')} AS age) FROM {streamed('user')})"

STREAM_ANALYSIS_REPORT = analysis_report(
    {"pin": streamed("pin"), "geo": streamed("geo"), "user": _USERS_WITH_INTEGER_AGES}
)

_RUN_NO = "CASE WHEN arrived_at < TIMESTAMP '2023-11-10' THEN 1 ELSE 2 END AS run_no"

STREAM_RESUME_AFTER_STOP = f"""
WITH earliest AS (SELECT DISTINCT ON (ind) * FROM {streamed("geo")} ORDER BY arrived_at)
SELECT * FROM {cleaned("geo", "earliest", _RUN_NO)}"""

STREAM_RESET_AND_REPLAY = f"SELECT *, 2 AS load_no FROM {_CLEANED_TABLES['user']}"

LOCATIONS_WITH_MAX_COPIES = f"""
SELECT * FROM {_GEOS} JOIN (
    SELECT ind, 1 + date_sub('hour', min(arrived_at), max(arrived_at)) AS copies FROM {_GEO_RECORDS} GROUP BY ind
) USING (ind)"""


def _feed_health_sql(kind: str) -> str:
    is_late = (
        f"""arrived_at > {parse_timestamp('"timestamp"')} + INTERVAL 1 HOUR"""
        if kind == "geo"
        else "false"
    )
    return f"""
    SELECT '{kind}' AS stream_name, date_trunc('hour', arrived_at) AS hour_start, count(*) AS records,
           coalesce(sum(octet_length(data)), 0)::BIGINT AS payload_bytes, count(*) - count(doc) AS not_json,
           count(doc) - count({RAW_KEYS[kind]}) AS no_key, count({RAW_KEYS[kind]}) FILTER ({is_late}) AS late_records
    FROM {streamed(kind)} GROUP BY hour_start"""


STREAM_FEED_HEALTH = union_all_kinds(_feed_health_sql)


def _interval_join_condition(alias: str) -> str:
    return f"{alias}.ind = p.ind AND abs(epoch_us({alias}.arrived_at) - epoch_us(p.arrived_at)) <= 3600000000"


STREAM_ASSEMBLE_POSTS = f"""
SELECT DISTINCT ON (p.ind) p.ind, poster_name, category, follower_count, country, coordinates, "timestamp",
       user_name, age, date_joined
FROM {_PIN_RECORDS} p JOIN {_GEO_RECORDS} g ON {_interval_join_condition("g")} JOIN {_USER_RECORDS} u ON {_interval_join_condition("u")}"""

STREAM_INCOMPLETE_POSTS = f"""
SELECT * FROM (
    SELECT sequence_number, ind, arrived_at,
           NOT EXISTS (SELECT 1 FROM {_GEO_RECORDS} g WHERE {_interval_join_condition("g")}) AS missing_geo,
           NOT EXISTS (SELECT 1 FROM {_USER_RECORDS} u WHERE {_interval_join_condition("u")}) AS missing_user
    FROM {_PIN_RECORDS} p)
WHERE missing_geo OR missing_user"""

STREAM_POSTER_POPULARITY = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, poster_name, count(*) AS posts,
       max(follower_count) AS follower_count
FROM (
    SELECT DISTINCT ON (ind) "timestamp", poster_name, follower_count
    FROM {_PIN_RECORDS} p JOIN {_GEO_RECORDS} g USING (ind)
    WHERE poster_name IS NOT NULL
      AND p.arrived_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 2 HOUR
      AND g.arrived_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 2 HOUR)
GROUP BY ALL"""

STREAM_PROFILE_UPSERT = f"""
SELECT poster_name, count(*) AS posts, max(ind) AS latest_ind,
       first(p.follower_count ORDER BY ind DESC) FILTER (p.follower_count IS NOT NULL) AS follower_count,
       max(p.follower_count) AS peak_followers
FROM {_PINS} p WHERE poster_name IS NOT NULL GROUP BY poster_name"""


def _max_followers_sql(posts: str) -> str:
    return f"""(
    SELECT category, poster_name, max(follower_count) AS follower_count FROM {posts}
    WHERE category IS NOT NULL AND poster_name IS NOT NULL AND follower_count IS NOT NULL GROUP BY ALL)"""


STREAM_TOP_PROFILES_BY_CATEGORY = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, poster_name)::INTEGER AS profile_rank,
       poster_name, follower_count
FROM {_max_followers_sql(_PINS)} QUALIFY profile_rank <= 10"""

STREAM_RECOMMEND_PROFILES = f"""
SELECT ind,
       row_number() OVER (PARTITION BY ind ORDER BY c.follower_count DESC, c.poster_name)::INTEGER AS profile_rank,
       c.poster_name AS recommended_poster, c.follower_count
FROM {_PINS} p JOIN {_max_followers_sql(PINS)} c ON c.category = p.category AND c.poster_name IS DISTINCT FROM p.poster_name
QUALIFY profile_rank <= 3"""

STREAM_TOP_CATEGORY_BY_COUNTRY = f"""
SELECT country, category, count(*) AS category_count FROM {_PINS} JOIN {_GEOS} USING (ind)
GROUP BY country, category
QUALIFY category_count = max(category_count) OVER (PARTITION BY country)"""

STREAM_MEDIAN_FOLLOWERS_BY_AGE_GROUP = f"""
SELECT {age_group("whole_years")} AS age_group, count(*) AS posts,
       quantile_disc(follower_count, 0.5) AS median_follower_count
FROM {_PINS} JOIN (SELECT ind, {truncate_and_cast("age", "BIGINT")} AS whole_years FROM {_USERS}) USING (ind) GROUP BY ALL"""

STREAM_TRENDING_CATEGORIES = f"""
WITH counts AS (
    SELECT date_trunc('hour', arrived_at) - to_hours(back) AS window_start, category, count(DISTINCT ind) AS posts
    FROM (SELECT *, unnest(range(6)) AS back FROM {_PIN_RECORDS}) WHERE category IS NOT NULL GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, category)::INTEGER AS category_rank,
       category, posts
FROM counts QUALIFY category_rank <= 3"""

COMBINED_CATEGORY_TOTALS = f"""
SELECT category, count(*) FILTER (NOT live) AS history_posts, count(*) FILTER (live) AS live_posts,
       count(*) AS total_posts
FROM (
    SELECT category, false AS live FROM {PINS}
    UNION ALL SELECT category, true FROM {_PINS} ANTI JOIN {PINS} USING (ind))
GROUP BY category"""

STREAM_POSTING_SESSIONS = f"""
WITH marked AS (
    SELECT poster_name, ind, arrived_at,
           lag(arrived_at) OVER (PARTITION BY poster_name ORDER BY arrived_at) AS last_seen,
           arrived_at > last_seen + INTERVAL 30 MINUTE AS opens
    FROM {_PIN_RECORDS} WHERE poster_name IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY poster_name ORDER BY arrived_at) AS session_no FROM marked)
SELECT poster_name, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
       count(*) AS records, count(DISTINCT ind) AS posts
FROM numbered GROUP BY poster_name, session_no"""

STREAM_OPEN_SESSIONS = f"""
SELECT * EXCLUDE (posts) FROM ({STREAM_POSTING_SESSIONS})
WHERE session_end + INTERVAL 30 MINUTE >= (SELECT max(arrived_at) FROM stream_pin)"""

_ARRIVALS = union_all_kinds(lambda kind: f"""
    SELECT ind, '{kind}' AS kind, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS copies
    FROM {stream_records(kind)} GROUP BY ind""")

STREAM_WAIT_PROFILE = f"""
WITH arrivals AS ({_ARRIVALS}),
waits AS (
    SELECT 'posting_lag' AS measure, coalesce(min(lag) FILTER (lag >= 0), -60000000) AS micros
    FROM (SELECT ind, epoch_us(arrived_at) - epoch_us("timestamp") AS lag FROM {_GEO_RECORDS})
    WHERE lag IS NOT NULL GROUP BY ind
    UNION ALL
    SELECT 'assembly_wait', max(abs(epoch_us(other.first_arrival) - epoch_us(pin.first_arrival)))
    FROM arrivals pin JOIN arrivals other USING (ind) WHERE pin.kind = 'pin' GROUP BY ind HAVING count(*) = 3
    UNION ALL
    SELECT 'resend_span', max(epoch_us(last_arrival) - epoch_us(first_arrival))
    FROM arrivals WHERE copies > 1 GROUP BY ind)
SELECT measure, within_minutes, count(*) AS key_count,
       sum(count(*) FILTER (micros >= 0)) OVER (PARTITION BY measure ORDER BY within_minutes NULLS LAST)
           / sum(count(*)) OVER (PARTITION BY measure) AS covered_share
FROM waits ASOF LEFT JOIN (SELECT unnest([-1, 1, 10, 30, 60, 120, 360, 1440]) AS within_minutes)
    ON micros <= within_minutes::BIGINT * 60000000
GROUP BY measure, within_minutes"""

STREAM_CLICK_POPULARITY = f"""
WITH posts AS (
    SELECT ind, poster_name FROM {PINS} UNION ALL SELECT ind, poster_name FROM {_PINS} ANTI JOIN {PINS} USING (ind)),
counted AS (
    SELECT *, max(clicked_at) OVER () AS as_of FROM {CLICKS} JOIN posts USING (ind) WHERE poster_name IS NOT NULL),
posters AS (
    SELECT poster_name, count(*) AS clicks, max(clicked_at) AS last_click, as_of,
           sum(pow(0.5, (epoch_us(as_of) - epoch_us(clicked_at)) / 86400e6)) AS popularity
    FROM counted GROUP BY ALL)
SELECT * REPLACE (CASE WHEN popularity < 1e-300 THEN 0 ELSE popularity END AS popularity) FROM posters"""

STREAM_LAND_TOPIC_FILES = union_all_kinds(lambda kind: f"""
    SELECT '{kind}' AS topic, arrived_at::DATE AS landed_on, {json_number(RAW_KEYS[kind], "BIGINT")} AS ind,
           count(*) AS line_count, sum(octet_length(data))::BIGINT AS line_bytes
    FROM {with_json_object(f"stream_{kind}", "translate(try(decode(data)), chr(10) || chr(13), '  ')")}
    WHERE octet_length(data) > 0 GROUP BY ALL""")
