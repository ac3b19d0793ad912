"""DuckDB reference queries for the analyses. For approximate analyses, these return the exact values."""

from __future__ import annotations

from corkboard.operators.sql import (
    GEOS,
    PINS,
    PLAIN_DECIMAL,
    RAW_KEYS,
    USERS,
    age_group,
    cleaned,
    parse_follower_count,
    union_all_kinds,
)

_POSTS_WITH_GEO = f'(SELECT *, year("timestamp")::INTEGER AS post_year FROM {PINS} JOIN {GEOS} USING (ind))'
_UPLOADERS = f"(SELECT *, {age_group('age')} AS age_group, year(date_joined)::INTEGER AS joining_year FROM {USERS})"
_POSTS_WITH_USER = f"(SELECT * FROM {PINS} JOIN {_UPLOADERS} USING (ind))"
_POSTS_WITH_GEO_AND_USER = (
    f"(SELECT * FROM {_POSTS_WITH_GEO} JOIN {_UPLOADERS} USING (ind))"
)
_POST_TAGS = f"""(
    SELECT DISTINCT ind, category, lower(trim(piece, ' ')) AS tag
    FROM (SELECT ind, category, unnest(string_split(tag_list, ',')) AS piece FROM {PINS})
    WHERE trim(piece, ' ') <> '')"""
_MEDIAN = "quantile_disc(follower_count, 0.5) AS median_follower_count"
_DELIVERIES = union_all_kinds(
    lambda kind: f"SELECT '{kind}' AS topic, {RAW_KEYS[kind]} AS ind FROM topic_{kind} WHERE ind IS NOT NULL"
)

TOP_CATEGORY_BY_COUNTRY = f"""
SELECT country, category, count(*) AS category_count FROM {_POSTS_WITH_GEO}
GROUP BY country, category
QUALIFY category_count = max(category_count) OVER (PARTITION BY country)"""

CATEGORY_COUNTS_BY_YEAR = f"""
SELECT post_year, category, count(*) AS category_count FROM {_POSTS_WITH_GEO}
WHERE post_year BETWEEN 2018 AND 2022 GROUP BY ALL"""

TOP_CATEGORY_BY_YEAR = f"""
SELECT DISTINCT ON (post_year) * FROM ({CATEGORY_COUNTS_BY_YEAR})
ORDER BY post_year, category_count DESC, category NULLS LAST"""

MAX_FOLLOWERS_BY_COUNTRY_POSTER = f"""
SELECT country, poster_name, max(follower_count) AS follower_count FROM {_POSTS_WITH_GEO} GROUP BY ALL"""

TOP_POSTER_BY_COUNTRY = f"""
SELECT DISTINCT country, poster_name, follower_count FROM {_POSTS_WITH_GEO}
WHERE poster_name IS NOT NULL
QUALIFY follower_count = max(follower_count) OVER (PARTITION BY country)"""

COUNTRY_OF_MOST_FOLLOWED = f"""
SELECT country, follower_count FROM {_POSTS_WITH_GEO}
ORDER BY follower_count DESC NULLS LAST, country NULLS LAST LIMIT 1"""

TOP_CATEGORY_BY_AGE_GROUP = f"""
SELECT DISTINCT ON (age_group) age_group, category, count(category) AS category_count FROM {_POSTS_WITH_USER}
GROUP BY age_group, category
ORDER BY age_group, category_count DESC, category NULLS LAST"""

MEDIAN_FOLLOWERS_BY_AGE_GROUP = f"SELECT age_group, {_MEDIAN} FROM {_POSTS_WITH_USER} GROUP BY ALL ORDER BY age_group"

USERS_JOINED_BY_YEAR = f"""
SELECT year(date_joined)::INTEGER AS post_year, count(ind) AS number_users_joined FROM {cleaned("user", "topic_user")}
WHERE post_year BETWEEN 2015 AND 2020 GROUP BY ALL"""

MEDIAN_FOLLOWERS_BY_JOINING_YEAR = (
    f"SELECT joining_year, {_MEDIAN} FROM {_POSTS_WITH_USER} GROUP BY ALL"
)

EXACT_MEDIAN_FOLLOWERS_2015_2020 = f"""
SELECT joining_year AS post_year, {_MEDIAN} FROM {_POSTS_WITH_USER} WHERE joining_year BETWEEN 2015 AND 2020 GROUP BY ALL"""

MEDIAN_FOLLOWERS_BY_AGE_AND_YEAR = f"""
SELECT age_group, joining_year, {_MEDIAN} FROM {_POSTS_WITH_USER}
WHERE joining_year BETWEEN 2015 AND 2020 GROUP BY ALL ORDER BY joining_year, age_group"""

_ANSWER_QUERIES = (
    TOP_CATEGORY_BY_COUNTRY,
    TOP_CATEGORY_BY_YEAR,
    COUNTRY_OF_MOST_FOLLOWED,
    TOP_CATEGORY_BY_AGE_GROUP,
    MEDIAN_FOLLOWERS_BY_AGE_GROUP,
    USERS_JOINED_BY_YEAR,
    MEDIAN_FOLLOWERS_BY_JOINING_YEAR,
    MEDIAN_FOLLOWERS_BY_AGE_AND_YEAR,
)


def analysis_report(raw_records: dict[str, str]) -> str:
    """Build one query for all eight answers, reading each kind from ``raw_records`` instead of the topic history."""
    queries = [
        f"SELECT {number} AS question, * FROM ({query})"
        for number, query in enumerate(_ANSWER_QUERIES, start=1)
    ]
    return f"""
    WITH {", ".join(f"topic_{kind} AS {records}" for kind, records in raw_records.items())}
    SELECT question, country, age_group, coalesce(post_year, joining_year) AS answer_year, category,
           coalesce(category_count, follower_count, number_users_joined) AS exact_value, median_follower_count
    FROM ({" UNION ALL BY NAME ".join(queries)})"""


TOP_CATEGORIES_THIS_YEAR = f"""
WITH counts AS (SELECT post_year, category, count(*) AS posts FROM {_POSTS_WITH_GEO} GROUP BY ALL)
SELECT now.post_year, now.category, now.posts AS category_count, coalesce(earlier.posts, 0) AS previous_count,
       rank() OVER (ORDER BY now.posts DESC)::INTEGER AS category_rank
FROM counts now
LEFT JOIN counts earlier ON earlier.category = now.category AND earlier.post_year = now.post_year - 1
WHERE now.category IS NOT NULL AND now.post_year = (SELECT max(post_year) FROM counts)"""

CATEGORY_MONTHLY_TREND = f"""
WITH counts AS (
    SELECT category, date_trunc('month', "timestamp")::DATE AS post_month, count(*) AS posts
    FROM {_POSTS_WITH_GEO} WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT now.*,
       now.posts / sum(now.posts) OVER (PARTITION BY now.post_month) AS month_share,
       now.posts - coalesce(earlier.posts, 0) AS posts_change,
       sum(now.posts) OVER (PARTITION BY now.category ORDER BY now.post_month)::BIGINT AS running_posts
FROM counts now
LEFT JOIN counts earlier
    ON earlier.category IS NOT DISTINCT FROM now.category AND earlier.post_month = now.post_month - INTERVAL 1 MONTH"""

POST_COUNT_CUBE = f"""
SELECT grouping(country, category, post_year, age_group)::INTEGER AS rolled_up,
       country, category, post_year, age_group, count(*) AS posts
FROM {_POSTS_WITH_GEO_AND_USER} GROUP BY CUBE (country, category, post_year, age_group) HAVING count(*) > 0"""

POSTER_PROFILES = f"""
WITH posts AS (
    SELECT *, count(category) OVER (PARTITION BY poster_name, category) AS category_posts
    FROM {_POSTS_WITH_GEO} WHERE poster_name IS NOT NULL)
SELECT poster_name, count(*) AS posts, count(DISTINCT country) AS countries,
       min("timestamp") AS first_post, max("timestamp") AS last_post,
       first(category ORDER BY category_posts DESC, category) AS main_category,
       first(follower_count ORDER BY "timestamp" DESC, ind DESC)
           FILTER ("timestamp" IS NOT NULL AND follower_count IS NOT NULL) AS latest_followers
FROM posts GROUP BY poster_name"""

POSTER_FOLLOWER_GROWTH = f"""
WITH months AS (
    SELECT poster_name, date_trunc('month', "timestamp")::DATE AS post_month, count(*) AS posts,
           last(follower_count ORDER BY "timestamp", ind) AS follower_count
    FROM {_POSTS_WITH_GEO}
    WHERE poster_name IS NOT NULL AND "timestamp" IS NOT NULL AND follower_count IS NOT NULL GROUP BY ALL)
SELECT now.*, now.follower_count::BIGINT - earlier.follower_count AS gain,
       gain / date_diff('month', earlier.post_month, now.post_month) AS monthly_gain
FROM months now
ASOF LEFT JOIN months earlier ON earlier.poster_name = now.poster_name AND earlier.post_month < now.post_month"""

JOINING_COHORT_ACTIVITY = f"""
WITH posts AS (
    SELECT poster_name, post_year, min(joining_year) OVER (PARTITION BY poster_name) AS joining_year
    FROM {_POSTS_WITH_GEO_AND_USER} WHERE poster_name IS NOT NULL AND "timestamp" IS NOT NULL AND date_joined IS NOT NULL),
cohorts AS (SELECT joining_year, count(DISTINCT poster_name) AS cohort_posters FROM posts GROUP BY ALL)
SELECT joining_year, post_year, count(*) AS posts, count(DISTINCT poster_name) AS active_posters,
       cohort_posters, count(DISTINCT poster_name) / cohort_posters AS active_share
FROM posts JOIN cohorts USING (joining_year) GROUP BY joining_year, post_year, cohort_posters"""

EXACT_ACTIVE_POSTERS = f"""
SELECT ['country_year', 'country', 'year', 'all'][grouping(country, post_year) + 1] AS grain,
       country, post_year, count(*) AS posts, count(DISTINCT poster_name) AS posters
FROM {_POSTS_WITH_GEO} WHERE poster_name IS NOT NULL GROUP BY CUBE (country, post_year) HAVING count(*) > 0"""

SORTED_FOLLOWERS_BY_CATEGORY = f"""
SELECT category, list(follower_count ORDER BY follower_count) FILTER (follower_count IS NOT NULL) AS followers
FROM {PINS} GROUP BY ALL"""

FOLLOWERS_OF_UPLOADERS = f"""
SELECT age_group, joining_year, follower_count FROM {_POSTS_WITH_USER}
WHERE follower_count IS NOT NULL ORDER BY follower_count"""

TOP_TAGS_BY_CATEGORY = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag)::INTEGER AS tag_rank,
       tag, count(*) AS posts
FROM {_POST_TAGS} GROUP BY category, tag QUALIFY tag_rank <= 10"""

EXACT_TAG_COUNTS = f"""
SELECT tag, count(*) AS posts, (SELECT count(*) FROM {PINS}) AS total_posts FROM {_POST_TAGS} GROUP BY tag"""

MEDIA_DOWNLOAD_REPORT = f"""
SELECT save_location, is_image_or_video, count(*) AS posts,
       count(*) FILTER (downloaded = 1) AS downloaded_posts,
       count(*) FILTER (coalesce(image_src, '') = '') AS missing_images,
       downloaded_posts / nullif(count(downloaded), 0) AS download_rate
FROM {PINS} GROUP BY save_location, is_image_or_video"""

POST_DENSITY_GRID = f"""
WITH counts AS (
    SELECT floor(coordinates[1])::INTEGER AS lat_cell, floor(coordinates[2])::INTEGER AS lon_cell, category,
           count(*) AS posts, count(category) AS named
    FROM {_POSTS_WITH_GEO} WHERE abs(coordinates[1]) <= 90 AND abs(coordinates[2]) <= 180 GROUP BY ALL)
SELECT lat_cell, lon_cell, sum(posts)::BIGINT AS posts,
       first(category ORDER BY named DESC, category) AS top_category, max(named) AS category_count
FROM counts GROUP BY ALL"""

REPOSTED_IMAGES = f"""
SELECT image_src, count(*) AS posts, count(DISTINCT poster_name) AS posters, count(DISTINCT country) AS countries,
       min(ind) AS first_ind, first(poster_name ORDER BY ind) AS first_poster
FROM {PINS} LEFT JOIN {GEOS} USING (ind) WHERE image_src <> '' GROUP BY ALL HAVING count(*) > 1"""

REPEAT_DELIVERY_PROFILE = f"""
SELECT topic, copies, count(*) AS key_count, count(*) * (copies - 1) AS surplus_rows, min(ind) AS min_ind
FROM (SELECT topic, ind, count(*) AS copies FROM ({_DELIVERIES}) GROUP BY ALL) GROUP BY topic, copies"""

JOIN_COVERAGE = f"""
SELECT in_pin, in_geo, in_user, count(*) AS key_count, count(*) / sum(count(*)) OVER () AS key_share
FROM (
    SELECT bool_or(topic = 'pin') AS in_pin, bool_or(topic = 'geo') AS in_geo, bool_or(topic = 'user') AS in_user
    FROM ({_DELIVERIES}) GROUP BY ind)
GROUP BY in_pin, in_geo, in_user"""


def _cleaning_loss_sql(kind: str, column: str, is_marker: str) -> str:
    is_nulled = f'raw."{column}" IS NOT NULL AND clean."{column}" IS NULL'
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) FILTER (raw."{column}" IS NULL) AS raw_null,
           count(*) FILTER ({is_nulled} AND {is_marker}) AS marker,
           count(*) FILTER ({is_nulled} AND NOT {is_marker}) AS unreadable, count(clean."{column}") AS kept
    FROM (SELECT DISTINCT * FROM topic_{kind}) raw
    JOIN {cleaned(kind, f"topic_{kind}")} clean ON raw.{RAW_KEYS[kind]} = clean.ind"""


CLEANING_LOSS_REPORT = " UNION ALL ".join(
    [
        *(
            _cleaning_loss_sql("pin", column, "true")
            for column in (
                "title",
                "description",
                "poster_name",
                "tag_list",
                "image_src",
            )
        ),
        _cleaning_loss_sql(
            "pin", "follower_count", "(raw.follower_count = 'User Info Error')"
        ),
        _cleaning_loss_sql("geo", "timestamp", "false"),
        _cleaning_loss_sql("user", "date_joined", "false"),
    ]
)

FOLLOWER_COUNT_TRUE_VALUE = f"""
SELECT "index" AS ind, follower_count AS raw_count, {parse_follower_count("follower_count")} AS cleaned_count,
       CASE WHEN regexp_full_match(written, '{PLAIN_DECIMAL}[kM]?') THEN try_cast(trunc(
           try_cast(rtrim(written, 'kM') AS DECIMAL(30, 10))
           * CASE right(written, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) AS BIGINT) END AS true_count,
       cleaned_count IS DISTINCT FROM true_count AS differs
FROM (SELECT DISTINCT "index", follower_count, trim(follower_count) AS written FROM topic_pin)
WHERE ind IS NOT NULL"""

IMPLAUSIBLE_POSTS = f"""
SELECT ind, 'latitude_range' AS rule FROM {GEOS} WHERE abs(coordinates[1]) > 90
UNION ALL SELECT ind, 'longitude_range' FROM {GEOS} WHERE abs(coordinates[2]) > 180
UNION ALL SELECT ind, 'age_range' FROM {USERS} WHERE age < 0 OR age > 120
UNION ALL SELECT ind, 'posted_before_joining' FROM {GEOS} JOIN {USERS} USING (ind) WHERE "timestamp" < date_joined"""
