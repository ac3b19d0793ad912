"""DuckDB SQL equivalents of the feed jobs."""

from __future__ import annotations

from corkboard.operators.sql import (
    CLEAN_COLUMNS,
    CLEAN_EXPRESSIONS,
    RAW_KEYS,
    cleaned,
    union_all_kinds,
    landed,
    streamed,
    streamed_with_numeric_fields,
)

SOURCE_PAGE_AT_OFFSET = """
SELECT row_number() OVER (ORDER BY "index") - 1 AS row_offset, "index" AS ind,
       unique_id, title, follower_count, poster_name, category
FROM source_pin
QUALIFY row_offset - count(*) OVER () // 2 BETWEEN 0 AND 999"""

BACKFILL_ROUND_TRIP = f"""
SELECT * FROM {cleaned("pin", "source_pin")}
FULL JOIN {cleaned("geo", "source_geo")} USING (ind)
FULL JOIN {cleaned("user", "source_user")} USING (ind)"""

SOURCE_INCREMENTAL_EXTRACT = """
WITH posts AS (SELECT *, "index" AS ind, (SELECT max("index") FROM topic_pin) AS high_water_mark FROM source_pin)
SELECT ind, high_water_mark, poster_name, category, country, "timestamp", age, date_joined
FROM posts LEFT JOIN source_geo USING (ind) LEFT JOIN source_user USING (ind)
WHERE high_water_mark IS NULL OR ind > high_water_mark"""


def _keys_by_system_sql(kind: str) -> str:
    relations = {
        "source": f"source_{kind}",
        "files": landed(kind),
        "stream": streamed(kind),
    }
    return " UNION ALL ".join(
        f"SELECT '{kind}' AS topic, '{system}' AS road, {RAW_KEYS[kind]} AS ind FROM {relation}"
        for system, relation in relations.items()
    )


_KEY_PRESENCE = f"""(
    SELECT topic, ind, bool_or(road = 'source') AS in_source, bool_or(road = 'files') AS in_files,
           bool_or(road = 'stream') AS in_stream
    FROM ({union_all_kinds(_keys_by_system_sql)}) WHERE ind IS NOT NULL GROUP BY ALL)"""

SOURCE_DELIVERY_AUDIT = f"""
SELECT topic, in_source, in_files, in_stream, count(*) AS key_count, min(ind) AS min_ind, max(ind) AS max_ind
FROM {_KEY_PRESENCE} GROUP BY ALL"""

UNDELIVERED_KEYS = f"""
SELECT 'files' AS road, 'acct01.' || topic AS destination, ind FROM {_KEY_PRESENCE} WHERE in_source AND NOT in_files
UNION ALL
SELECT 'stream', 'streaming-acct01-' || topic, ind FROM {_KEY_PRESENCE} WHERE in_source AND NOT in_stream"""


def _value_drift_sql(kind: str) -> str:
    delivered_sql = " UNION ALL ".join(
        f"SELECT '{channel}' AS road, {CLEAN_EXPRESSIONS[kind]} FROM {relation}"
        for channel, relation in {
            "files": landed(kind),
            "stream": streamed_with_numeric_fields(kind),
        }.items()
    )
    comparisons = ", ".join(
        f"""{{'column_name': '{name}', 'differs': sent."{name}" IS DISTINCT FROM held."{name}"}}"""
        for name in CLEAN_COLUMNS[kind]
    )
    return f"""
    SELECT road, '{kind}' AS topic, column_name, count(DISTINCT ind) AS compared_keys,
           count(DISTINCT ind) FILTER (differs) AS differing_keys, min(ind) FILTER (differs) AS example_ind
    FROM (
        SELECT road, ind, unnest([{comparisons}], recursive := true)
        FROM ({delivered_sql}) sent JOIN {cleaned(kind, f"source_{kind}")} held USING (ind))
    GROUP BY road, column_name"""


SOURCE_VALUE_DRIFT = union_all_kinds(_value_drift_sql)
