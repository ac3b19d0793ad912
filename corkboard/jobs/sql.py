"""DuckDB SQL equivalents of the batch job outputs."""

from __future__ import annotations

from corkboard.operators.sql import (
    CLEAN_COLUMNS,
    GEOS,
    KINDS,
    NUMBER_FIELDS,
    PINS,
    RAW_FIELDS,
    RAW_KEYS,
    USERS,
    age_group,
    cleaned,
    union_all_kinds,
    json_number,
    filter_non_null_keys,
    landed,
    streamed_with_numeric_fields,
    with_json_object,
)
from corkboard.plans.sql import analysis_report

CLEAN_PIN = f"SELECT * FROM {cleaned('pin', 'topic_pin')}"
CLEAN_GEO = f"SELECT * FROM {cleaned('geo', 'topic_geo')}"
CLEAN_USER = f"SELECT * FROM {cleaned('user', 'topic_user')}"

BATCH_CLEAN_TOPICS = union_all_kinds(
    lambda kind: f"SELECT '{kind}' AS topic, * FROM {cleaned(kind, landed(kind))}"
)

BATCH_ANALYSIS_REPORT = analysis_report({kind: landed(kind) for kind in KINDS})

_LANDED_KEYS = union_all_kinds(
    lambda kind: f"SELECT '{kind}' AS topic, {RAW_KEYS[kind]} AS ind, landed_at::DATE AS landed_on FROM {landed(kind)}"
)

DAILY_BATCH_RUN = f"""
WITH runs AS (SELECT unnest([max(landed_at)::DATE - 1, max(landed_at)::DATE]) AS run_date FROM topic_lines)
SELECT run_date, topic, count(*) AS stored_rows, count(*) - count(ind) AS keyless_rows, max(ind) AS max_ind
FROM (SELECT DISTINCT run_date, topic, ind FROM ({_LANDED_KEYS}) JOIN runs ON landed_on <= run_date)
GROUP BY ALL"""

MERGE_NEW_TOPIC_FILES = f"""
WITH earliest AS (
    SELECT DISTINCT ON ("index") *, landed_at::DATE AS loaded_on FROM {landed("pin")} ORDER BY landed_at)
SELECT DISTINCT ON (ind) ind, title, follower_count, poster_name, category, loaded_on
FROM (SELECT * FROM {PINS} UNION ALL BY NAME SELECT * FROM {filter_non_null_keys(cleaned("pin", "earliest", "loaded_on"))})
ORDER BY loaded_on NULLS FIRST"""

POST_WIDE_TABLE = f"""
SELECT pin.*, geo.* EXCLUDE (ind), uploader.* EXCLUDE (ind),
       geo.ind IS NOT NULL AS has_geo, uploader.ind IS NOT NULL AS has_user,
       year("timestamp")::INTEGER AS post_year, year(date_joined)::INTEGER AS joining_year,
       CASE WHEN has_user THEN {age_group("age")} END AS age_group
FROM {PINS} pin LEFT JOIN {GEOS} geo ON geo.ind = pin.ind LEFT JOIN {USERS} uploader ON uploader.ind = pin.ind"""


def _field_types_sql(kind: str) -> str:
    declared_types = {RAW_KEYS[kind].strip('"'): "bigint"}
    declared_types |= {
        field: NUMBER_FIELDS.get(field, "string").lower() for field in RAW_FIELDS[kind]
    }
    return f"""
    SELECT '{kind}' AS topic, field_name,
           CASE WHEN bool_and(written IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                WHEN bool_and(written IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(written = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(written = 'OBJECT') THEN 'struct'
                WHEN bool_and(written = 'ARRAY') THEN 'array' ELSE 'string' END AS inferred_type,
           (MAP {declared_types})[field_name] AS declared_type, count(written) AS filled_lines
    FROM (
        SELECT field_name, nullif(json_type(doc, '/' || field_name), 'NULL') AS written
        FROM (SELECT doc, unnest(json_keys(doc)) AS field_name FROM {landed(kind)}))
    GROUP BY field_name"""


INFER_TOPIC_SCHEMAS = union_all_kinds(_field_types_sql)


def _bad_number_sql(field: str) -> str:
    return f"(json_type(doc, '$.{field}') <> 'NULL' AND {json_number(field, NUMBER_FIELDS[field])} IS NULL)"


QUARANTINE_TOPIC_LINES = f"""
SELECT line_id, topic, file_name,
       CASE WHEN partition_no <> 0 OR topic NOT IN ('acct01.pin', 'acct01.geo', 'acct01.user') THEN 'unread_folder'
            WHEN regexp_full_match(coalesce(line, ''), '[[:space:]]*') THEN 'blank'
            WHEN doc IS NULL THEN 'not_json'
            WHEN topic = 'acct01.pin' AND {json_number("index", "BIGINT")} IS NULL THEN 'no_key'
            WHEN topic <> 'acct01.pin' AND {json_number("ind", "BIGINT")} IS NULL THEN 'no_key'
            WHEN topic = 'acct01.pin' AND {_bad_number_sql("downloaded")} THEN 'bad_number'
            WHEN topic = 'acct01.geo' AND ({_bad_number_sql("latitude")} OR {_bad_number_sql("longitude")}) THEN 'bad_number'
            WHEN topic = 'acct01.user' AND {_bad_number_sql("age")} THEN 'bad_number' END AS reason,
       line
FROM {with_json_object("topic_lines", "line")} WHERE reason IS NOT NULL"""

COMPACTED_FOLDER_CONTENTS = """
SELECT topic, partition_no, landed_at::DATE AS landed_on, count(DISTINCT file_name) AS files_in,
       count(*) AS line_count, sum(strlen(line))::BIGINT AS line_bytes
FROM topic_lines WHERE trim(line, ' ') <> '' GROUP BY ALL"""


def _parity_sql(kind: str) -> str:
    columns = sorted(CLEAN_COLUMNS[kind])
    diff_exprs = ", ".join(
        f"""CASE WHEN b."{c}" IS DISTINCT FROM s."{c}" THEN '{c}' END"""
        for c in columns
    )
    return f"""
    SELECT '{kind}' AS topic, coalesce(b.ind, s.ind) AS ind,
           CASE WHEN s.ind IS NULL THEN 'batch_only' WHEN b.ind IS NULL THEN 'stream_only'
                WHEN concat_ws(',', {diff_exprs}) = '' THEN 'same' ELSE 'differs' END AS status,
           CASE WHEN status = 'differs' THEN concat_ws(',', {diff_exprs}) END AS differing_columns
    FROM {filter_non_null_keys(cleaned(kind, landed(kind)))} b
    FULL JOIN {filter_non_null_keys(cleaned(kind, streamed_with_numeric_fields(kind)))} s ON b.ind = s.ind"""


BATCH_STREAM_PARITY = union_all_kinds(_parity_sql)
