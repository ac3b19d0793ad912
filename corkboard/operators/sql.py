"""Shared DuckDB SQL fragments for decoding and cleaning.

Each package's ``sql`` module is a reference implementation of its queries, written independently of the
Spark code against views named after a dataset's tables. The tests compare the two implementations.
"""

from __future__ import annotations

KINDS = ("pin", "geo", "user")
RAW_KEYS = {"pin": '"index"', "geo": "ind", "user": "ind"}
RAW_FIELDS = {
    "pin": "unique_id title description follower_count poster_name tag_list is_image_or_video image_src"
    " save_location category downloaded".split(),
    "geo": "country latitude longitude timestamp".split(),
    "user": "first_name last_name age date_joined".split(),
}
CLEAN_COLUMNS = {
    "pin": RAW_FIELDS["pin"],
    "geo": "country coordinates timestamp".split(),
    "user": "user_name age date_joined".split(),
}
NUMBER_FIELDS = {
    "downloaded": "BIGINT",
    "age": "BIGINT",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
}

PLAIN_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"


def union_all_kinds(build_query) -> str:
    return " UNION ALL BY NAME ".join(f"({build_query(kind)})" for kind in KINDS)


def truncate_and_cast(expr: str, sql_type: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({expr}), '{PLAIN_DECIMAL}')
        THEN try_cast(trunc(try_cast(trim({expr}) AS DECIMAL(38, 16))) AS {sql_type}) END"""


def parse_follower_count(expr: str) -> str:
    return truncate_and_cast(
        f"replace(replace({expr}, 'k', '000'), 'M', '000000')", "INTEGER"
    )


def parse_timestamp(column: str) -> str:
    text = f"trim({column}::VARCHAR)"
    return rf"""CASE
        WHEN regexp_matches({text}, '^\d.*:.*(Z|[+-]\d\d:?\d\d)$') THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ))
        WHEN regexp_matches({text}, '^\d') THEN try_cast({text} AS TIMESTAMP) END"""


def age_group(age: str) -> str:
    return f"""CASE WHEN {age} BETWEEN 18 AND 24 THEN '18-24' WHEN {age} BETWEEN 25 AND 35 THEN '25-35'
        WHEN {age} BETWEEN 36 AND 50 THEN '36-50' WHEN {age} > 50 THEN '50+' ELSE 'Unknown' END"""


CLEAN_EXPRESSIONS = {
    "pin": f"""
        "index" AS ind,
        unique_id,
        nullif(title, 'No Title Data Available') AS title,
        nullif(nullif(description, 'No description available'), 'No description available Story format') AS description,
        {parse_follower_count("follower_count")} AS follower_count,
        nullif(poster_name, 'User Info Error') AS poster_name,
        nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
        is_image_or_video,
        nullif(image_src, 'Image src error.') AS image_src,
        replace(save_location, 'Local save in ', '') AS save_location,
        category,
        downloaded""",
    "geo": f"""ind, country, [latitude, longitude] AS coordinates, {parse_timestamp('"timestamp"')} AS "timestamp" """,
    "user": f"""ind, first_name || ' ' || last_name AS user_name, age, {parse_timestamp("date_joined")} AS date_joined""",
}


def cleaned(kind: str, raw_relation: str, keep: str = "") -> str:
    """Build a subquery that cleans ``raw_relation`` and keeps one row per key, including the null key."""
    return f"(SELECT DISTINCT ON (ind) * FROM (SELECT {CLEAN_EXPRESSIONS[kind]}, {keep} FROM {raw_relation}))"


def filter_non_null_keys(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE ind IS NOT NULL)"


def with_json_object(relation: str, expr: str) -> str:
    """Add a ``doc`` column to ``relation``: ``expr`` if it is a complete JSON object, otherwise null."""
    doc = f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"
    return f"(SELECT *, {doc} AS doc FROM {relation})"


def json_number(field: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    path = f"'$.{field}'"
    return f"CASE WHEN json_type(doc, {path}) IN ({json_types}) THEN try_cast(doc ->> {path} AS {sql_type}) END"


def json_text(field: str) -> str:
    return rf"""CASE WHEN json_type(doc, '$.{field}') = 'DOUBLE'
        THEN regexp_extract(doc, '"{field}"\s*:\s*([-+.\deE]+)', 1) ELSE doc ->> '$.{field}' END"""


def _decode_records(kind: str, relation: str, typed: bool) -> str:
    exprs = [
        f'{json_number(f, NUMBER_FIELDS[f]) if typed and f in NUMBER_FIELDS else json_text(f)} AS "{f}"'
        for f in RAW_FIELDS[kind]
    ]
    key = RAW_KEYS[kind]
    return f"(SELECT *, {json_number(key, 'BIGINT')} AS {key}, {', '.join(exprs)} FROM {relation})"


def landed(kind: str) -> str:
    """Build a subquery that decodes the batch job's topic lines into raw records."""
    lines = f"(SELECT * FROM topic_lines WHERE topic = 'acct01.{kind}' AND partition_no = 0 AND trim(line) <> '')"
    return _decode_records(kind, with_json_object(lines, "line"), typed=True)


def streamed(kind: str) -> str:
    """Build a subquery that decodes a stream's payloads into raw records."""
    return _decode_records(
        kind, with_json_object(f"stream_{kind}", "try(decode(data))"), typed=False
    )


def streamed_with_numeric_fields(kind: str) -> str:
    """Build a subquery for a stream's raw records, with the numeric fields cast from strings."""
    cast_exprs = [
        rf"CASE WHEN regexp_full_match({f}, '[+-]?\d+') OR '{sql_type}' = 'DOUBLE' AND regexp_matches({f}, '\d$')"
        f" THEN try_cast({f} AS {sql_type}) END AS {f}"
        for f, sql_type in NUMBER_FIELDS.items()
        if f in RAW_FIELDS[kind]
    ]
    return f"(SELECT * REPLACE ({', '.join(cast_exprs)}) FROM {streamed(kind)})"


def stream_records(kind: str) -> str:
    """Build a subquery for a stream's cleaned records with non-null keys, including duplicates."""
    return filter_non_null_keys(
        f"(SELECT {CLEAN_EXPRESSIONS[kind]}, sequence_number, arrived_at FROM {streamed(kind)})"
    )


PINS, GEOS, USERS = (
    filter_non_null_keys(cleaned(kind, f"topic_{kind}")) for kind in KINDS
)
