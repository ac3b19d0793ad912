"""Checks on landed lines, for what the forgiving batch job would pass over in silence."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    VariantType,
)

from corkboard.functions.json_text import json_type, parse_json_object
from corkboard.functions.text import is_blank
from corkboard.model import (
    DEFAULT_ACCOUNT,
    KINDS,
    ReconciliationError,
    RecordKind,
    struct_of,
)
from corkboard.operators.decoding import decode_lines
from corkboard.operators.relational import union_by_name
from corkboard.sources.stored import StoredTable
from corkboard.sources.topics import LIVE_PARTITION, TopicFolders

# The ways in which a JSON value may be written to be read as each declared number type.
_COMPATIBLE_JSON_TYPES = {LongType(): ("bigint",), DoubleType(): ("bigint", "double")}

# The inferred types that a number field is read as. With any other it is read as text.
_INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def _number_fields(kind: RecordKind) -> dict[str, tuple[str, ...]]:
    return {
        f.name: _COMPATIBLE_JSON_TYPES[f.dataType]
        for f in kind.schema
        if f.dataType in _COMPATIBLE_JSON_TYPES and f.name != kind.key
    }


def _rejection_reason(kind: RecordKind) -> Column:
    fault = F.when(F.col("record")[kind.key].isNull(), "no_key")
    for field, readable in _number_fields(kind).items():
        fault = fault.when(
            ~json_type(F.col("record")[field]).isin(*readable), "bad_number"
        )
    return fault


def validate_lines(lines: DataFrame, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Add the first ``reason`` to reject each landed line, or null if there is none.

    The reasons are ``unread_folder``, ``blank``, ``not_json``, ``no_key`` and ``bad_number``.
    """
    keys = {kind.key: LongType() for kind in KINDS}
    numbers = {field: VariantType() for kind in KINDS for field in _number_fields(kind)}
    topic = F.col("topic")
    is_read = (F.col("partition_no") == LIVE_PARTITION) & topic.isin(
        [kind.topic(account) for kind in KINDS]
    )
    reason = (
        F.when(~is_read, "unread_folder")
        .when(is_blank(F.col("line")), "blank")
        .when(F.col("record").isNull(), "not_json")
    )
    for kind in KINDS:
        reason = reason.when(topic == kind.topic(account), _rejection_reason(kind))
    parsed = lines.select(
        "*",
        parse_json_object(F.col("line"), struct_of(**keys, **numbers)).alias("record"),
    )
    return parsed.withColumn("reason", reason).drop("record")


def quarantine_lines(
    lines: DataFrame, output: StoredTable, account: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Sort landed lines into ``verdict=accepted`` and ``verdict=quarantined``, by topic, and return the latter.

    One pass writes both, and they are published only if they add up to the input.
    """

    def audit(stored: DataFrame) -> None:
        written, landed = stored.count(), lines.count()
        if written != landed:
            raise ReconciliationError(
                f"{landed} lines landed, but {written} were accepted or quarantined."
            )

    verdict = (
        F.when(F.col("reason").isNull(), "accepted")
        .otherwise("quarantined")
        .alias("verdict")
    )
    judged = validate_lines(lines, account).select(
        "line_id", "topic", "file_name", "reason", "line", verdict
    )
    stored = output.replace(judged, ["verdict", "topic"], audit)
    # A folder name cannot hold an empty topic, which is loaded back as null.
    return (
        stored.filter(F.col("verdict") == "quarantined")
        .drop("verdict")
        .fillna("", ["topic"])
    )


def _infer_field_types(lines: DataFrame, kind: RecordKind) -> DataFrame:
    records = lines.select(
        parse_json_object(F.col("line"), MapType(StringType(), VariantType())).alias(
            "record"
        )
    )
    fields = records.select(F.explode("record").alias("field_name", "value"))
    seen = (
        fields.select("field_name", json_type(F.col("value")).alias("type"))
        .groupBy("field_name", "type")
        .agg(F.count("type").alias("lines"))
        .groupBy("field_name")
        .agg(
            F.min("type").alias("lowest"),
            F.max("type").alias("highest"),
            F.count("type").alias("types"),
            F.sum("lines").alias("filled_lines"),
        )
    )
    all_numbers = (
        (F.col("types") == 2)
        & (F.col("lowest") == "bigint")
        & (F.col("highest") == "double")
    )
    declared = [
        F.when(F.col("field_name") == field.name, field.dataType.simpleString())
        for field in kind.schema
    ]
    return seen.select(
        F.lit(kind.name).alias("topic"),
        "field_name",
        F.when((F.col("types") == 1) | all_numbers, F.col("highest"))
        .otherwise("string")
        .alias("inferred_type"),
        F.coalesce(*declared).alias("declared_type"),
        "filled_lines",
    )


def detect_schema_drift(topics: TopicFolders) -> DataFrame:
    """Every field found in the topic files, with the type that its values imply beside the declared one.

    The files are read once and without a schema, as maps of variants. Every line counts: integers
    and fractions together are doubles, and any other mix is text.
    """
    return union_by_name(_infer_field_types(topics.lines(kind), kind) for kind in KINDS)


def read_as_inferred(topics: TopicFolders, kind: RecordKind) -> DataFrame:
    """A topic's raw records for cleaning, with each number field in the type that :func:`schema_drift` finds.

    So a word among numbers turns the field into text, where the declared schema would lose the word.
    Both coordinates take the wider of their types, and the key may be quoted. This reads the files twice.
    """
    lines = topics.lines(kind)
    numbers = list(_number_fields(kind))
    found = _infer_field_types(lines, kind).filter(F.col("field_name").isin(numbers))
    inferred = {row.field_name: row.inferred_type for row in found.take(len(numbers))}
    types = {inferred.get(field, "string") for field in numbers}
    widest = (
        "double"
        if types == {"bigint", "double"}
        else types.pop() if len(types) == 1 else "string"
    )
    fields = dict.fromkeys(kind.schema.names, StringType())
    fields |= dict.fromkeys(numbers, _INFERRED_TYPES.get(widest, StringType()))
    key = F.when(
        F.col(kind.key).rlike(r"^-?[0-9]+\z"), F.col(kind.key).try_cast("bigint")
    )
    return decode_lines(lines, replace(kind, schema=struct_of(**fields))).withColumn(
        kind.key, key
    )
