"""Convert topic lines, stream payloads and database rows to raw records."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from corkboard.functions.json_text import parse_json_object, parse_json_object_verbatim
from corkboard.functions.numbers import real_number
from corkboard.functions.text import is_blank
from corkboard.functions.times import time_text
from corkboard.model import RecordKind


def _prune_schema(schema: StructType, fields: Collection[str] | None) -> StructType:
    return StructType(
        [field for field in schema if fields is None or field.name in fields]
    )


def decode_lines(
    lines_df: DataFrame,
    kind: RecordKind,
    fields: Collection[str] | None = None,
    keep: Sequence[str] = (),
    non_finite: bool = False,
) -> DataFrame:
    """Parse the ``line`` column as JSON with the declared schema, optionally pruned to ``fields``.

    Blank lines are skipped, a line that is not a complete JSON object yields a row of nulls, and
    strings in numeric fields become null. Columns in ``keep`` are passed through.
    """
    record = parse_json_object(
        F.col("line"), _prune_schema(kind.schema, fields), non_finite
    )
    return (
        lines_df.filter(~is_blank(F.col("line")))
        .select(*keep, record.alias("record"))
        .select(*keep, "record.*")
    )


def parse_payloads(
    stream_df: DataFrame, kind: RecordKind, fields: Collection[str] | None = None
) -> DataFrame:
    """Parse ``data`` into a new ``record`` struct, which is null unless the payload is a complete UTF-8 JSON object."""
    text = F.try_validate_utf8(F.col("data").cast("string"))
    has_double_fields = any(
        field.dataType == DoubleType() for field in _prune_schema(kind.schema, fields)
    )
    record = parse_json_object_verbatim(
        text, _prune_schema(kind.stream_schema, fields), has_double_fields
    )
    return stream_df.select("*", record.alias("record"))


def decode_payloads(
    stream_df: DataFrame,
    kind: RecordKind,
    fields: Collection[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each payload into an integer key and string fields. A malformed payload yields all nulls."""
    return parse_payloads(stream_df, kind, fields).select(*keep, "record.*")


def cast_numeric_fields(raw_df: DataFrame, kind: RecordKind) -> DataFrame:
    """Cast numeric fields that were streamed as strings to their declared types. Non-numeric values become null."""
    parsers = {
        LongType(): lambda text: text.try_cast("bigint"),
        DoubleType(): real_number,
    }
    string_cols = {name for name, data_type in raw_df.dtypes if data_type == "string"}
    numeric_fields = [
        field
        for field in kind.schema
        if field.name in string_cols and field.dataType in parsers
    ]
    return raw_df.withColumns(
        {
            field.name: parsers[field.dataType](F.col(field.name))
            for field in numeric_fields
        }
    )


def to_raw_records(df: DataFrame, kind: RecordKind) -> DataFrame:
    """Convert database rows to the topic and stream format: uncleaned, with the timestamp as an ISO string."""
    fields = [
        time_text(F.col(name)).alias(name) if name == kind.time_field else name
        for name in kind.schema.names
    ]
    return df.select(*fields)
