"""Strict JSON parsing and null-preserving JSON serialisation."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Matches a numeric field value with a fraction or an exponent, or negative zero. A quote that follows a
# word character and precedes a colon always ends a field name, so nothing inside a string can match.
_FRACTIONAL_VALUE = (
    r'"(?<=\w")\s*+:\s*+(?=-?\d++[.eE]|-0)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)

# Matches Spark's formatting of a floating-point number parsed into a string field.
_REFORMATTED_NUMBER = r'^(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
_MINUS_ZERO = r":\s*+-0"

# Matches an invalid escape sequence or a control character. The parser may hit an error on these and still continue.
_INVALID_ESCAPE_OR_CONTROL_CHAR = (
    r'[\\\x00-\x1f](?:(?<!\\)|(?<!\\\\)(?:\\\\)*+(?!["\\/bfnrt]|u\p{XDigit}{4}))'
)

# Sentinel field name, randomised so that it cannot collide with a field in the data.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Maps the type Spark assigns to a variant value to the type of the original JSON literal.
_JSON_TYPES = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "OBJECT": "struct",
    "ARRAY": "array",
}
_TOO_LONG_FOR_BIGINT = r"^DECIMAL\((19|[23]\d),0\)"


def _parse_object_as_array(
    text: Column, schema: StructType | MapType, allow_non_finite: bool = False
) -> Column:
    """Return a one-element array holding ``text`` parsed with ``schema``, or null if not exactly one JSON object.

    On its own, ``from_json`` ignores trailing content and cannot distinguish ``{}`` from a malformed
    record. Parsing the text as the first of two array elements forces the parser to validate all of
    it. The second element is a sentinel that cannot occur in the input.
    """
    is_struct = isinstance(schema, StructType)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"end"}}]'))

    def extract_valid_record(elements: Column) -> Column:
        record = F.get(elements, 0)
        is_single_object = (F.size(elements) == 2) & F.get(elements, 1)[
            _END_SENTINEL
        ].isNotNull()
        is_well_formed = ~text.rlike(_INVALID_ESCAPE_OR_CONTROL_CHAR) | (
            F.json_array_length(wrapped) == 2
        )
        return F.when(
            is_single_object & is_well_formed,
            record.dropFields(_END_SENTINEL) if is_struct else record,
        )

    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite),
    }
    element_schema = (
        StructType([*schema, StructField(_END_SENTINEL, StringType())])
        if is_struct
        else schema
    )
    return F.transform(
        F.array(F.from_json(wrapped, ArrayType(element_schema), options)),
        extract_valid_record,
    )


def parse_json_object(
    text: Column, schema: StructType | MapType, allow_non_finite: bool = False
) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON object.

    A field of the wrong type becomes null without affecting other fields. JSON has no NaN or
    infinity; ``allow_non_finite`` accepts the tokens that Spark writes for them.

    This is a generator of one row per input row, so it cannot be nested in another expression. Filters
    are not pushed down through a generator, which keeps Spark from parsing a record once per filter.
    """
    return F.explode(_parse_object_as_array(text, schema, allow_non_finite))


def _quote_fractions(text: Column) -> Column:
    return F.regexp_replace(text, _FRACTIONAL_VALUE, '":"$1"')


def parse_json_object_verbatim(
    text: Column, schema: StructType, expect_fractions: bool
) -> Column:
    """Parse like :func:`parse_json_object`, but preserve the original formatting of numbers in string fields.

    Spark reads ``0.0005`` as the string ``5.0E-4`` unless it is quoted first. Quoting costs as much as
    parsing, so without ``expect_fractions`` it is applied only to records that appear to contain a fraction.
    """
    if expect_fractions:
        return parse_json_object(_quote_fractions(text), schema)

    def reparse_if_reformatted(record: Column) -> Column:
        string_values = [
            record[field.name] for field in schema if field.dataType == StringType()
        ]
        reformatted_flags = [
            value.rlike(_REFORMATTED_NUMBER) | (value == "0") & text.rlike(_MINUS_ZERO)
            for value in string_values
        ]
        return F.when(
            reduce(or_, reformatted_flags, F.lit(False)),
            F.from_json(_quote_fractions(text), schema),
        ).otherwise(record)

    return F.explode(
        F.transform(_parse_object_as_array(text, schema), reparse_if_reformatted)
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: bigint, double, boolean, string, struct or array, or null for a JSON null."""
    spark_type = F.regexp_replace(
        F.schema_of_variant(value), _TOO_LONG_FOR_BIGINT, "BIGINT"
    )
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.try_element_at(
        type_map, F.substring_index(F.substring_index(spark_type, "<", 1), "(", 1)
    )


def to_json_line(value: Column) -> Column:
    """Serialise a struct as one line of JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
