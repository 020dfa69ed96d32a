"""Strict JSON Lines parsing: each line must contain exactly one JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from farelake.schemas import BOOLEAN, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Key of the sentinel object that follows a line in its wrapper array. The sentinel is parsed only
# if the line did not close that array itself.
_END_SENTINEL = "farelake_end_of_line"

# Matches the end of a key followed by a simple string or number value. In valid JSON a quote after
# a letter can only close a string, so this never matches inside one.
_SIMPLE_VALUE_PATTERN = r'":(?<=[A-Za-z]":) ?(?:(?<quote>")[\w:. -]*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}]))'


def with_parsed_json(
    df: DataFrame, output_col: str, line_col: str, schema: StructType
) -> DataFrame:
    """Parse ``line_col`` into the struct ``output_col``, which is null unless the line is exactly one JSON object.

    Field names are case sensitive. A type mismatch with ``schema`` nulls only the affected field.
    """
    schema_with_sentinel = build_schema(schema, **{_END_SENTINEL: BOOLEAN})
    parsed_df = df.withColumn(
        output_col,
        from_json(
            _wrap_in_array(line_col),
            ArrayType(schema_with_sentinel),
            _STRICT_JSON_OPTIONS,
        ),
    )
    is_single_object = (size(output_col) == 2) & get(output_col, 1)[_END_SENTINEL]
    return parsed_df.withColumn(
        output_col, when(is_single_object, get(output_col, 0).dropFields(_END_SENTINEL))
    )


def mask_json_values(line_col: str) -> Column:
    """Replace simple values with placeholders, preserving the line's keys, value types and syntax errors.

    Lines with the same layout usually mask to the same string, so grouping by it leaves far fewer to parse.
    """
    return regexp_replace(line_col, _SIMPLE_VALUE_PATTERN, '":${quote}0${quote}')


def json_field_types(line_col: str) -> Column:
    """Map each top-level key to its JSON type. Invalid lines yield null, as in ``with_parsed_json``.

    For duplicate keys, the last value is used.
    """

    def is_single_value(values: Column) -> Column:
        return (size(values) == 2) & try_variant_get(
            get(values, 1), f"$.{_END_SENTINEL}", "boolean"
        )

    parsed = try_parse_json(_wrap_in_array(line_col)).try_cast("array<variant>")
    # Using filter avoids parsing the line twice.
    value = get(F.filter(array(parsed), is_single_value), 0)[0]
    return transform_values(
        value.try_cast("map<string, variant>"),
        lambda _, field_value: _json_type(field_value),
    )


def _json_type(variant: Column) -> Column:
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    type_by_prefix = create_map(
        *(lit(text) for entry in type_names.items() for text in entry)
    )
    return coalesce(
        try_element_at(type_by_prefix, schema_of_variant(variant).substr(1, 3)),
        lit("number"),
    )


def _wrap_in_array(line_col: str) -> Column:
    """Wrap the line in an array, followed by a sentinel. Spark's parsers would otherwise ignore trailing text."""
    return concat(lit("["), line_col, lit(f',{{"{_END_SENTINEL}":true}}]'))
