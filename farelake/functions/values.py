"""Strict parsing of scalar values. Invalid input becomes null instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, ltrim, when
from pyspark.sql.types import StructType

from farelake.schemas import DOUBLE, INT

# Accepted formats. Spark's casts alone also accept a bare year as a timestamp and "12f" as a
# number, and they throw and catch an exception for every string they reject.
_TIMESTAMP_PATTERN = r"^ *\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"
_NUMBER_PATTERNS = {
    INT: r"^ *+[+-]?\d++ *\z",
    DOUBLE: r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z",
}
# For strings containing only these characters, the casts alone are strict enough.
_PLAIN_NUMBER_PATTERNS = {INT: r"^[-\d]*+\z", DOUBLE: r"^[-\d.]*+\z"}


def parse_time(col_name: str) -> Column:
    """Parse ``YYYY-MM-DD`` strings, with an optional ``HH:MM:SS[.ffffff]``, as timestamps."""
    column = col(col_name)
    return when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp"))


def parse_numbers(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns that ``schema`` declares as int or double to those types.

    As a fast path, one regex check over all of a row's values of a type nearly always avoids per-column checks.
    """
    fast_path_flags, cast_exprs = {}, {}
    for data_type, pattern in _NUMBER_PATTERNS.items():
        names = [field.name for field in schema if field.dataType == data_type]
        sql_type = data_type.simpleString()
        fast_path_flags[f"_plain_{sql_type}"] = concat_ws("", *names).rlike(
            _PLAIN_NUMBER_PATTERNS[data_type]
        )
        for name in names:
            is_number = f"_plain_{sql_type} OR {name} RLIKE r'{pattern}'"
            cast_exprs[name] = (
                f"IF({is_number}, try_cast({name} AS {sql_type}), NULL) AS {name}"
            )
    return df.withColumns(fast_path_flags).selectExpr(
        *(cast_exprs.get(name, name) for name in df.columns)
    )


def finite_or_null(column: Column | str) -> Column:
    """Replace infinite and NaN values with null."""
    column = col(column) if isinstance(column, str) else column
    return when(F.abs(column) < float("inf"), column)


def digest(schema: StructType) -> Column:
    """Return a 32-byte SHA-256 row hash over the columns of ``schema``. Numerically equal values hash the same."""
    # Adding zero normalizes -0.0 to 0.0.
    fields = [
        f"{field.name} + 0 AS {field.name}" if field.dataType == DOUBLE else field.name
        for field in schema
    ]
    return expr(f"unhex(sha2(to_json(struct({', '.join(fields)})), 256))")


def is_blank(col_name: str) -> Column:
    """Check whether a string column is empty or all spaces."""
    return ltrim(col_name) == ""


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def timestamp(text: str) -> Column:
    """Return a timestamp literal in the session time zone. A Python ``datetime`` would use the system time zone."""
    return lit(text).cast("timestamp")
