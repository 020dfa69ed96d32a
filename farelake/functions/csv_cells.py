"""Split CSV lines when the number of cells is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Spark's default escape character is a backslash, but these files escape quotes by doubling them.
CSV_OPTIONS = {"header": "true", "escape": '"'}

# A quoted or unquoted cell and its trailing comma. Possessive quantifiers avoid a stack overflow on long cells.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_PATTERN = r'(?s)^"(.*)"\z'


def split_csv_line(line_col: str) -> Column:
    """Split each CSV line in ``line_col`` into an array of unquoted strings."""
    line = col(line_col)
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(regexp_extract(cell, _QUOTED_PATTERN, 1), '""', '"')
    return when(cell.rlike(_QUOTED_PATTERN), unquoted).otherwise(cell)
