"""Operators for history tables, where each row holds a key's values as of a ``commit_version``.

After replayed rows are deduplicated, a key has at most one row per version. Operators that sort
a key's rows take a ``block`` expression from ``version_block_for_history``, which limits each
task to ``VERSIONS_PER_BLOCK`` rows per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, raise_error, struct, when

from farelake.operators.ordered import add_preceding_max
from farelake.schemas import VERSION

VERSIONS_PER_BLOCK = 65_536

PREVIOUS = "_previous"
# Tombstone flag: marks the key as deleted in this version.
DELETED = "_deleted"
CONFLICT_MESSAGE = "one version gives a key two different rows"

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def version_block() -> Column:
    """Bucket versions into consecutive blocks for the operators in ``ordered``."""
    return expr(f"{VERSION} div {VERSIONS_PER_BLOCK}")


def version_block_for_range(first: int | None, last: int | None) -> Column | None:
    """Return ``version_block()``, or None if the range from ``first`` to ``last`` is too small to need splitting."""
    return (
        version_block()
        if last is not None and last - first >= VERSIONS_PER_BLOCK
        else None
    )


def version_block_for_history(history: DataFrame) -> Column | None:
    """Apply ``version_block_for_range`` to the minimum and maximum versions in ``history``."""
    return version_block_for_range(*history.agg(F.min(VERSION), F.max(VERSION)).first())


def newest(column: str) -> Column:
    """Return an aggregate expression for the value of ``column`` at the latest version, even if it is null."""
    return expr(_latest_value_sql(column))


def build_latest_rows_query(history: str, keys: list[str], columns: list[str]) -> str:
    """Build a SQL query that selects ``columns`` from the latest row per key in the table named by ``history``."""
    select_exprs = [
        column if column in keys else _latest_value_sql(column) for column in columns
    ]
    return f"SELECT {', '.join(select_exprs)} FROM {history} GROUP BY {', '.join(keys)}"


def latest(history: DataFrame, keys: list[str], value_columns: list[str]) -> DataFrame:
    """Return the latest row for each key.

    Using one ``max_by`` per column instead of a struct or a window keeps this a hash aggregate
    with partial aggregation before the shuffle, even for heavily skewed keys.
    """
    return history.groupBy(*keys).agg(
        *map(newest, value_columns), F.max(VERSION).alias(VERSION)
    )


def deduplicate_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate the rows of a single version. Fails at execution time if a key has conflicting rows."""
    values = struct(*(col(f"`{name}`") for name in rows.columns if name not in keys))
    unique_values = when(F.min(values) == F.max(values), F.min(values)).otherwise(
        _raise_conflict_error(keys)
    )
    return (
        rows.groupBy(*keys)
        .agg(unique_values.alias("_values"))
        .select(*keys, "_values.*")
    )


def add_previous_values(
    history: DataFrame, keys: list[str], value_columns: list[str], block: Column | None
) -> DataFrame:
    """Return one row per key and version, with the values from the key's previous version in ``_previous``.

    Fails at execution time if a key has conflicting rows within a version.
    """
    entry = col("_entry")
    previous = col("_before")
    is_first_occurrence = when(~previous[VERSION].eqNullSafe(col(VERSION)), True).when(
        entry == previous, False
    )
    entries = history.withColumn(
        "_entry", struct(VERSION, struct(*value_columns).alias("values"))
    )
    return (
        add_preceding_max(entries, keys, VERSION, block, _before="_entry")
        .filter(is_first_occurrence.otherwise(_raise_conflict_error([*keys, VERSION])))
        .select(*history.columns, previous["values"].alias(PREVIOUS))
    )


def add_next_version(
    history: DataFrame, keys: list[str], name: str, block: Column | None
) -> DataFrame:
    """Add a column ``name`` holding the key's next version, or null for its latest version."""
    negated = history.withColumn("_negated", -col(VERSION))
    with_next = add_preceding_max(
        negated, keys, "_negated", None if block is None else -block, _next="_negated"
    )
    return with_next.select(*history.columns, (-col("_next")).alias(name))


def build_change_feed_exprs(keys: list[str], value_columns: list[str]) -> list[str]:
    """Build SQL expressions that convert ``add_previous_values`` output into change feed rows.

    Each change yields an insert, a delete, or an update preimage and postimage.
    """

    def build_row_image(prefix: str, change_type: str) -> str:
        fields = ", ".join(f"{prefix}`{name}` AS `{name}`" for name in value_columns)
        return f"struct({fields}, '{change_type}' AS _change_type)"

    inserted = f"array({build_row_image('', INSERT)})"
    updated = f"array({build_row_image(f'{PREVIOUS}.', PREIMAGE)}, {build_row_image('', POSTIMAGE)})"
    deleted = f"array({build_row_image(f'{PREVIOUS}.', DELETE)})"
    changes = f"IF({PREVIOUS}.{DELETED} = false, IF({DELETED}, {deleted}, {updated}), IF({DELETED}, NULL, {inserted}))"
    return [*keys, f"inline({changes})", f"{VERSION} AS _commit_version"]


def _raise_conflict_error(keys: list[str]) -> Column:
    return raise_error(
        concat(lit(f"{CONFLICT_MESSAGE}: "), struct(*keys).cast("string"))
    )


def _latest_value_sql(column: str) -> str:
    return f"max_by(`{column}`, {VERSION}) AS `{column}`"
