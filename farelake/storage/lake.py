"""The lake's four tables, stored under one root and registered in a SQL database."""

import re
from functools import partial

from pyspark.sql import DataFrame

from farelake.operators.totals import BUSY_PASSENGER_THRESHOLD
from farelake.schemas import (
    BRONZE,
    BRONZE_LINEAGE,
    GOLD,
    GOLD_KEY,
    SILVER,
    VERSION,
    ZONES,
    total_of,
    add_amount_fields,
)
from farelake.session import configure
from farelake.storage import catalog
from farelake.storage.edition_table import SnapshotTable
from farelake.storage.feed_table import ChangeFeedTable
from farelake.storage.folders import Folder
from farelake.storage.monthly_table import MonthlyTable

LAYERS = ("bronze", "silver", "gold")
TABLES = (*LAYERS, "zones")

# Maps each view to the base table it is registered with.
_VIEW_BASE_TABLES = {"gold_changes": "gold", "busy_hours": "gold"}


class Lake:
    """A data lake that stores each layer and its stream checkpoints in ``<root>/<layer>/generation=<number>``.

    Resetting a layer starts a new generation, which resets its data, aggregation state and stream
    offsets together without deleting any files. Every commit refreshes the layer's catalog entries,
    so the new data is visible to SQL queries in the session.
    """

    def __init__(self, root: Folder, database: str | None = None):
        self.spark = configure(root.spark)
        self.root = root
        self.database = database or re.sub(r"\W", "_", root.name, flags=re.ASCII)

    @property
    def zones(self) -> SnapshotTable:
        """The zone lookup table, with one row per ID."""
        return SnapshotTable(self.root / "zones", ZONES, partial(self.renew, "zones"))

    @property
    def bronze(self) -> MonthlyTable:
        """Raw trips, each with an ID and its fleet's color."""
        schema = add_amount_fields(BRONZE, self.added_fields)
        refresh = partial(self.renew, "bronze")
        return MonthlyTable(
            self._generation("bronze"), schema, None, "id", BRONZE_LINEAGE, refresh
        )

    @property
    def silver(self) -> MonthlyTable:
        """Trips with parsed timestamps, enriched with zone names."""
        schema = add_amount_fields(SILVER, self.added_fields)
        refresh = partial(self.renew, "silver")
        return MonthlyTable(
            self._generation("silver"), schema, "pickup_time", "id", on_commit=refresh
        )

    @property
    def gold(self) -> ChangeFeedTable:
        """Totals per color, pickup zone and hour, with their change feed."""
        schema = add_amount_fields(GOLD, map(total_of, self.added_fields))
        refresh = partial(self.renew, "gold")
        return ChangeFeedTable(
            self._generation("gold"),
            schema,
            GOLD_KEY,
            "pickup_start_time",
            on_commit=refresh,
        )

    @property
    def added_fields(self) -> list[str]:
        """The names of the amount columns added by ``add_field``."""
        return sorted(self.root.labels("field"))

    def add_field(self, name: str) -> None:
        """Add an amount column from the source files to bronze and silver, and its sum ``total_<name>`` to gold.

        No files are rewritten: the column is null for existing rows. Streams pick it up on their next start.
        Gold must be loaded additively or be reset, since checkpointed aggregation state cannot gain a column.
        """
        reserved_names = {
            *BRONZE.names,
            *BRONZE_LINEAGE.names,
            *SILVER.names,
            *GOLD.names,
            VERSION,
            "month",
        }
        if (
            not re.fullmatch(r"[a-z][a-z0-9_]*", name)
            or {name, total_of(name)} & reserved_names
        ):
            raise ValueError(
                f"a new field needs an unused name in lower case, not {name!r}"
            )
        (self.root / f"field={name}").create()
        self.renew(*LAYERS)

    def reset(self, layer: str) -> None:
        """Empty ``layer`` and its downstream layers. Their streams must be stopped first."""
        affected_layers = LAYERS[LAYERS.index(layer) :]
        self._begin_generations(affected_layers)
        self.renew(*affected_layers)

    def register(self, *tables: str) -> None:
        """Create the database if it does not exist and register ``tables`` (default: all) in the catalog."""
        catalog.create_database(self.database, self.root / "catalog")
        for name in tables or TABLES:
            self._define(name)

    def set_up(self) -> None:
        """Create the database and its tables, resetting all three layers even if they already contain data."""
        self._begin_generations(LAYERS)
        self.register()

    def renew(self, *tables: str) -> None:
        """Refresh any of ``tables`` that are registered so that SQL queries read their current files."""
        if self.spark.catalog.databaseExists(self.database):
            for name in tables:
                if name in TABLES and self.spark.catalog.tableExists(
                    f"{self.database}.{name}"
                ):
                    self._define(name)

    def table(self, name: str) -> DataFrame:
        """Read a registered table with all data committed so far, including commits from other processes."""
        self.renew(_VIEW_BASE_TABLES.get(name, name))
        return self.spark.table(f"{self.database}.{name}")

    def sql(self, query: str) -> DataFrame:
        """Run ``query`` against all data committed so far, with the lake's database as the default."""
        self.renew(*TABLES)
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def obsolete_folders(self) -> list[Folder]:
        """Return the folders that a retention job may delete once no reader needs older versions."""
        old_generations = [
            self.root / layer / f"generation={number}"
            for layer in LAYERS
            for number in (self.root / layer).numbers("generation")[:-1]
        ]
        tables = (self.zones, self.bronze, self.silver, self.gold)
        return old_generations + [
            folder for table in tables for folder in table.obsolete_folders()
        ]

    def _begin_generations(self, layers: tuple[str, ...]) -> None:
        # Reset downstream layers first, so an interruption cannot leave totals that a rebuild would double-count.
        for layer in reversed(layers):
            generations = (self.root / layer).numbers("generation")
            (
                self.root / layer / f"generation={max(generations, default=-1) + 1}"
            ).create()

    def _define(self, name: str) -> None:
        table = getattr(self, name)
        table.register(f"{self.database}.{name}")
        if name == "gold":
            busy_hours_sql = f"FROM {self.database}.gold WHERE total_passengers > {BUSY_PASSENGER_THRESHOLD}"
            columns = ", ".join(table.schema.names)
            catalog.create_view(
                self.spark,
                f"{self.database}.busy_hours",
                f"SELECT {columns} {busy_hours_sql}",
            )

    def _generation(self, layer: str) -> Folder:
        layer_dir = self.root / layer
        return (
            layer_dir / f"generation={max(layer_dir.numbers('generation'), default=0)}"
        )
