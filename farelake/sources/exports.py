"""Readers for an exported data folder, which holds one Parquet input table per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import (
    BRONZE,
    GOLD,
    LONG,
    MESSAGE,
    SILVER,
    STRING,
    TIMESTAMP,
    VERSIONED,
    ZONES,
    build_schema,
)
from farelake.session import configure
from farelake.storage import catalog
from farelake.storage.folders import Folder, stream_folder
from farelake.storage.subscriptions import subscribe

FILE_LINES = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

SCHEMAS = {
    "zones": ZONES,
    # Raw CSV lines of the next version of the zone lookup.
    "zone_csv_lines": build_schema(line_no=LONG, line_text=STRING),
    # Raw lines from the archive and drop folder files, and the broker's message log.
    "trip_csv_lines": FILE_LINES,
    "trip_json_lines": build_schema(FILE_LINES, landed_at=TIMESTAMP),
    "trip_messages": MESSAGE,
    # The rows of each layer, with the commit version that wrote them.
    "bronze_trips": build_schema(BRONZE, VERSIONED),
    "silver_trips": build_schema(SILVER, VERSIONED),
    "gold_updates": build_schema(VERSIONED, GOLD),
}


class ExportedTable:
    """A read-only table backed by the file or folder ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = configure(spark)
        self.schema = SCHEMAS[name]
        self.folder = Folder(spark, data_dir) / f"{name}.parquet"

    def read(self) -> DataFrame:
        """Read all rows using the declared schema."""
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def read_stream(
        self, max_files: int | None = None, reader: Folder | None = None
    ) -> DataFrame:
        """Stream the table's files in place, without copying them."""
        subscribe(reader, self.folder)
        return stream_folder(self.folder, self.schema, max_files)

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``."""
        catalog.create_table(name, self.schema, self.folder)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for the lake and read the exported table ``name``."""
    return ExportedTable(spark, data_dir, name).read()
