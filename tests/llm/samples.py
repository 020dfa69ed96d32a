"""Helpers for building small test tables. All text here is synthetic."""

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = "anchor best bytes clean count doc fingerprint part position row shard size start status term total".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with those the operators use."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMNS
            if name not in spark_schema.names
        }
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_duplicates_and_null_ids(docs_df: DataFrame) -> DataFrame:
    """Append two copies of the first two documents: one unchanged and one with null IDs."""
    duplicates_df = docs_df.where("doc_id < 2")
    return docs_df.union(duplicates_df).union(
        duplicates_df.withColumn("doc_id", lit(None))
    )


def read_corpus_table(corpus: Path, name: str) -> list[dict]:
    return pq.read_table(corpus / f"{name}.parquet").to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dictionary indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu re sa ti vo ze bu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
