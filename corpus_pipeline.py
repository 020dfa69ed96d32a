"""Pipeline that turns raw documents into a tokenized training corpus.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of the corpus tables, and
processes the full output of the previous stage. Each output is materialized before the next stage
starts, so losing an executor only recomputes part of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import stages
from farelake.llm.bpe import BpeTokenizer
from farelake.llm.corpus import configure_for_texts, read_table
from farelake.llm.language_id import fit_language_model
from farelake.llm.queries import TOKENIZER
from farelake.storage.workspace import materialize, scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that match no known language."""
    configure_for_texts(spark)
    return stages.filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    configure_for_texts(spark)
    return stages.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark table."""
    return stages.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder."""
    configure_for_texts(spark)
    return stages.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document, and decode it again to show what a model will see."""
    configure_for_texts(spark)
    return stages.tokenize(docs, BpeTokenizer(TOKENIZER))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_folder(spark) as scratch:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(final_stage(spark, docs, sf_dir))
