"""Pipeline stages that turn raw documents into token ids. All except ``tokenize`` preserve the input columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from farelake.llm.bpe import BpeTokenizer
from farelake.llm.corpus import deduplicate_by_id, exclude_ids
from farelake.llm.decontamination import measure_contamination
from farelake.llm.language_id import UNDETERMINED, LanguageModel, has_letter
from farelake.llm.secret_scan import redact_secrets
from farelake.llm.simhash import near_duplicate_groups

# Text in one known language scores near 1, while a mix of four languages scores about 0.25.
MIN_LANGUAGE_SCORE = 0.15


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_LANGUAGE_SCORE
) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below ``min_score`` in every language.

    The score check is skipped if the model has no languages. Each row is evaluated independently.
    """
    if not model.languages:
        return docs.filter(has_letter("text"))
    scored_df = docs.select(
        struct("*").alias("doc"), model.predict("text").alias("best")
    )
    return scored_df.filter(
        (col("best.lang") != UNDETERMINED) & (col("best.score") >= min_score)
    ).select("doc.*")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_id``, then keep the document with the smallest id in each SimHash group."""
    deduped_df = deduplicate_by_id(docs)
    return exclude_ids(
        deduped_df, near_duplicate_groups(deduped_df).filter("doc_id != component_id")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_id``, then drop the documents flagged by ``measure_contamination``."""
    deduped_df = deduplicate_by_id(docs)
    return exclude_ids(
        deduped_df, measure_contamination(deduped_df, benchmark).filter("contaminated")
    )


def redact(docs: DataFrame) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars`` for the rows that change. No rows are dropped."""
    redacted_df = docs.select(
        struct("*").alias("doc"), redact_secrets("text").alias("clean")
    )
    updated_cols = {
        "text": col("clean"),
        "n_chars": expr("IF(clean <=> doc.text, doc.n_chars, length(clean))"),
    }
    return redacted_df.select(
        *(updated_cols.get(name, col("doc")[name]).alias(name) for name in docs.columns)
    )


def tokenize(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded`` text for each row. Null text yields no tokens."""
    encoded_df = docs.select("doc_id", tokenizer.round_trip("text").alias("tokens"))
    return encoded_df.selectExpr(
        "doc_id",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded",
    )
