"""Turn raw documents into packed training sequences: filter, drop exact and near duplicates, redact and pack.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but the
last preserve the document schema. Nulls, duplicate rows, extra columns and empty tables are handled
as documented by the operators in ``corkboard.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.corpus import read_documents
from corkboard.llm.exact_duplicates import drop_exact_duplicates
from corkboard.llm.near_duplicates import drop_near_duplicates
from corkboard.llm.packing import split_into_pieces, pack_pieces
from corkboard.llm.quality import drop_low_quality
from corkboard.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER
from corkboard.llm.secret_scan import redact_secrets
from corkboard.llm.tokens import tokenize, resolve_tokenizer_path
from corkboard.session import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a low-quality source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of documents linked by 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if that column is present. No documents are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a training sequence."""
    pieces = split_into_pieces(
        tokenize(docs, resolve_tokenizer_path(WORD_TOKENIZER), by_word=True),
        END_OF_DOCUMENT,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result as Parquet.

    Once a stage's result is written, its scratch tables and the previous result are released. The shared
    directory therefore holds one stage's input, scratch and output at a time, and only the final result at the end.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_documents(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
