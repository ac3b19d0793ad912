"""Queries that run the corpus operators on a dataset folder with their production settings.

Large outputs, such as texts and token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.bpe import encode_and_decode, read_vocabulary
from corkboard.llm.corpus import read_corpus_table, read_documents
from corkboard.llm.exact_duplicates import exact_duplicate_groups
from corkboard.llm.languages import LanguageFilters
from corkboard.llm.licenses import find_licenses
from corkboard.llm.minhash import ChosenPath
from corkboard.llm.near_duplicates import near_duplicate_groups
from corkboard.llm.packing import split_into_pieces, pack_pieces
from corkboard.llm.quality import apply_quality_rules, add_quality_metrics
from corkboard.llm.repeated_passages import remove_repeated_passages
from corkboard.llm.secret_scan import SECRET_PATTERNS, find_secrets
from corkboard.llm.tokens import TOKEN_DTYPE, tokenize, resolve_tokenizer_path
from corkboard.llm.warc import recover_archives, write_archives
from corkboard.session import new_run_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% Jaccard similarity on word bigrams) and whether it is kept."""
    return near_duplicate_groups(
        read_documents(spark, sf_dir), ChosenPath(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of 400 bytes or more, and hash the remaining bytes."""
    return remove_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    tokenized = tokenize(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        by_word=True,
    )
    pieces = split_into_pieces(tokenized, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching license, its Dice score, and all findings with their word offsets."""

    def format_finding(finding: Column) -> Column:
        return F.concat_ws(":", finding["license"], finding["start"], finding["end"])

    scanned = find_licenses(read_documents(spark, sf_dir)).withColumn(
        "dice", F.array_max("licenses.dice")
    )
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_findings"),
        F.get(
            "licenses.license",
            F.array_position("licenses.dice", F.col("dice")).cast("int") - 1,
        ).alias("license"),
        "dice",
        F.concat_ws(",", F.transform("licenses", format_finding)).alias("findings"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is kept."""
    groups = exact_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on a 75% split. The rest are flagged as held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = read_documents(spark, sf_dir).withColumn("held_out", fold.eqNullSafe(2))
    return LanguageFilters.fit(documents.filter(fold != 2)).predict(
        documents, carry=["doc_id", "held_out"]
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: a match count per known pattern, a digest of those spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether it is kept after host-level filtering."""
    metrics = add_quality_metrics(
        read_documents(spark, sf_dir).select("doc_id", "source", "text")
    )
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return apply_quality_rules(metrics.drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "host_rejected",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, using revisit records for duplicate payloads, and read each record back."""
    folder = new_run_folder(spark, "archives")
    write_archives(
        read_corpus_table(spark, sf_dir, "pages", "page_id"), f"{folder}/files"
    )
    return recover_archives(
        spark, f"{folder}/files", f"{folder}/gaps", with_payloads=False
    ).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    vocabulary = read_vocabulary(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return encode_and_decode(read_documents(spark, sf_dir), vocabulary).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
