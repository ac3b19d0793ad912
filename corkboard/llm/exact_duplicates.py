"""Exact deduplication that avoids data skew when one text makes up much of the corpus.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space.
Duplicates are aggregated in three stages. Each stage groups by the full text as well as its digest, so
a hash collision cannot merge different texts:

1. Each task does a map-side partial aggregation, so it shuffles each text only once.
2. Partial results are merged by digest and salt. Hot digests have many salt buckets, rare ones only one.
3. The per-bucket results of each hot digest are merged. Digests with one bucket skip this stage, so
   the bulk of the corpus is shuffled only once.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.llm.corpus import WHITESPACE, text_or_empty
from corkboard.operators.skew import MOST_HOT_KEYS, salt_bucket_count
from corkboard.session import staged

COPIES_PER_SALT = 500

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _aggregate_salted_groups(
    documents: DataFrame, copies_per_salt: int, hash_fn: Digest, *aggs: Column
) -> DataFrame:
    """Run stages 1 and 2: apply ``aggs`` to ``row`` by text and salt. ``content`` is null for unsalted groups."""
    # Single spaces are not matched, since replacing them would be a no-op.
    content = F.regexp_replace(text_or_empty(), rf"{WHITESPACE}{{2,}}|[\x09-\x0D]", " ")
    df = documents.select(F.struct("*").alias("row"), content.alias("content"))
    df = df.withColumn("digest", hash_fn(F.col("content")))
    salt_counts = df.groupBy("digest").agg(
        salt_bucket_count(F.count("*"), copies_per_salt).alias("salts")
    )
    hot_digests = (
        salt_counts.filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"), "digest")
        .limit(MOST_HOT_KEYS)
    )
    # Salting by partition ID preserves map-side aggregation and is deterministic across task retries.
    salt = F.pmod(F.spark_partition_id(), "salts")
    salted = df.join(
        F.broadcast(staged(hot_digests, "frequent-digests")), "digest", "left"
    ).withColumn("salt", salt)
    groups = salted.groupBy("digest", "salt", "content").agg(*aggs)
    return groups.withColumn(
        "content", F.when(F.col("salt").isNotNull(), F.col("content"))
    )


def exact_duplicate_groups(
    documents: DataFrame,
    copies_per_salt: int = COPIES_PER_SALT,
    hash_fn: Digest = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``digest`` for each row.

    Exactly one row per duplicate group is kept: the one with the smallest ``doc_id``, which is the group's
    ``keep_id``. Identical input rows are each counted and returned, but at most one of them is kept. A null
    ``doc_id`` sorts last. Null and empty texts are treated as equal. Other columns are ignored.
    """
    members = F.sort_array(F.collect_list("row.doc_id")).alias("members")
    groups = _aggregate_salted_groups(
        documents, copies_per_salt, hash_fn, members, F.count("*").alias("copies")
    )
    groups = staged(groups.withColumn("winner", F.get("members", 0)), "salt-groups")
    is_salted = F.col("salt").isNotNull()
    unsalted = groups.filter(~is_salted).withColumns(
        {"keep_id": F.col("winner"), "group_size": F.col("copies")}
    )

    # Exclude the member arrays from the final stage, which shuffles all salt buckets of a text to one task.
    text_window = Window.partitionBy("digest", "content")
    group_stats = groups.filter(is_salted).select(
        "digest",
        "salt",
        "content",
        F.min("winner").over(text_window).alias("keep_id"),
        F.sum("copies").over(text_window).alias("group_size"),
        (
            F.row_number().over(text_window.orderBy(F.asc_nulls_last("winner"), "salt"))
            == 1
        ).alias("wins"),
    )
    salted = groups.filter(is_salted).join(group_stats, ["digest", "salt", "content"])
    all_groups = unsalted.withColumn("wins", F.lit(True)).unionByName(salted)
    return all_groups.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1))
    ).select(
        F.get("members", "place").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("wins") & (F.col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    copies_per_salt: int = COPIES_PER_SALT,
    hash_fn: Digest = sha256,
) -> DataFrame:
    """Return the rows that :func:`exact_duplicate_groups` keeps, with all columns unchanged.

    Ties between duplicates with the same ``doc_id`` are broken arbitrarily.
    """
    doc_id = F.col("row.doc_id")
    min_id_row = F.min_by("row", F.struct(doc_id.isNull(), doc_id)).alias("row")
    groups = _aggregate_salted_groups(documents, copies_per_salt, hash_fn, min_id_row)
    merged = (
        groups.filter(F.col("salt").isNotNull())
        .groupBy("digest", "content")
        .agg(min_id_row)
    )
    return (
        groups.filter(F.col("salt").isNull())
        .select("row.*")
        .union(merged.select("row.*"))
    )
