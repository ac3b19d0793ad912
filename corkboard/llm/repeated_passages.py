"""Exact substring deduplication: remove long byte sequences that occur more than once in a corpus.

The suffix index groups anchors with a common prefix into families. This module extracts each anchor's
context (the text windows that selected it) and compares the contexts within a family byte for byte.
Every window in a context contains its anchor, so the repeated windows form one contiguous span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.arrays import iter_chunks, flatten, to_binary
from corkboard.llm.joins import salted_join, salted_left_join, approx_semi_join
from corkboard.llm.spans import merge_spans, slices_outside_spans
from corkboard.llm.suffix_index import (
    TEXT_KEY,
    SuffixSampling,
    SuffixIndex,
    keyed_texts,
)
from corkboard.session import new_run_folder, staged

# Families larger than this are treated as hot keys and are not compared in a single task.
MAX_FAMILY_SIZE = 20_000


def _suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort disjoint slices of ``data``. Return their ranks and the longest common prefix (LCP) array in rank order."""
    slices = to_binary(data, np.column_stack([starts, ends]).ravel()).take(
        np.arange(len(starts)) * 2
    )
    order = pc.sort_indices(slices).to_numpy()
    lengths = (ends - starts)[order]
    width = lengths.max() + 1
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts[order]]
    mismatches = rows[1:] != rows[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return np.argsort(order), np.append(0, mismatches.argmax(axis=1))


def _repeated_windows(contexts: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the span of each context's windows that occur in another context at the same offset from the anchor.

    One suffix array is built forwards from the anchors and one backwards. Two windows are equal if and
    only if they fall in the same run of sufficiently long common prefixes in both arrays.
    """
    data, offsets = flatten(contexts["context"])
    bytes_before = contexts["before"].to_numpy()
    anchors = offsets[:-1] + bytes_before
    n_contexts = len(contexts)
    forward_rank, forward_lcp = _suffix_array(data, anchors, offsets[1:])
    backward_rank, backward_lcp = _suffix_array(
        data[::-1], len(data) - anchors[::-1], len(data) - offsets[-2::-1]
    )
    min_shift = np.full(n_contexts, min_bytes, np.int32)
    max_shift = np.full(n_contexts, -1, np.int32)
    for shift in range(bytes_before.max() + 1):
        forward_run = np.cumsum(forward_lcp < min_bytes - shift)[forward_rank]
        candidates = np.flatnonzero(np.bincount(forward_run)[forward_run] > 1)
        run_keys = (
            forward_run[candidates] * (n_contexts + 1)
            + np.cumsum(backward_lcp < shift)[
                backward_rank[n_contexts - 1 - candidates]
            ]
        )
        _, window_ids, counts = np.unique(
            run_keys, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[window_ids] > 1]
        min_shift[repeated], max_shift[repeated] = (
            np.minimum(min_shift[repeated], shift),
            shift,
        )
    anchor = contexts["anchor"].to_numpy()
    spans = [
        contexts["owner"],
        contexts["version"],
        pa.array(anchor - max_shift),
        pa.array(anchor - min_shift + min_bytes),
    ]
    return pa.record_batch(spans, [*TEXT_KEY, "start", "end"]).filter(max_shift >= 0)


def _spans_by_family(contexts: DataFrame, min_bytes: int) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for chunk in iter_chunks(batches, "context"):
            families = chunk["family"].to_numpy()
            # Buffer the last family, since it may continue in the next chunk.
            if last_family_start := int(np.searchsorted(families, families[-1])):
                yield _repeated_windows(
                    pa.concat_batches([*pending, chunk.slice(0, last_family_start)]),
                    min_bytes,
                )
                pending = []
            pending.append(chunk.slice(last_family_start))
        if pending:
            yield _repeated_windows(pa.concat_batches(pending), min_bytes)

    partitioned = contexts.repartition("family").sortWithinPartitions("family")
    return partitioned.mapInArrow(
        process_partition, "owner bigint, version int, start int, end int"
    )


def _spans_by_window(contexts: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeated spans for families of any size by deduplicating contexts and grouping by window hash."""
    hashed = staged(
        contexts.withColumn("variant", F.unhex(F.sha2("context", 256))),
        "crowded-contexts",
    )
    variants = hashed.groupBy("variant", "context").agg(F.count("*").alias("copies"))
    offsets = variants.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("context") - min_bytes))
    )
    window_hash = F.unhex(
        F.sha2(F.substr("context", F.col("offset") + 1, F.lit(min_bytes)), 256)
    )
    windows = offsets.select("variant", "copies", "offset", window_hash.alias("window"))
    counts = windows.groupBy("window").agg(
        F.sum("copies").alias("places"), F.count("*").alias("rows")
    )
    duplicate_hashes = staged(counts.filter(F.col("places") > 1), "shared-windows")
    repeated = salted_join(windows, duplicate_hashes, "window", "rows", "variant")
    offset_ranges = repeated.groupBy("variant", "copies").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    context_start = F.col("anchor") - F.col("before")
    span = [
        (context_start + F.col("first")).alias("start"),
        (context_start + F.col("last") + min_bytes).alias("end"),
    ]
    return salted_join(
        hashed, staged(offset_ranges, "variant-spans"), "variant", "copies", "owner"
    ).select(*TEXT_KEY, *span)


def _extract_contexts(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each matched suffix with its ``context``, once per row that contains its text."""

    def with_context(seed: Column) -> Column:
        context = F.substr(
            "data", seed["anchor"] - seed["before"] + 1, seed["before"] + seed["after"]
        )
        return seed.withField("context", context).dropFields("after")

    seeds_agg = F.collect_set(F.struct("anchor", "before", "after", "family")).alias(
        "seeds"
    )
    seeds = matches.repartition(*TEXT_KEY).groupBy(*TEXT_KEY).agg(seeds_agg)
    with_seeds = texts.join(seeds.hint("shuffle_hash"), TEXT_KEY)
    return with_seeds.select(*TEXT_KEY, F.inline(F.transform("seeds", with_context)))


def remove_indexed_repeats(
    documents: DataFrame, index: SuffixIndex, max_family_size: int = MAX_FAMILY_SIZE
) -> DataFrame:
    """Like :func:`remove_repeated_passages`, using an existing ``index`` built from exactly these ``documents``."""
    texts = keyed_texts(documents)
    min_bytes = index.sampling.min_bytes
    candidates = index.matches().filter("family IS NOT NULL")
    confirmed = index.matches().filter("family IS NULL")
    hot_families = staged(
        candidates.groupBy("family").count().filter(F.col("count") > max_family_size),
        "crowded-families",
    )
    with_counts = salted_left_join(candidates, hot_families, "family", "count", "owner")
    is_hot = F.col("count").isNotNull()
    spans = _spans_by_family(
        _extract_contexts(texts, with_counts.filter(~is_hot)), min_bytes
    )
    spans = spans.union(
        confirmed.selectExpr(*TEXT_KEY, "anchor - before", "anchor + after")
    )
    if not hot_families.isEmpty():
        hot_matches = staged(with_counts.filter(is_hot), "crowded-matches")
        spans = spans.union(
            _spans_by_window(
                _extract_contexts(
                    approx_semi_join(texts, hot_matches, "owner"), hot_matches
                ),
                min_bytes,
            )
        )

    spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
    spans_by_text = spans.repartition(*TEXT_KEY).groupBy(*TEXT_KEY).agg(spans_agg)
    # Both joins with the texts use the same join key, so Spark shuffles the texts only once.
    with_spans = texts.join(spans_by_text.hint("shuffle_hash"), TEXT_KEY, "left")
    remaining_slices = slices_outside_spans(F.col("data"), F.col("removed")).cast(
        "array<string>"
    )
    return with_spans.withColumn(
        "removed", merge_spans(F.coalesce("spans", F.array()))
    ).select(
        F.when(F.col("version") >= 0, F.col("owner")).alias("doc_id"),
        F.length("data").cast("bigint").alias("n_bytes"),
        "removed",
        F.concat_ws("", remaining_slices).cast("binary").alias("remaining"),
    )


def remove_repeated_passages(
    documents: DataFrame,
    sampling: SuffixSampling = SuffixSampling(),
    batches: int = 4,
    max_family_size: int = MAX_FAMILY_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` UTF-8 byte spans and the ``remaining`` bytes for every row.

    A byte is removed if it is in a substring of length ``min_bytes`` that also occurs elsewhere, in the same
    text or another. All occurrences are removed, and a span may split a multi-byte character. Rows are
    hashed into ``batches`` that are added to a new index in turn; the batch count does not affect the result.

    Duplicate rows are treated like any other repeat, regardless of ``doc_id``, which may be null. Other
    columns are ignored.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    spark = documents.sparkSession
    index = SuffixIndex(spark, new_run_folder(spark, "suffix-index"), sampling)
    for batch in range(batches):
        index.add(
            documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        )
    return remove_indexed_repeats(documents, index, max_family_size)
