"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts. For each
length, the plan maps rank ranges to sequences and offsets. Its size depends on the sequence length,
not on the corpus size. Pieces are then assigned to slots by joining on length and rank within length.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024), and Krell et al., "Efficient
Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.llm.corpus import complex_literal, index_range
from corkboard.llm.tokens import TOKEN_DTYPE
from corkboard.session import staged

SEQUENCE_TOKENS = 2048

# Each length gets one extra salt value per this many pieces, capped at the square root of its piece count.
PIECES_PER_SALT = 200

_PLACEMENT = ("sequence_id", "offset")


class SlotAllocation(NamedTuple):
    """Slot assignment for ``count`` pieces of a given ``length``, starting at ``first_rank``.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` pieces, contiguous from ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing bin packing on ``histogram[length]`` pieces of each length.

    Identically filled sequences are tracked as a single run. The run with the least sufficient free
    space is filled until no more pieces fit, which is equivalent to filling its sequences one by one.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    # Each run is (free space, first sequence, sequence count). The empty run is large enough for all pieces.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < total:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = free_space // length
            count = min(total - rank, per_sequence * n_sequences)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    count,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += count
            n_full, remainder = divmod(count, per_sequence)
            for n_added, run_size in (
                (per_sequence, n_full),
                (remainder, int(remainder > 0)),
                (0, n_sequences - n_full - (remainder > 0)),
            ):
                if run_size:
                    insort(
                        runs, (free_space - n_added * length, first_sequence, run_size)
                    )
                    first_sequence += run_size
    return plan


def split_into_pieces(
    tokenized: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append ``end_id`` to each row's ``token_ids`` and split only the rows that then exceed ``capacity``.

    Returns ``doc_id``, ``piece``, its ``start`` in the document, its ``length`` and its ``token_ids``.
    Null or empty ids produce one piece containing only the end token. Duplicate rows are split independently.
    """
    end_token = F.lit(end_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    terminated = tokenized.select(
        "doc_id",
        F.concat(F.coalesce("token_ids", F.lit(b"")), end_token).alias("whole"),
    )
    piece_bytes = capacity * TOKEN_DTYPE.itemsize
    piece_indices = index_range(F.ceil(F.length("whole") / piece_bytes).cast("int"))
    pieces = F.transform(
        piece_indices,
        lambda i: F.substr("whole", i * piece_bytes + 1, F.lit(piece_bytes)),
    )
    return terminated.select(
        "doc_id", F.posexplode(pieces).alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("token_ids") / TOKEN_DTYPE.itemsize).cast("bigint").alias("length"),
        "token_ids",
    )


def _rank_pieces(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int, pieces_per_lane: int
) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and its ``rank`` among pieces of that length.

    Frequent lengths are salted into buckets (``lane``), and ranks are offset by the preceding buckets' sizes.
    The bucket count is capped near the square root of the piece count, so neither window creates a large task.
    """
    counts = (histogram.get(length, 0) for length in range(capacity + 1))
    salt_counts = complex_literal(
        [min(count // pieces_per_lane, math.isqrt(count)) + 1 for count in counts],
        "array<int>",
    )
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), salt_counts[F.col("length").cast("int")]
    )
    salted = pieces.select(F.struct("*").alias("row"), "length", salt.alias("lane"))
    offset_window = Window.partitionBy("length").orderBy("lane")
    rank_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("first", F.sum("count").over(offset_window) - F.col("count"))
    )
    rank_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    rank = F.col("first") + F.row_number().over(rank_window) - 1
    return salted.join(rank_offsets.hint("shuffle_hash"), ["length", "lane"]).select(
        "row", "length", rank.alias("rank")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_lane: int = PIECES_PER_SALT,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own slot,
    including duplicates and rows with a null ``doc_id``. Slot assignment among equal-length pieces is
    arbitrary but deterministic. The rows are materialized and shuffled once with all their columns.
    """
    pieces = staged(pieces.drop(*_PLACEMENT), "pieces")
    histogram = dict(
        pieces.groupBy(F.coalesce("length", F.lit(0))).count().take(capacity + 1)
    )
    schema = pa.schema([(name, pa.int64()) for name in SlotAllocation._fields])
    plan = pa.Table.from_pylist(
        [allocation._asdict() for allocation in plan_slots(histogram, capacity)], schema
    )

    ranked = _rank_pieces(pieces, histogram, capacity, pieces_per_lane)
    assigned = ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length"
    )
    assigned = assigned.withColumn("slot", F.col("rank") - F.col("first_rank")).filter(
        "slot >= 0 AND slot < count"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + slot DIV per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.repartition("sequence_id").groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
