"""An incremental text index, stored as LSM-style levels of sparse suffix arrays.

Each new batch of documents gets its own suffix array, which is merge-joined against every level of
the index to find suffixes with a common prefix and then added as a level. Levels with the same batch
count are merged, like carries in a binary counter. After n batches there are at most log2(n) + 1
levels, and the same bound applies to the number of times a suffix is rewritten.

The arrays are sparse. Each window of ``min_bytes`` selects one suffix as its anchor (a minimizer) based
only on content, so identical windows select the same anchor and no long match is missed. Adjacent
windows usually share an anchor, leaving about two suffixes per window length of text.

Each level is a table bucketed and sorted by the first ``depth`` bytes of its suffixes, so scanning and
merging levels are sort-merge operations that need no shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corkboard.llm.arrays import iter_chunks, flatten, concat_ranges, to_binary
from corkboard.llm.corpus import text_or_empty
from corkboard.operators.relational import union_by_name
from corkboard.sources.bucketed import BucketSpec
from corkboard.sources.files import HadoopFiles, escape_glob

TEXT_KEY = ["owner", "version"]

# The windows that selected the suffix at offset ``anchor`` cover bytes [anchor - before, anchor + after) of the text.
POSITION_COLUMNS = [*TEXT_KEY, "anchor", "before", "after"]
_POSITION_SCHEMA = "owner bigint, version int, anchor int, before int, after int"
_ENTRY_SCHEMA = (
    f"prefix binary, lane int, {_POSITION_SCHEMA}, repeated boolean, settled boolean"
)
_MATCH_SCHEMA = f"family bigint, {_POSITION_SCHEMA}"

_KEY = ["prefix", "lane"]
_WORD_BYTES = 8


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Return each text as binary ``data`` with a non-null ``TEXT_KEY``.

    ``owner`` is the ``doc_id``, and ``version`` distinguishes different texts with the same ID. If the
    ID is null, ``owner`` is the hash of the text and ``version`` is negative.
    """
    text = text_or_empty()
    doc_id = F.col("doc_id").cast("bigint")
    return documents.select(
        F.coalesce(doc_id, F.xxhash64(text)).alias("owner"),
        F.when(doc_id.isNull(), -1)
        .otherwise(F.shiftrightunsigned(F.hash(text), 1))
        .alias("version"),
        text.cast("binary").alias("data"),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _has_two_prior_copies(
    data: bytes, starts: np.ndarray, anchors: np.ndarray, ends: np.ndarray
) -> list[bool]:
    """Flag each slice of ``data`` whose content and relative anchor offset match at least two earlier slices."""
    counts, flags = Counter(), []
    for start, anchor, end in zip(starts.tolist(), anchors.tolist(), ends.tolist()):
        key = anchor - start, data[start:end]
        counts[key] += 1
        flags.append(counts[key] > 2)
    return flags


@dataclass(frozen=True)
class SuffixSampling:
    """Samples enough suffixes to find every match of at least ``min_bytes``, keyed by a ``depth``-byte prefix."""

    min_bytes: int = 400
    depth: int = 48

    def __post_init__(self):
        if not _WORD_BYTES <= self.depth <= self.min_bytes:
            raise ValueError(f"The depth must be from {_WORD_BYTES} to min_bytes.")

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchors of each text as suffix array rows, pre-aggregating duplicates within each chunk.

        Duplicate prefixes are marked ``repeated`` up front. Only the first, in ``lane`` 0, needs to be joined
        with the rest of the index. The others are salted with distinct lanes to avoid bucket skew.

        Anchors whose windows have all been seen twice are marked ``settled``, and consecutive ones collapse
        into one row. This keeps periodic text (an anchor in every period) and heavily duplicated text cheap.
        """
        for chunk in iter_chunks(batches, "data"):
            data, offsets = flatten(chunk["data"])
            window_starts = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - self.min_bytes + 1, 0)
            )
            if not len(window_starts):
                continue
            window_anchors = self._picks(data)[window_starts]
            first_indices = np.flatnonzero(np.diff(window_anchors, prepend=-1))
            anchors = window_anchors[first_indices]
            starts = window_starts[first_indices]
            ends = np.maximum.reduceat(window_starts, first_indices) + self.min_bytes
            text_indices = np.searchsorted(offsets, anchors, "right") - 1

            prefix_bytes = sliding_window_view(data, self.depth)[anchors]
            prefixes = to_binary(
                prefix_bytes.ravel(), np.arange(len(anchors) + 1) * self.depth
            )
            codes = prefixes.dictionary_encode().indices.to_numpy()
            counts = np.bincount(codes)
            lanes = np.empty(len(codes), np.int32)
            lanes[np.argsort(codes, kind="stable")] = concat_ranges(0, counts)
            repeated = counts[codes] > 1
            settled = np.zeros(len(codes), bool)
            settled[repeated] = _has_two_prior_copies(
                data.tobytes(), starts[repeated], anchors[repeated], ends[repeated]
            )

            output_indices = np.flatnonzero(
                np.append(
                    True,
                    ~(
                        settled[1:]
                        & settled[:-1]
                        & (text_indices[1:] == text_indices[:-1])
                    ),
                )
            )
            ends[output_indices] = np.maximum.reduceat(ends, output_indices)
            columns = {
                "prefix": prefixes,
                "lane": lanes,
                **{name: chunk[name].take(text_indices) for name in TEXT_KEY},
                "anchor": (anchors - offsets[text_indices]).astype(np.int32),
                "before": (anchors - starts).astype(np.int32),
                "after": (ends - anchors).astype(np.int32),
                "repeated": repeated,
                "settled": settled,
            }
            yield pa.record_batch(columns).take(output_indices)

    def _picks(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset: the first suffix whose leading 8-byte word has the minimum hash."""
        words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)
        sort_keys = (words * np.uint64(0x9E3779B97F4A7C15)) >> 32 << 32 | np.arange(
            len(words), dtype=np.uint64
        )
        return (
            _sliding_minimum(sort_keys, self.min_bytes - self.depth + 1) & 0xFFFFFFFF
        ).view(np.int64)


def _match_struct(table_alias: str) -> Column:
    family = F.when(~F.col(f"{table_alias}.settled"), F.xxhash64("prefix"))
    return F.struct(
        family.alias("family"),
        *(F.col(f"{table_alias}.{name}") for name in POSITION_COLUMNS),
    )


class SuffixIndex:
    """A suffix index stored in ``folder``. An existing index is resumed with its original sampling and bucket count.

    Size ``buckets`` for the index's eventual size; it defaults to the session's number of shuffle
    partitions. A batch is committed only after all its files are written, so a failed :meth:`add` is
    safe to retry. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampling: SuffixSampling = SuffixSampling(),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFiles(spark)
        self._own_arrays: set[str] = set()
        state = {
            "sampling": asdict(sampling),
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [],
            "matches": [],
        }
        if state_files := self._files.matching(folder, "after-*.json"):
            state = json.loads(self._files.read_text(f"{folder}/{state_files[-1]}"))
        self._state = state
        self.sampling = SuffixSampling(**state["sampling"])
        self._layout = BucketSpec(_KEY, state["buckets"])

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return both sides of its :meth:`matches` within the batch and with earlier batches."""
        entries = keyed_texts(documents).mapInArrow(
            self.sampling.entries, _ENTRY_SCHEMA
        )
        array_name = self._write(entries)
        levels = list(self._state["levels"])
        matches_name = self._scan(array_name, [name for _, name in levels])
        size, level_name, merged_names = 1, array_name, []
        while levels and levels[-1][0] == size:
            merged_names += [levels.pop()[1], level_name]
            size = 2 * size
            level_name = self._merge(*merged_names[-2:])

        state = self._state | {
            "levels": [*levels, [size, level_name]],
            "matches": [*self._state["matches"], matches_name],
        }
        self._files.write_text(
            f"{self.folder}/after-{len(state['matches']):08d}.json", json.dumps(state)
        )
        self._state = state
        for name in self._own_arrays.intersection(merged_names):
            self._files.remove(f"{self.folder}/{name}")
        return self._read_matches([matches_name])

    def matches(self) -> DataFrame:
        """Return the ``POSITION_COLUMNS`` of every suffix that shares its prefix with another.

        Suffixes with the same prefix share a ``family``. A null family marks a range known to be fully
        duplicated. A suffix is listed again for each later batch that matched it.
        """
        return self._read_matches(self._state["matches"])

    def _scan(self, array_name: str, level_names: list[str]) -> str:
        """Write a new suffix array's matches, both within itself and against each level. Return the output name."""
        new_entries = self._read(array_name).alias("fresh")
        with_counts = new_entries.withColumn(
            "copies", F.count("*").over(Window.partitionBy(*_KEY))
        )
        match_dfs = [
            with_counts.filter(F.col("repeated") | (F.col("copies") > 1)).select(
                F.inline(F.array(_match_struct("fresh")))
            )
        ]
        for level_name in level_names:
            pairs = new_entries.join(
                self._distinct(level_name).alias("known").hint("merge"), _KEY
            )
            match_dfs.append(
                pairs.select(
                    F.inline(F.array(_match_struct("fresh"), _match_struct("known")))
                )
            )
        name = f"matches-{uuid.uuid4().hex[:12]}"
        union_by_name(match_dfs).write.parquet(
            f"{self.folder}/{name}", compression="zstd"
        )
        return name

    def _merge(self, older_name: str, newer_name: str) -> str:
        """Merge two sorted arrays, bucket by bucket, into a new one."""
        sides = [self._distinct(array_name) for array_name in (older_name, newer_name)]
        values = F.struct(*sides[0].drop(*_KEY).columns)
        left, right = (
            side.select(*_KEY, values.alias(name))
            for side, name in zip(sides, ["one", "other"])
        )
        joined = left.join(right.hint("merge"), _KEY, "full").withColumn(
            "entry", F.coalesce("one", "other")
        )
        return self._write(joined.select(*_KEY, "entry.*"), in_buckets=True)

    def _distinct(self, array_name: str) -> DataFrame:
        """Deduplicate suffixes by prefix. Duplicates are already reported, and later matches need only one of them."""
        entries = self._read(array_name).filter(F.col("lane") == 0)
        row_number = F.row_number().over(
            Window.partitionBy(*_KEY).orderBy(*POSITION_COLUMNS)
        )
        return (
            entries.withColumn("place", row_number)
            .filter(F.col("place") == 1)
            .drop("place")
        )

    def _write(self, entries: DataFrame, in_buckets: bool = False) -> str:
        name = f"suffixes-{uuid.uuid4().hex[:12]}"
        self._layout.write(
            entries, f"{self.folder}/{name}", in_buckets, compression="zstd"
        )
        self._own_arrays.add(name)
        return name

    def _read(self, array_name: str) -> DataFrame:
        return self._layout.read(
            self.spark, f"{self.folder}/{array_name}", _ENTRY_SCHEMA
        )

    def _read_matches(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(
            *(escape_glob(f"{self.folder}/{n}") for n in names)
        )
