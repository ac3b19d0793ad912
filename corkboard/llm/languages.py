"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are
interleaved, with one bit per language in every slot. ANDing an n-gram's slots gives a bitmask of all the
languages that contain it, so one lookup covers any number of languages. A text is assigned the language
with the most hits after subtracting that filter's expected false positives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.llm.arrays import (
    iter_chunks,
    code_points,
    map_column,
    parent_indices,
    splitmix64,
)
from corkboard.llm.corpus import text_or_empty
from corkboard.session import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# A task flushes its buffered n-gram counts once they exceed this many rows.
_COUNTS_PER_TASK = 1_000_000
_CHUNK_BYTES = 2**19

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection and sizing parameters for the Bloom filters.

    An n-gram with a length in ``orders`` is added to a language's filter if its relative frequency in that
    language is at least ``min_frequency`` and no other language uses it over ``max_ratio`` times as often.
    ``min_frequency`` bounds the filter's load for any corpus; ``max_ratio`` excludes quoted foreign text.
    """

    orders: Sequence[int] = (2, 4)
    min_frequency: float = 1e-5
    max_ratio: float = 2.0
    slots: int = 2**19
    hashes: int = 3


def _lowercase_lookup() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    case_map = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    case_map[code_points(letters)] = code_points(
        letter.lower()[0] for letter in letters
    )
    return case_map[: np.flatnonzero(case_map)[-1] + 2]


def _hash_ngrams(
    texts: pa.Array, orders: Sequence[int], case_map: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the text indices and hashes of all character n-grams within space-padded words."""
    padded = [f" {text} " for text in texts.to_pylist()]
    letters = case_map.take(code_points(padded), mode="clip")
    text_indices = parent_indices(np.array(list(map(len, padded))))
    is_letter = letters > 0
    hashes = letters.astype(np.uint64)
    within_word = is_letter
    for order in range(1, max(orders) + 1):
        if order > 1:
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[order - 1 :]
            prev_is_letter = is_letter[order - 2 : -1]
            within_word = (
                within_word[:-1] & prev_is_letter
                if order > 2
                else prev_is_letter | is_letter[1:]
            )
        if order in orders:
            yield text_indices[: len(hashes)][within_word], splitmix64(
                hashes[within_word] ^ np.uint64(order << 56)
            )


def _count_ngrams(labeled: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count the occurrences of each ``gram`` per ``lang``, pre-aggregating within each task."""
    case_map = _lowercase_lookup()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []

        def flush() -> list[pa.RecordBatch]:
            sums = (
                pa.concat_tables(buffer)
                .group_by(["lang", "gram"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            buffer.clear()
            return (
                sums.select(["lang", "gram", "n_sum"])
                .rename_columns(["lang", "gram", "n"])
                .to_batches()
            )

        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            for lang in chunk["lang"].unique():
                for _, hashes in _hash_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)),
                    orders,
                    case_map,
                ):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    buffer.append(
                        pa.table(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )
                    )
            if sum(map(len, buffer)) > _COUNTS_PER_TASK:
                yield from flush()
        if buffer:
            yield from flush()

    partial_counts = labeled.mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first. Language i is bit i % 8 of row i // 8 of ``slices``."""

    languages: list[str]
    slices: np.ndarray
    design: FilterConfig

    @staticmethod
    def fit(
        documents: DataFrame, config: FilterConfig = FilterConfig()
    ) -> LanguageFilters:
        """Fit the filters on all rows with a non-null ``text`` and ``lang``. Rows are not deduplicated."""
        labeled = documents.filter(F.col("lang").isNotNull()).select(
            "lang", text_or_empty().alias("text")
        )
        counts = staged(_count_ngrams(labeled, config.orders), "gram-counts")
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("total"))
            .orderBy(F.desc("total"), "lang")
        )
        langs = totals.limit(MAX_LANGUAGES + 1).toArrow()
        if len(langs) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")
        indexed_langs = documents.sparkSession.createDataFrame(
            langs.append_column("bit", [np.arange(len(langs))])
        )

        ngrams = counts.join(F.broadcast(indexed_langs), "lang").withColumn(
            "frequency", F.col("n") / F.col("total")
        )
        frequent = ngrams.filter(F.col("frequency") >= config.min_frequency)
        with_max_frequency = frequent.withColumn(
            "highest", F.max("frequency").over(Window.partitionBy("gram"))
        )
        selected = with_max_frequency.filter(
            F.col("frequency") * config.max_ratio >= F.col("highest")
        )
        base = F.col("gram").bitwiseAND(0xFFFFFFFF)
        stride = F.shiftrightunsigned("gram", 32)
        slots = F.array(
            *((base + probe * stride) % config.slots for probe in range(config.hashes))
        )
        bits = selected.select(
            F.expr("bit DIV 8").alias("row"), F.explode(slots).alias("slot"), "bit"
        )
        masks = (
            bits.groupBy("row", "slot")
            .agg(F.expr("bit_or(shiftleft(1, int(bit % 8)))"))
            .toArrow()
        )

        slices = np.zeros((len(langs) // 8 + 1, config.slots), np.uint8)
        row, slot, mask = (column.to_numpy() for column in masks.columns)
        slices[row, slot] = mask
        return LanguageFilters(langs["lang"].to_pylist(), slices, config)

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        bits_set = np.concatenate(
            [np.bincount(row, minlength=256) @ _BITS_OF_BYTE for row in self.slices]
        )
        return (
            bits_set[: len(self.languages)] / self.design.slots
        ) ** self.design.hashes

    def predict(
        self, documents: DataFrame, carry: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``carry`` columns, ``lang_pred`` and ``score`` for each row, based only on its full text.

        The score is the language's share of all hits after false positive correction. Ties go to the more
        frequent language. Texts that are null or have no letters get ``und`` with score 0, as do all texts
        if the model is empty.
        """
        case_map = _lowercase_lookup()
        fp_rates = self.false_positive_rates()
        labels = np.array([*self.languages, UNDETERMINED], object)

        def classify(texts: pa.Array) -> list[np.ndarray]:
            hits, totals = self._popcounts(texts, case_map)
            corrected = np.maximum(hits - totals[:, None] * fp_rates, 0) / np.maximum(
                1 - fp_rates, np.finfo(float).eps
            )
            scores = np.column_stack([corrected, np.zeros(len(texts))])
            score_sums = scores.sum(axis=1)
            best_idx = np.where(totals > 0, scores.argmax(axis=1), -1)
            return [
                labels[best_idx],
                scores.max(axis=1) / np.where(score_sums > 0, score_sums, 1),
            ]

        return map_column(
            documents,
            text_or_empty(),
            carry,
            "lang_pred string, score double",
            classify,
            _CHUNK_BYTES,
        )

    def _popcounts(
        self, texts: pa.Array, case_map: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's filter hit count per language and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.slices), 8))
        totals = np.zeros(len(texts))
        for text_indices, hashes in _hash_ngrams(texts, self.design.orders, case_map):
            base, stride = (hashes & 0xFFFFFFFF).view(np.int64), (hashes >> 32).view(
                np.int64
            )
            slots = [
                (base + probe * stride) % self.design.slots
                for probe in range(self.design.hashes)
            ]
            totals += np.bincount(text_indices, minlength=len(texts))
            for row_idx, row in enumerate(self.slices):
                masks = np.bitwise_and.reduce(
                    [row[probe_slots] for probe_slots in slots]
                )
                mask_counts = np.bincount(
                    text_indices * 256 + masks, minlength=len(texts) * 256
                ).reshape(-1, 256)
                hits[:, row_idx] += mask_counts @ _BITS_OF_BYTE
        return hits.reshape(len(texts), -1)[:, : len(self.languages)], totals
