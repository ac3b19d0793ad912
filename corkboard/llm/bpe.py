"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Instead of merging one word at a time, each task concatenates the distinct words of its partition,
one chunk of text at a time, and indexes every adjacent symbol pair by merge rank. Merges are applied
in ascending rank order, each vectorized over all its positions, and only the pairs adjacent to a
merge are reindexed. Ranks that do not occur cost nothing, and no shuffle is required.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    flatten,
    map_column,
    concat_ranges,
    to_binary,
)
from corkboard.llm.byte_level import Vocabulary, WordSplitter
from corkboard.llm.corpus import text_or_empty
from corkboard.llm.tokens import TOKEN_DTYPE, WordCache, read_tokenizer

# Each rank has a fixed overhead per chunk, so use larger chunks than the default to amortize it.
CHUNK_BYTES = 4 * 2**20

# Sentinel that separates words and replaces a symbol that was merged into its predecessor.
_NO_SYMBOL = -1
_NO_RANK = -1


class PairIndex:
    """A doubly linked list of ``symbols``, with the positions of mergeable pairs indexed by rank.

    Uses lazy deletion: a pair invalidated by an adjacent merge stays indexed and is skipped when its rank is applied.
    """

    def __init__(self, symbols: np.ndarray, merges: np.ndarray):
        self.symbols, self._merges = symbols, merges
        self._ranks = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._next = np.arange(len(symbols)) + 1
        self._previous = np.arange(len(symbols)) - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._index(np.arange(len(symbols) - 1))

    def merge_all(self) -> None:
        while self._active:
            self._merge(heapq.heappop(self._active))

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions`` by merge rank."""
        ranks = self._ranks.get_indexer(
            self.symbols[positions] << 32 | self.symbols[self._next[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        run_starts = np.flatnonzero(
            ranks != np.concatenate([[_NO_RANK], ranks[:-1]])
        ).tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left_id, right_id, merged_id = self._merges[rank]
        left_pos = np.concatenate(self._positions.pop(rank))
        left_pos = left_pos[
            (self.symbols[left_pos] == left_id)
            & (self.symbols[self._next[left_pos]] == right_id)
        ]
        if not len(left_pos):
            return
        if left_id == right_id:
            left_pos = self._every_other(np.sort(left_pos))
        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        self.symbols[left_pos], self.symbols[right_pos] = merged_id, _NO_SYMBOL
        self._next[left_pos], self._previous[next_pos] = next_pos, left_pos
        # Skip predecessors that were also just merged, since left_pos already covers their pairs.
        prev_pos = self._previous[left_pos]
        self._index(
            np.concatenate([prev_pos[self.symbols[prev_pos] != merged_id], left_pos])
        )

    def _every_other(self, left_pos: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of a repeated symbol by keeping every other pair, starting from the left."""
        overlaps = np.append(False, self._next[left_pos[:-1]] == left_pos[1:])
        indices = np.arange(len(left_pos))
        return left_pos[(indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0]


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Encode each word as token ids. Special tokens are mapped to a single symbol before merging."""
    data, offsets = flatten(words)
    lengths = np.diff(offsets)
    starts = offsets + np.arange(len(offsets)) + 1
    symbols = np.full(starts[-1], _NO_SYMBOL)
    symbols[concat_ranges(starts[:-1], lengths)] = vocabulary.byte_ids[data]
    for token, token_id in vocabulary.specials.items():
        is_token = pc.equal(words, token.encode()).to_numpy(zero_copy_only=False)
        symbols[concat_ranges(starts[:-1][is_token], lengths[is_token])] = _NO_SYMBOL
        symbols[starts[:-1][is_token]] = token_id
    PairIndex(symbols, vocabulary.merges).merge_all()
    is_symbol = symbols != _NO_SYMBOL
    return symbols[is_symbol].astype(TOKEN_DTYPE), lengths_to_offsets(is_symbol)[starts]


def read_vocabulary(spark: SparkSession, tokenizer_path: str) -> Vocabulary:
    return Vocabulary.parse(read_tokenizer(spark, tokenizer_path))


def make_text_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as ``token_ids`` and caches encoded words across calls."""
    splitter = WordSplitter(list(vocabulary.specials))
    cache = WordCache()
    return lambda texts: cache.token_ids(
        *splitter.split(texts), lambda words: encode_words(words, vocabulary)
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], list[str]]:
    token_bytes = pa.array([*vocabulary.spellings, b""])

    def decode(token_ids: pa.Array) -> list[str]:
        ids, offsets = flatten(token_ids, TOKEN_DTYPE)
        data, token_offsets = flatten(
            token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
        )
        return [
            text.decode(errors="replace")
            for text in to_binary(data, token_offsets[offsets]).to_pylist()
        ]

    return decode


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full text as ``token_ids``, passing through the ``carry`` columns. Duplicate rows are kept.

    No special tokens are added, but those present in the text are encoded. Null or empty text produces no ids.
    """
    encode = make_text_encoder(vocabulary)
    return map_column(
        documents,
        text_or_empty(),
        carry,
        "token_ids binary",
        lambda texts: [encode(texts)],
        CHUNK_BYTES,
    )


def decode_tokens(
    encoded: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` to ``text``, including special tokens, and pass through the ``carry`` columns.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode = _make_decoder(vocabulary)
    return map_column(
        encoded,
        F.col("token_ids"),
        carry,
        "text string",
        lambda token_ids: [decode(token_ids)],
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode as in :func:`encode_texts` and add the decoded ``text``. Both steps run in the same Python worker."""
    encode = make_text_encoder(vocabulary)
    decode = _make_decoder(vocabulary)

    def round_trip(texts: pa.Array) -> list:
        token_ids = encode(texts)
        return [token_ids, decode(token_ids)]

    return map_column(
        documents,
        text_or_empty(),
        carry,
        "token_ids binary, text string",
        round_trip,
        CHUNK_BYTES,
    )
