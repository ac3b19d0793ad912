"""Encode text as token IDs with the ``tokenizers`` library.

A ``token_ids`` column is binary: little-endian unsigned 32-bit integers, the layout that training jobs memory-map.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from corkboard.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    flatten,
    map_column,
    split_words,
    to_binary,
)
from corkboard.llm.corpus import text_or_empty
from corkboard.sources.files import HadoopFiles

TOKEN_DTYPE = np.dtype("<u4")

# A task clears its word cache once the cached words and their token IDs exceed this size.
CACHE_BYTES = 32 * 2**20

_WORDS_PER_BATCH = 256
_WORD_SEPARATOR = " \x01 "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read tokenizer JSON from a URI or a driver-local path. It ships with the tasks, so executors need no copy."""
    return HadoopFiles(spark).read_text(
        path if "://" in path else f"file://{os.path.abspath(path)}"
    )


class WordCache:
    """Per-task cache of token IDs that avoids re-encoding repeated words."""

    def __init__(self):
        self._words = self._ids = pa.array([], pa.binary())

    def token_ids(
        self,
        words: pa.Array,
        text_offsets: np.ndarray,
        encode: Callable[[pa.Array], Ragged],
    ) -> pa.Array:
        """Return each text's token IDs, given its offsets into the flattened ``words``. ``encode`` handles cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        dict_array = words.cast(pa.binary()).dictionary_encode()
        cache_indices = (
            pc.index_in(dict_array.dictionary, self._words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        new_words = dict_array.dictionary.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, to_binary(*encode(new_words))])
        ids, word_offsets = flatten(
            self._ids.take(cache_indices[dict_array.indices.to_numpy()])
        )
        return to_binary(ids, word_offsets[text_offsets])


class _LazyEncoder:
    """Encodes texts as ``token_ids``, loading the tokenizer on first use within a task."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._tokenizer = None
        self._cache = WordCache() if by_word else None

    def __call__(self, texts: pa.Array) -> list[Sequence[bytes]]:
        if self._cache:
            return [self._cache.token_ids(*split_words(texts), self._encode_words)]
        return [[self._encode(text).tobytes() for text in texts.to_pylist()]]

    def _encode(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            # Disable tokenizer parallelism, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in separator-delimited batches, since per-call overhead exceeds the cost of a word.

        If the separator's token ID also occurs within a word, that batch is encoded one word at a time.
        """
        separator_ids = self._encode(_WORD_SEPARATOR)
        ids = []
        lengths = []
        for batch in batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_BATCH
        ):
            batch_ids = self._encode(_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR)
            if len(separator_ids) == 1 and len(
                ends := np.flatnonzero(batch_ids == separator_ids)
            ) == len(batch):
                ids.append(np.delete(batch_ids, ends))
                lengths.append(np.diff(ends, prepend=-1) - 1)
            else:
                ids += map(self._encode, batch)
                lengths.append(list(map(len, ids[-len(batch) :])))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    by_word: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns and the ``token_ids`` of its full text, without adding special tokens.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. This
    produces the same IDs much faster, because each distinct word is encoded only once.
    """
    encoder = _LazyEncoder(
        read_tokenizer(documents.sparkSession, tokenizer_path), by_word
    )
    return map_column(documents, text_or_empty(), carry, "token_ids binary", encoder)
