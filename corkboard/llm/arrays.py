"""Vectorised work on texts inside tasks.

Many texts, words or lists travel as one flat array with ``bounds``: item i lies between ``bounds[i]``
and ``bounds[i + 1]``. Tasks take their rows in chunks of a few megabytes, which bounds their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corkboard

# Tasks are sent the code that they run, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(corkboard)

CHUNK_BYTES = 2 * 2**20

Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of the item that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A random-looking permutation of 64-bit integers: the output function of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten(values: pa.Array, dtype: np.typing.DTypeLike = np.uint8) -> Ragged:
    """The bytes of texts or binary values, seen as ``dtype``, and their bounds. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flatten`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between the ASCII blanks of all ``texts``, and the bounds of each text among them."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows again, cut wherever ``column`` has added up to another ``size`` bytes. No row is split."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        )[:-1]
        firsts = np.flatnonzero(np.diff(starts // size, prepend=-1))
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def map_column(
    rows: DataFrame,
    source: Column,
    carry: Sequence[str],
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """For every row, the ``carry`` columns and the columns of ``schema``, which ``compute`` makes from ``source``.

    A carried column gives way to a computed one of the same name.
    """
    computed = StructType.fromDDL(schema)
    types = to_arrow_schema(computed).types
    inputs = rows.select(
        *(name for name in carry if name not in computed.names), source
    )
    inputs = inputs.toDF(*(f"c{place}" for place in range(len(inputs.columns))))
    result = StructType(inputs.schema.fields[:-1] + computed.fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, -1, chunk_bytes):
            *carried, values = chunk.columns
            yield pa.record_batch(
                [*carried, *map(pa.array, compute(values), types)], result.names
            )

    return inputs.mapInArrow(apply, result).toDF(
        *(n for n in carry if n not in computed.names), *computed.names
    )
