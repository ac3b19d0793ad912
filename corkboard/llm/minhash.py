"""Shingling, MinHash signatures, and the random trees that bucket documents by their MinHash tokens.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from corkboard.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    to_binary,
)

SIGNATURE_SCHEMA = "n_shingles bigint, set_digest binary, signature binary"

# Maximum false negative rate of the signature prefilter for pairs exactly at the similarity threshold.
SKETCH_MISS_RATE = 1e-4

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class ChosenPath:
    """Parameters and row-local steps of the Chosen Path similarity join.

    Two documents are similar if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``min_percent`` percent. The number of trees is chosen so that a pair exactly at the threshold
    still shares a node at ``max_depth`` with probability ``recall``. Most nodes are small after the first
    ``levels_per_pass`` levels, and pairs in those nodes have a much lower miss rate.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.99
    tokens: int = 128
    leaf_size: int = 256
    levels_per_pass: int = 5
    max_depth: int = 15
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must be from 1 to 100, and recall between 0 and 1."
            )
        if (
            min(
                self.shingle_words,
                self.tokens,
                self.leaf_size,
                self.levels_per_pass,
                self.max_depth,
            )
            < 1
        ):
            raise ValueError("Sizes and depths must be positive.")

    @property
    def passes(self) -> int:
        return math.ceil(self.max_depth / self.levels_per_pass)

    @property
    def fan_out(self) -> float:
        """The mean number of tokens sampled per node, set so a pair at the threshold shares one child on average."""
        return 100 / self.min_percent

    @property
    def trees(self) -> int:
        int_part, frac_part = divmod(self.fan_out, 1)
        miss_prob = 0.0
        for _ in range(self.passes * self.levels_per_pass):
            branch_miss_prob = 1 - (1 - miss_prob) / self.fan_out
            miss_prob = branch_miss_prob**int_part * (
                1 - frac_part + frac_part * branch_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def min_shared_tokens(self) -> int:
        """The minimum number of matching tokens for two signatures to remain a candidate pair."""
        n, p = self.tokens, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= SKETCH_MISS_RATE for prob in binomial_cdf)

    def roots(self) -> list[int]:
        return (
            np.random.default_rng([self.seed, 0])
            .integers(2**32, 2**63, self.trees)
            .tolist()
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's full shingle set as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        hashes, offsets = self._shingle_hashes(texts)
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
        return [
            np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]])
            for arr in sorted_hashes
        ]

    def sign(self, texts: pa.Array) -> tuple[list[int], list[bytes], pa.Array]:
        """Compute the ``SIGNATURE_SCHEMA`` columns: each shingle set's size, digest and 16-bit MinHash tokens."""
        multipliers = (
            np.random.default_rng([self.seed, 1]).integers(
                0, 2**32, self.tokens, np.uint32
            )
            | 1
        )
        sets = self.shingle_sets(texts)
        minhashes = np.full((len(texts), self.tokens), 2**32 - 1, np.uint32)
        for minhash, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
                np.minimum(
                    minhash,
                    np.multiply.outer(multipliers, batch).min(axis=1),
                    out=minhash,
                )
        signatures = to_binary(
            minhashes.astype(np.uint16).ravel(), np.arange(len(texts) + 1) * self.tokens
        )
        return list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), signatures

    def descend(
        self, signatures: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each of ``rows`` down ``levels_per_pass`` levels from its current node, following all of its paths.

        A node's ID determines which signature positions it samples, so all tasks derive the same trees without
        shared state. A document goes to one child per sampled position, keyed by its token at that position.
        """
        nodes = nodes.view(np.uint64)
        for _ in range(self.levels_per_pass):
            branch_counts = (self.fan_out + (nodes >> 32) / 2**32).astype(np.int64)
            rows = np.repeat(rows, branch_counts)
            branch_hashes = splitmix64(
                np.repeat(nodes, branch_counts)
                + concat_ranges(1, branch_counts).view(np.uint64)
            )
            nodes = splitmix64(
                branch_hashes ^ signatures[rows, branch_hashes % self.tokens]
            )
        return rows, nodes.view(np.int64)

    def _shingle_hashes(self, texts: pa.Array) -> Ragged:
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
            encoded.indices.to_numpy()
        ]
        word_counts = np.diff(offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = concat_ranges(offsets[:-1], shingle_counts)
        ends = np.repeat(offsets[1:], shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            hashes = splitmix64(
                hashes + word_hashes.take(starts + i, mode="clip") * (starts + i < ends)
            )
        return hashes, lengths_to_offsets(shingle_counts)
