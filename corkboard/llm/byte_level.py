"""Vocabulary parsing and pre-tokenization for byte-level BPE tokenizers."""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from corkboard.llm.arrays import lengths_to_offsets, code_points, flatten, to_binary

# Contraction suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using ``tokenizers`` so that the Unicode versions match."""
    codepoints = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, sys.maxunicode + 1)]
    ).astype("<u4")
    all_chars = codepoints.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_BLANK, r"\S+"),
    ):
        classes[
            code_points([Replace(Regex(negated_pattern), "").normalize_str(all_chars)])
        ] = char_class
    return classes


def _byte_alphabet() -> dict[int, int]:
    """Map the code points used in tokenizer files to bytes. Non-printable bytes and space are encoded from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by ID, ``merges`` by rank as (left, right, merged) IDs, ``specials`` by text."""

    spellings: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[str, int]

    @staticmethod
    def parse(tokenizer_json: str) -> Vocabulary:
        """Parse a tokenizer's JSON definition. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        extras = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        extras += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        extras += (
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(extras)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        ids, alphabet = model["vocab"], _byte_alphabet()
        specials = {token["content"]: token["id"] for token in added_tokens}
        id_to_bytes = {
            idx: token.translate(alphabet).encode("latin-1", "replace")
            for token, idx in ids.items()
        }
        id_to_bytes |= {idx: token.encode() for token, idx in specials.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs], int
        ).reshape(-1, 3)
        if len(np.unique(merges[:, 2])) < len(merges):
            raise ValueError("Each token must come from one merge only.")
        byte_ids = np.array(
            [ids[chr(codepoint)] for codepoint in sorted(alphabet, key=alphabet.get)]
        )
        return Vocabulary(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            byte_ids,
            merges,
            specials,
        )


class WordSplitter:
    r"""A pre-tokenizer that splits on special tokens, then applies a vectorized equivalent of this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """

    def __init__(self, specials: list[str]):
        self._kinds = _character_classes()
        self._special = re.compile(
            "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)"
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 words of all ``texts`` as a flat array, and each text's offsets into that array."""
        strings = texts.to_pylist()
        codepoints = code_points(strings)
        text_offsets = lengths_to_offsets(list(map(len, strings)))
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, string in zip(text_offsets, strings)
            for match in self._special.finditer(string)
        ]
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[np.append(text_offsets, np.array(special_spans, np.int64))] = True
        is_start = self._word_starts(codepoints, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        data = flatten(texts)[0]
        word_offsets = np.flatnonzero(is_start)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return to_binary(data, byte_offsets[word_offsets]), np.searchsorted(
            word_offsets, text_offsets
        )

    def _word_starts(
        self, codepoints: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a word-start mask over the code points plus the end position. Matches never cross a boundary."""
        classes = self._kinds[codepoints]
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = codepoints[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[codepoints[matches + offset] == ord(char)]
            is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
        return is_start
