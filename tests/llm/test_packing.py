import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corkboard.llm import queries
from corkboard.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from corkboard.llm.tokens import TOKEN_DTYPE, tokenize, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_as_dicts, rows, create_df


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit_length = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit_length:
            sequence_lengths.remove(best_fit_length)
        sequence_lengths.append(best_fit_length + length)
    return sorted(sequence_lengths)


def assert_best_fit(placements, capacity):
    """Assert that ``(sequence, offset, length)`` placements match best-fit packing, with no gaps in IDs or offsets."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    assert sorted(map(sum, sequences.values())) == reference_best_fit(
        [length for *_, length in placements], capacity
    )


@given(st.lists(st.integers(1, 16)))
def test_histogram_plan_matches_reference_best_fit(lengths):
    placements, ranks = [], defaultdict(list)
    for slots in plan_slots(Counter(lengths), 16):
        for slot in range(slots.count):
            sequence_index, position = divmod(slot, slots.per_sequence)
            offset = slots.first_offset + position * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks[slots.length].append(slots.first_rank + slot)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert_best_fit(placements, 16)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = plan_slots(histogram, 2048)
    assert sum(slots.count for slots in plan) == sum(histogram.values())
    assert len(plan) < 20_000


@pytest.mark.parametrize("length", [0, 17])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError):
        plan_slots({length: 1}, 16)


def test_query_matches_reference_tokenization_and_packing(spark, typical_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = Counter()
    for row in read_parquet_rows(typical_dir):
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected[
                row["doc_id"],
                piece_index,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens),
            ] += 1
    packed_rows = collect_as_dicts(queries.packed_pieces(spark, typical_dir))
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == expected
    assert_best_fit(
        [(row["sequence_id"], row["offset"], row["length"]) for row in packed_rows],
        2048,
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_tokenize_matches_reference_tokenizer_on_edge_cases(spark, by_word):
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's a<|endoftext|>b ́x 12",
        "\x01 a\x01",
        generate_text(0, 50_000),
    ]
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = Counter(
        enumerate(
            np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings
        )
    )
    assert (
        rows(tokenize(create_documents_df(spark, enumerate(texts)), path, by_word))
        == expected
    )


def test_assigns_unique_slots_with_skewed_lengths_duplicates_and_nulls(spark):
    lengths = [2] * 300 + [0, 6, 7, 8, 15, 16, 40]
    tokenized = [
        (doc_id, np.full(length, doc_id + 1, TOKEN_DTYPE).tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    tokenized += [tokenized[0], tokenized[0], (None, tokenized[1][1]), (None, None)]
    pieces_df = split_into_pieces(
        create_df(spark, "doc_id bigint, token_ids binary", tokenized),
        end_id=0,
        capacity=8,
    )
    conflicting_df = with_conflicting_columns(
        pieces_df.withColumnRenamed("token_ids", "ids")
    ).withColumn("offset", pieces_df.piece)
    packed_df = pack_pieces(conflicting_df, capacity=8, pieces_per_lane=20)
    packed_df = packed_df.drop("token_ids").withColumnRenamed("ids", "token_ids")
    assert_best_fit(
        list(rows(packed_df.select("sequence_id", "offset", "length")).elements()), 8
    )
    assert rows(
        packed_df.filter("doc_id IN (302, 303)")["doc_id", "start", "length"]
    ) == Counter([(302, 0, 8), (303, 0, 8), (303, 8, 1)])

    sequences = collect_as_dicts(assemble_sequences(packed_df))
    actual_tokens = np.frombuffer(
        b"".join(row["token_ids"] for row in sequences), TOKEN_DTYPE
    )
    expected_bytes = b"".join(
        (token_ids or b"") + bytes(TOKEN_DTYPE.itemsize) for _, token_ids in tokenized
    )
    assert Counter(actual_tokens) == Counter(np.frombuffer(expected_bytes, TOKEN_DTYPE))
    multi_piece_sequence = next(row for row in sequences if 7 in row["doc_ids"])
    assert multi_piece_sequence["offsets"][:2] == (0, 3)
    assert (
        np.array([8, 8, 0], TOKEN_DTYPE).tobytes() in multi_piece_sequence["token_ids"]
    )
