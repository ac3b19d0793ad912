import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corkboard.llm import queries, tokens
from corkboard.llm.bpe import decode_tokens, encode_texts, make_text_encoder
from corkboard.llm.byte_level import Vocabulary
from corkboard.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows, create_df

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_TOKENIZER)

EDGE_CASE_FRAGMENTS = [
    *"'sd!1½é中😀\n\t \x1c\x85\xa0 　",
    "ll",
    "re",
    "  ",
    "aaaa",
    "====",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(Path(TOKENIZER_PATH).read_text())


@pytest.fixture(scope="module")
def encode(vocabulary):
    encoder = make_text_encoder(vocabulary)
    return lambda texts: encoder(pa.array(texts, pa.string())).to_pylist()


def encode_with_reference(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_DTYPE
    ).tobytes()


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_encoding_matches_reference_for_arbitrary_text(library, encode, texts):
    assert encode(texts) == [encode_with_reference(library, text) for text in texts]


def test_edge_case_encoding_matches_reference_under_cache_pressure(
    library, encode, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 10_000)
    rng = random.Random(0)
    for _ in range(20):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(300)
        ]
        assert encode(texts) == [encode_with_reference(library, text) for text in texts]


def test_corpus_round_trip_matches_reference(spark, library, typical_dir):
    expected = Counter()
    for row in read_parquet_rows(typical_dir):
        ids = np.frombuffer(encode_with_reference(library, row["text"]), TOKEN_DTYPE)
        decoded = library.decode(ids.tolist(), skip_special_tokens=False).encode()
        expected[
            row["doc_id"],
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        ] += 1
    assert rows(queries.bpe_round_trip(spark, typical_dir)) == expected


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    pairs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a <|endoftext|> b",
                "=" * 100_001,
                generate_text(0, 100_000),
            ]
        ),
        *[(None, "twice")] * 2,
    ]
    encoded = encode_texts(
        create_documents_df(spark, pairs), vocabulary, carry=["doc_id", "token_ids"]
    )
    decoded = decode_tokens(encoded, vocabulary, carry=["doc_id", "token_ids"])
    assert rows(decoded) == Counter(
        (doc_id, encode_with_reference(library, text), text or "")
        for doc_id, text in pairs
    )


def test_decoding_matches_reference_for_invalid_token_sequences(
    spark, library, vocabulary
):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(90, 260), 50256, 60000], k=length) for length in range(100)
    ]
    encoded = [
        (doc_id, np.array(ids, TOKEN_DTYPE).tobytes() or None)
        for doc_id, ids in enumerate(sequences)
    ]
    decoded = decode_tokens(
        create_df(spark, "doc_id int, token_ids binary", encoded), vocabulary
    )
    assert rows(decoded) == Counter(
        enumerate(library.decode_batch(sequences, skip_special_tokens=False))
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        Vocabulary.parse(
            Path(resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_text()
        )
