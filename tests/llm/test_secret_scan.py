"""Tests for secret detection and redaction. All credentials are fake test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corkboard.llm import queries
from corkboard.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretRules,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_documents,
    read_parquet_rows,
)
from tests.support import column, collect_as_dicts, rows

RANDOM_KEY = "q7Zx/K2mWp9+Lr4TbV8nYc1HsE6uJd3G"
UUID = "7f3c9a1e-52b8-4d06-ae94-c18b20f6d573"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_known_secret_patterns(text):
    findings = [
        (match, "assign")
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    findings += [
        (match, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        (match, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for match, kind in sorted(findings, key=lambda finding: finding[0].start())
    ]


def make_random_corpus():
    rng = random.Random(0)
    parts = [
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "short",
    ]
    parts += [
        "1234567",
        "12345678",
        "AKIA",
        "Q" * 11,
        "Q" * 12,
        "c0ffee" * 5 + "a",
        "c0ffee" * 5 + "ab",
        RANDOM_KEY,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=abcdefgh " * 3000,
        generate_text(0, 100_000) + " secret: at-the-very-end",
    ]
    return [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]


def test_known_pattern_spans_match_reference_regexes(spark, typical_dir, tmp_path):
    for data_dir in (typical_dir, write_documents(tmp_path, make_random_corpus())):
        results_by_id = {
            row["doc_id"]: row
            for row in collect_as_dicts(queries.secret_spans(spark, data_dir))
        }
        for row in read_parquet_rows(data_dir):
            expected, result = (
                find_known_secret_patterns(row["text"] or ""),
                results_by_id[row["doc_id"]],
            )
            assert (
                re.findall(r"\b(?:assign|access|hex):\d+:\d+", result["spans"])
                == expected
            )
            assert (
                result["base_sha256"]
                == hashlib.sha256(",".join(expected).encode()).hexdigest()
            )
            for kind in ("assign", "access", "hex"):
                assert result[f"n_{kind}"] == sum(
                    span.startswith(kind) for span in expected
                )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    def max_entropy(text):
        return max(
            (
                entropy(text[start : start + window_size])
                for start in range(len(text) - window_size + 1)
            ),
            default=None,
        )

    rng = random.Random(0)
    window_size = characters.window
    lengths = [1, window_size - 1, window_size, window_size + 1, 100, 2000]
    texts = [
        "".join(rng.choices(characters.alphabet[-alphabet_size:], k=length))
        for alphabet_size in (1, 3, 64)
        for length in lengths
    ]
    entropy_df = create_documents_df(spark, enumerate(texts)).select(
        max_window_entropy(F.col("text"), characters).alias("peak")
    )
    assert column(entropy_df, "peak") == pytest.approx(
        list(map(max_entropy, texts)), abs=1e-8
    )


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    def detect_secret_kinds(rules):
        return column(
            find_secrets(create_documents_df(spark, enumerate(cases)), rules).select(
                "secrets.kind"
            ),
            "kind",
        )

    cases = {
        f"😀 {RANDOM_KEY}": ("entropy_base64",),
        "z" * 500 + RANDOM_KEY + "z" * 500: ("entropy_base64",),
        UUID.replace("-", "").upper(): ("entropy_hex",),
        f"{RANDOM_KEY}EXAMPLE": (),
        f"token={RANDOM_KEY}EXAMPLE": ("assign",),
        "abcdefghijklmnopqrstuvwxyz0123456789": (),
        "src/main/QuickBrownFoxJumps_v2/lazy-dog": (),
        UUID: (),
        "Donaudampfschifffahrtsgesellschaft": (),
    }
    assert detect_secret_kinds(SecretRules()) == list(cases.values())
    assert all(detect_secret_kinds(SecretRules(allow_list=()))[:-2])


def test_redacts_each_secret_once_and_preserves_other_content(spark):
    cases = {
        f'é😀 token = "{"3f9a" * 10}" and {RANDOM_KEY}': 'é😀 [SECRET]" and [SECRET]',
        f"{'ab12' * 8}AKIA{'Z' * 16}, done": "[SECRET], done",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    input_rows, expected_rows = (
        [(None, text) for text in texts] * 2 for texts in (cases, cases.values())
    )
    assert rows(redact_secrets(create_documents_df(spark, input_rows))) == rows(
        create_documents_df(spark, expected_rows)
    )
