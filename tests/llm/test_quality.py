import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corkboard.llm import queries, sql
from corkboard.llm.quality import (
    fit_beta_prior,
    extract_host,
    drop_low_quality,
    apply_quality_rules,
    add_quality_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_documents,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, column, rows, create_df

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_corpus_with_hosts():
    """Build a corpus with typical hosts, a large and a tiny host with equally high failure rates, and null hosts."""
    host_counts = {f"site{i}.example": (20, i % 4) for i in range(30)}
    host_counts |= {"spam.example": (90, 60), "tiny.example": (3, 2), None: (30, 29)}
    sources = [
        (host, page < num_failed)
        for host, (num_pages, num_failed) in host_counts.items()
        for page in range(num_pages)
    ]
    return [
        (doc_id, None if should_fail else generate_text(doc_id, 20), None, host)
        for doc_id, (host, should_fail) in enumerate(sources)
    ]


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "😀# ", "\n", "\r\n", "<c>\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "a b c d e f a b c d e",
        "x " * 50_000,
        generate_text(0, 50_000, vocabulary=12),
    ]
    expected = Counter(
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    )
    assert (
        rows(
            add_quality_metrics(create_documents_df(spark, enumerate(texts))).select(
                "doc_id", *METRIC_COLUMNS
            )
        )
        == expected
    )


def test_each_rule_fails_just_beyond_its_threshold(spark):
    wrap_in_repeated_ngram = "a b c d e {} a b c d e".format
    cases = {
        generate_text(0, 9): ("too_short",),
        generate_text(0, 10): (),
        wrap_in_repeated_ngram(generate_text(0, 39)): ("repetitive",),
        wrap_in_repeated_ngram(generate_text(0, 40)): (),
        generate_text(0, 19) + "#####": ("symbols",),
        generate_text(0, 20) + "#####": (),
    }
    result_df = apply_quality_rules(
        add_quality_metrics(create_documents_df(spark, enumerate(cases))),
        address="host",
    )
    assert rows(result_df.select("text", "failed_rules")) == Counter(cases.items())


def test_host_filter_drops_large_low_quality_host_but_not_small_host(spark):
    corpus = make_corpus_with_hosts()
    corpus += [corpus[10], (None, *corpus[10][1:])]
    docs_df = with_conflicting_columns(
        create_df(
            spark, "doc_id bigint, text string, lang string, source string", corpus
        )
    )
    expected_df = docs_df.filter("text IS NOT NULL AND NOT source <=> 'spam.example'")
    assert rows(drop_low_quality(docs_df)) == rows(expected_df)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    host_counts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 14, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        create_df(spark, "n_documents int, n_failed int", host_counts)
    ) == pytest.approx((2, 14), rel=0.15)


def test_extracts_normalized_host_from_url(spark):
    cases = {
        "HTTPS://jo@WWW.Shop.example:8080/a@b?c": "shop.example",
        " src7 ": "src7",
        "/path": "",
        None: "",
    }
    domains_df = create_documents_df(spark, enumerate(cases)).select(
        extract_host(F.col("text")).alias("domain")
    )
    assert column(domains_df, "domain") == list(cases.values())


def test_query_matches_reference_sql(spark, typical_dir, tmp_path):
    edge_case_corpus = make_corpus_with_hosts() + [
        (None, text, None, "odd.example") for text in EDGE_CASE_TEXTS
    ]
    for data_dir in (typical_dir, write_documents(tmp_path, edge_case_corpus)):
        assert_matches_sql(
            queries.quality_verdicts(spark, data_dir), data_dir, sql.QUALITY_VERDICTS
        )
