import re
from itertools import pairwise

import pytest

from corkboard.llm import queries
from corkboard.llm.license_templates import TEMPLATES
from corkboard.llm.licenses import find_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_parquet_rows,
)
from tests.support import physical_plan, collect_as_dicts

MIT = TEMPLATES["MIT"][0]


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def dice(left_text, right_text):
    left_bigrams = set(pairwise(split_words(left_text)))
    right_bigrams = set(pairwise(split_words(right_text)))
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def run_license_scan(spark, texts, **options):
    scanned_df = find_licenses(create_documents_df(spark, enumerate(texts)), **options)
    return [
        row.licenses
        for row in sorted(scanned_df.select("doc_id", "licenses").collect())
    ]


def names(findings):
    return [finding.license for finding in findings]


def test_detects_each_template_embedded_in_text(spark):
    variants = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    actual = run_license_scan(
        spark,
        [
            f"{generate_text(0, 30)}\n{text}\n{generate_text(1, 30)}"
            for _, text in variants
        ],
    )
    assert actual == [
        [(30, 30 + len(split_words(text)), name, 1.0)] for name, text in variants
    ]


def test_scores_and_filters_matches_by_bigram_dice_coefficient(spark):
    first, *middle, last = MIT.strip().split("\n")
    texts = [
        f"{first} {replace_random_words(' '.join(middle), num_changes, 0)} {last}"
        for num_changes in (1, 5, 12, 30, 60)
    ]
    expected = [
        [pytest.approx(dice(text, MIT))] if dice(text, MIT) >= 0.8 else []
        for text in texts
    ]
    assert [
        [finding.dice for finding in findings]
        for findings in run_license_scan(spark, texts)
    ] == expected
    assert list(map(bool, expected)) == [True, True, True, False, False]


def test_detects_reformatted_adjacent_and_repeated_notices_but_not_mentions(spark):
    cases = {
        "/*\n * " + MIT.upper().replace(" ", "\n * "): ["MIT"],
        "released under the MIT licence": ["MIT"],
        "All rights reserved. Licensed under CC BY-SA 4.0.": [
            "LicenseRef-All-Rights-Reserved",
            "CC-BY-SA-4.0",
        ],
        f"{MIT} {generate_text(0, 60_000)} {MIT}": ["MIT", "MIT"],
        MIT[: len(MIT) // 2]: [],
        "They asked whether the MIT License or the Apache License suits the software, and reserved all rights.": [],
    }
    assert list(map(names, run_license_scan(spark, [*cases, *EDGE_CASE_TEXTS]))) == [
        *cases.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_custom_templates_break_ties_by_license_name(spark):
    templates = {
        "B": ["for staff use only"],
        "A": ["For staff use only!"],
        "empty": [""],
    }
    assert list(
        map(
            names,
            run_license_scan(spark, ["x for staff use only"] * 2, templates=templates),
        )
    ) == [["A"], ["A"]]


def test_query_reports_findings_only_for_documents_with_notices(spark, typical_dir):
    license_by_notice = {
        text: name for name, texts in TEMPLATES.items() for text in texts
    }
    result_df = queries.license_findings(spark, typical_dir)
    results_by_id = {row["doc_id"]: row for row in collect_as_dicts(result_df)}
    for row in read_parquet_rows(typical_dir):
        detected_licenses = set(
            re.findall(r"([^,:]+):\d+:\d+", results_by_id[row["doc_id"]]["findings"])
        )
        assert detected_licenses >= {
            name for text, name in license_by_notice.items() if text in row["text"]
        }
        assert results_by_id[row["doc_id"]]["license"] in (detected_licenses or {None})
        assert not detected_licenses or re.search("Licensed?|reserved", row["text"])
    assert any(row["n_findings"] for row in results_by_id.values())
    assert "Exchange" not in physical_plan(result_df)
