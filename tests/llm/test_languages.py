import random
import zlib

import numpy as np
import pytest

from corkboard.llm import queries
from corkboard.llm.languages import FilterConfig, LanguageFilters
from tests.llm.corpora import create_documents_df, write_documents, read_parquet_rows
from tests.support import collect_as_dicts, create_df


def generate_language_text(language_id, num_words, seed=0, letters=6):
    """Generate random words in a synthetic language. By default, adjacent language IDs share half their alphabet."""
    rng = random.Random(seed)
    alphabet = [chr(0x4E00 + 3 * language_id + offset) for offset in range(letters)]
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def run_language_prediction(spark, filters, texts):
    predictions = filters.predict(
        create_documents_df(spark, enumerate(texts)), carry=["doc_id", "score"]
    )
    return [(row.lang_pred, row.score) for row in sorted(predictions.collect())]


def test_predicts_language_of_held_out_documents(spark, typical_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_parquet_rows(typical_dir)}
    predictions = collect_as_dicts(queries.language_predictions(spark, typical_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.99
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(20)}
    corpus = [
        (
            doc_id,
            generate_language_text(5 * is_held_out, 50),
            "hidden" if is_held_out else "seen",
            None,
        )
        for doc_id, is_held_out in held_out.items()
    ]
    predictions = queries.language_predictions(spark, write_documents(tmp_path, corpus))
    assert {row["lang_pred"] for row in collect_as_dicts(predictions)} == {"seen"}


def test_handles_more_than_64_languages_and_edge_case_texts(spark):
    examples = [
        (f"l{language_id:02}", generate_language_text(language_id, 400))
        for language_id in range(70)
    ]
    examples += [
        examples[9],
        (None, generate_language_text(80, 900)),
        ("silent", None),
        ("silent", "123"),
    ]
    filters = LanguageFilters.fit(
        create_df(spark, "lang string, text string", examples)
    )
    assert len(filters.languages) == 70
    texts = [
        generate_language_text(language_id, 20, seed=1) for language_id in range(70)
    ] + [generate_language_text(3, 10) + generate_language_text(69, 100_000)]
    assert [lang for lang, _ in run_language_prediction(spark, filters, texts)] == [
        f"l{n:02}" for n in [*range(70), 69]
    ]
    assert run_language_prediction(spark, filters, [None, "", " 12 ?! 😀", "q"]) == [
        ("und", 0)
    ] * 3 + [("l09", 0)]


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    examples = [
        ("crowded", generate_language_text(20, 150, letters=40)),
        ("sparse", generate_language_text(0, 2)),
    ]
    config = FilterConfig(slots=1024, hashes=1)
    filters = LanguageFilters.fit(
        create_df(spark, "lang string, text string", examples), config
    )
    saturated_fpr, sparse_fpr = filters.false_positive_rates()
    assert saturated_fpr > 0.6 and sparse_fpr < 0.03
    mostly_unknown = " ".join(
        [generate_language_text(0, 2)] * 50
        + [generate_language_text(200, 200, letters=200)]
    )
    assert run_language_prediction(spark, filters, [mostly_unknown]) == [
        ("sparse", pytest.approx(1, abs=0.3))
    ]


def test_predicts_undetermined_without_training_data(spark):
    filters = LanguageFilters.fit(create_df(spark, "lang string, text string", []))
    assert run_language_prediction(spark, filters, ["some words"]) == [("und", 0)]
