import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from corkboard.llm import queries
from corkboard.llm.repeated_passages import (
    remove_indexed_repeats,
    remove_repeated_passages,
)
from corkboard.llm.suffix_index import SuffixSampling, SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_documents,
    read_parquet_rows,
)
from tests.support import column, physical_plan, rows

SHORT_PASSAGE_SAMPLING = SuffixSampling(min_bytes=24, depth=8)


def brute_force_passage_dedup(documents, min_bytes):
    """Yield ``(doc_id, size in bytes, removed spans, remaining bytes)`` for each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    window_counts = Counter(
        hash(data[start : start + min_bytes])
        for _, data in encoded_docs
        for start in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if window_counts[hash(data[start : start + min_bytes])] > 1:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(row.removed), bytes(row.remaining))
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def awkward():
    """Return edge-case documents. Random two-symbol texts produce matches near the minimum length at every alignment."""
    rng = random.Random(0)
    two_symbol_texts = [
        "".join(rng.choices("a\0", k=rng.randrange(400))) for _ in range(60)
    ]
    at_min_length = "0123456789abcdefghijklmn"
    too_short = "ABCDEFGHIJKLMNOPQRSTUVW"
    threshold_texts = [
        f"<{at_min_length}>",
        f"[{at_min_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        at_min_length,
    ]
    repetitive_texts = [
        "z" * 24,
        "y" * 25,
        "ab" * 5000,
        f"{generate_text(1, 9)} | {generate_text(1, 9)}",
        generate_text(2, 30_000),
        generate_text(2, 20),
    ]
    repetitive_texts += [generate_text(9, 30)] * 4 + [
        f"{generate_text(9, 20)} {'la ' * 40}{generate_text(10, 9)} {'la ' * 40}"
    ]
    boundary_texts = [f"è{generate_text(3, 9)}é", f"Ĩ{generate_text(3, 9)}ê"]
    boundary_texts += [
        "across two",
        "documents is no match",
        "across twodocuments is no",
    ]
    documents = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *two_symbol_texts,
                *threshold_texts,
                *repetitive_texts,
                *boundary_texts,
            ]
        )
    )
    duplicate_id_docs = [
        (500, generate_text(4, 20)),
        (500, generate_text(4, 20)),
        (501, generate_text(5, 20)),
        (501, generate_text(5, 4) + generate_text(6, 20)),
    ]
    return (
        documents
        + duplicate_id_docs
        + [
            (None, generate_text(7, 20)),
            (None, generate_text(7, 30)),
            (None, generate_text(8, 20)),
        ]
    )


def test_query_matches_brute_force_deduplication(spark, typical_dir):
    documents = [(row["doc_id"], row["text"]) for row in read_parquet_rows(typical_dir)]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_passage_dedup(documents, 400)
    )
    assert rows(queries.repeated_passages(spark, typical_dir)) == expected


def test_removes_shared_passages_of_at_least_400_bytes_regardless_of_word_count(
    spark, tmp_path
):
    many_words = generate_text(11, 100)[:399]
    few_words = generate_text(12, 40, vocabulary=10**12)[:400]
    assert len(many_words.split()) > 50 > len(few_words.split())
    texts = [f"<{many_words}>", f"[{many_words}]", f"<{few_words}>", f"[{few_words}]"]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )
    counts = [(0, 401, 0, 0), (1, 401, 0, 0), (2, 402, 400, 1), (3, 402, 400, 1)]
    digests = [
        hashlib.sha256(remaining.encode()).hexdigest()
        for remaining in [*texts[:2], "<>", "[]"]
    ]
    expected = Counter((*row, digest) for row, digest in zip(counts, digests))
    assert rows(queries.repeated_passages(spark, data_dir)) == expected


@pytest.mark.parametrize("batches, family_limit", [(3, 20_000), (1, 2)])
def test_edge_cases_match_brute_force_across_batch_counts_and_family_limits(
    spark, awkward, batches, family_limit
):
    result_df = remove_repeated_passages(
        create_documents_df(spark, awkward),
        SHORT_PASSAGE_SAMPLING,
        batches,
        family_limit,
    )
    assert collect_results(result_df) == Counter(
        brute_force_passage_dedup(awkward, SHORT_PASSAGE_SAMPLING.min_bytes)
    )


def test_index_merges_equal_size_levels_and_resumes_from_saved_state(spark, tmp_path):
    documents = list(
        enumerate(
            [
                generate_text(0, 40),
                generate_text(1, 40),
                generate_text(2, 40),
                generate_text(2, 10),
                "new " + generate_text(0, 20),
            ]
        )
    )
    level_sizes, matched_ids = [], []
    for document in documents:
        index = SuffixIndex(
            spark,
            f"{tmp_path}/my index",
            SHORT_PASSAGE_SAMPLING if not level_sizes else SuffixSampling(),
            buckets=2,
        )
        matched_ids.append(
            set(column(index.add(create_documents_df(spark, [document])), "owner"))
        )
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert matched_ids == [set(), set(), set(), {2, 3}, {0, 4}]
    assert collect_results(
        remove_indexed_repeats(create_documents_df(spark, documents), index)
    ) == Counter(brute_force_passage_dedup(documents, 24))


def test_texts_are_shuffled_once(spark, configure, data_root):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), batches=1
    )
    assert re.search(
        r"ReusedExchange \[owner\S+ version\S+ data", physical_plan(result_df)
    )


def test_only_new_batch_is_shuffled_when_levels_are_scanned_and_merged(
    spark, configure, monkeypatch, tmp_path
):
    def with_plan_capture(write):
        return lambda writer, *args, **kwargs: plans.append(
            physical_plan(writer._df)
        ) or write(writer, *args, **kwargs)

    configure({"spark.sql.adaptive.enabled": "false"})
    index = SuffixIndex(spark, str(tmp_path), SHORT_PASSAGE_SAMPLING)
    plans = []
    index.add(create_documents_df(spark, [(1, generate_text(1, 40))]))
    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    index.add(create_documents_df(spark, [(2, generate_text(2, 40))]))
    assert [
        (plan.count("Exchange"), plan.count("SortMergeJoin")) for plan in plans
    ] == [(1, 0), (0, 1), (0, 1)]
    assert len(list(tmp_path.glob("suffixes-*"))) == 1
