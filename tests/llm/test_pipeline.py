"""Tests for the corpus pipeline and invariants shared by all corpus queries. The password is fake test data."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from corkboard.llm import queries
from corkboard.llm.corpus import read_documents
from corkboard.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from corkboard.session import get_shared_folder, staged
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_documents,
    with_conflicting_columns,
)
from tests.support import column, physical_plan, collect_as_dicts, create_df

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        1: generate_text(1, 300),
        2: generate_text(1, 300).replace(" ", "\n"),
        3: replace_random_words(generate_text(1, 300), 2, 0),
        4: replace_random_words(generate_text(1, 300), 40, 0),
        5: generate_text(5, 20) + " password: made-up-value",
        6: generate_text(6, 20_000),
        7: "again and again and again " * 20,
        None: generate_text(8, 20),
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    corpus = [
        (doc_id, text, None, f"site{doc_id}" if doc_id == 1 else None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_documents(tmp_path, corpus + corpus[:1])
    docs_df = with_conflicting_columns(read_documents(spark, data_dir))
    dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == dtypes
        docs_df = staged(stage(spark, docs_df, data_dir), name)
        rows_by_stage[name] = collect_as_dicts(docs_df)

    def get_ids_after(stage_name):
        return sorted(row["doc_id"] or 0 for row in rows_by_stage[stage_name])

    assert get_ids_after("quality_rules") == [0, 1, 1, 2, 3, 4, 5, 6]
    assert get_ids_after("exact_dedup") == [0, 1, 3, 4, 5, 6]
    assert (
        get_ids_after("near_dedup") == get_ids_after("secret_scan") == [0, 1, 4, 5, 6]
    )
    assert set(get_ids_after("best_fit_packing")) == {0, 1, 4, 5, 6}
    redacted = generate_text(5, 20) + " [SECRET]"
    assert (redacted, len(redacted)) in [
        (row["text"], row["n_chars"]) for row in rows_by_stage["secret_scan"]
    ]
    token_ids = (
        Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
        .encode(redacted, add_special_tokens=False)
        .ids
    )
    assert np.array([*token_ids, 0], TOKEN_DTYPE).tobytes() in [
        row["token_ids"] for row in rows_by_stage["best_fit_packing"]
    ]


def test_run_deletes_intermediate_tables_and_keeps_input_and_output(spark, tmp_path):
    texts = [
        generate_text(1, 300),
        generate_text(1, 300),
        replace_random_words(generate_text(1, 300), 2, 0),
        generate_text(2, 300),
        None,
    ]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    staging_dir = Path(get_shared_folder(spark), "corkboard")
    paths_before = set(staging_dir.glob("*"))
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert [
        path.name.split("-")[0] for path in set(staging_dir.glob("*")) ^ paths_before
    ] == ["best_fit_packing"]
    assert set(column(packed_df, "doc_id")) == {0, 3}
    assert read_documents(spark, data_dir).count() == len(texts)


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_documents(tmp_path, [])
    create_df(spark, "page_id bigint, url string, html string", []).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                lambda query: query(spark, data_dir).collect(),
                [corpus_pipeline.run, *QUERIES],
            )
        )
    assert results == [[]] * 11


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.secret_spans, queries.quality_verdicts]
)
def test_plans_avoid_python_udfs_rdds_and_cross_joins(
    spark, data_root, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(query(spark, f"{data_root}/sf0.001")))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
