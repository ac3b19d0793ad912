"""Tests for cleanup and retention of staging tables in the shared folder."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from corkboard.session import get_shared_folder, staged, materialize_result
from tests.support import rows


def list_labels_on_disk(spark, prefix):
    return sorted(
        path.name.split("-")[1]
        for path in Path(get_shared_folder(spark), "corkboard").glob(f"{prefix}-*")
    )


def test_materialized_result_is_readable_after_staging_cleanup(spark):
    input_df = staged(spark.range(5), "released-given")

    def compute_outer():
        inner_df = materialize_result(
            lambda: staged(input_df, "released-step").filter("id > 0"), "released-inner"
        )
        assert list_labels_on_disk(spark, "released") == ["given", "inner"]
        return inner_df.filter("id < 3")

    assert rows(materialize_result(compute_outer, "released-outer")) == {
        (1,): 1,
        (2,): 1,
    }
    assert list_labels_on_disk(spark, "released") == ["given", "outer"]


def test_cleanup_preserves_tables_staged_by_other_threads(spark):
    def compute():
        with ThreadPoolExecutor(1) as pool:
            pool.submit(staged, spark.range(1), "threads-other").result()
        return staged(spark.range(1), "threads-own")

    materialize_result(compute, "threads-result")
    assert list_labels_on_disk(spark, "threads") == ["other", "result"]


def test_failure_preserves_staging_tables_for_debugging(spark):
    def compute():
        staged(spark.range(1), "failing-step")
        raise LookupError

    with pytest.raises(LookupError):
        materialize_result(compute, "failing-result")
    assert list_labels_on_disk(spark, "failing") == ["step"]
