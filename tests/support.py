"""Helpers for building small test inputs and normalizing Spark and DuckDB results for comparison."""

import json
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark, schema, data):
    """Create a DataFrame from tuples, or from dictionaries that may omit columns. Naive datetimes are treated as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def plain(value):
    """Normalize a value to a hashable form: naive UTC datetimes, rounded floats, NaN as a string, lists as tuples."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 10)
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value


def collect_as_dicts(df):
    """Collect the rows of a DataFrame as dictionaries of normalized values."""
    return [
        {name: plain(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def rows(df):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in collect_as_dicts(df))


def column(df, name):
    return [row[name] for row in collect_as_dicts(df.select(name))]


def run_sql(data_dir, statement):
    """Run a DuckDB query against a dataset directory and return the rows as dictionaries of normalized values."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = conn.sql(statement)
        return [dict(zip(result.columns, map(plain, row))) for row in result.fetchall()]


def assert_matches_sql(df, data_dir, statement):
    sql_rows = run_sql(data_dir, statement)
    if sql_rows:
        assert df.columns == list(sql_rows[0])
    actual = rows(df)
    expected = Counter(tuple(row.values()) for row in sql_rows)
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_metric(df, node_prefix, metric):
    """Return a metric of the topmost matching plan node. The query must have run, without joins or adaptive execution."""
    node = df._jdf.queryExecution().executedPlan()
    while not node.nodeName().startswith(node_prefix):
        node = node.children().head()
    return node.metrics().apply(metric).value()


def write_topic_file(folder, *lines, name="part.json"):
    """Write a topic file. Dictionaries are serialized as JSON and strings are written verbatim."""
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{json.dumps(line) if isinstance(line, dict) else line}\n"
            for line in lines
        )
    )
    return path


def list_files(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}
