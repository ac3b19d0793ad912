"""JDBC readers for the relational database that feeds the topics and streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import utc_instant
from corkboard.model import PostTables, RecordKind


def conform_to_schema(df: DataFrame, kind: RecordKind) -> DataFrame:
    """Select and cast columns to match the declared schema. Timezone-naive values are interpreted as UTC."""
    ntz_columns = {
        name.lower()
        for name, data_type in df.dtypes
        if data_type in ("timestamp_ntz", "date")
    }
    columns = [
        (
            utc_instant(F.col(f.name))
            if f.name in ntz_columns
            else F.col(f.name).cast(f.dataType)
        ).alias(f.name)
        for f in kind.database_schema
    ]
    return df.select(*columns)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    kind: RecordKind,
    connections: int = 32,
    **options: str,
) -> DataFrame:
    """Read a table over parallel JDBC connections, partitioned by key range.

    The query for the key bounds is pushed down to the database. Pass credentials in ``options``.
    """
    jdbc_options = {
        "url": url,
        "dbtable": table,
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
    } | options
    quote = "`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
    quoted_key = f"{quote}{kind.key}{quote}"
    bounds_query = f"(SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {table}) key_range"
    lower_bound, upper_bound = spark.read.load(
        format="jdbc", **jdbc_options | {"dbtable": bounds_query}
    ).first()
    if lower_bound is not None:
        jdbc_options |= {
            "partitionColumn": kind.key,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(connections),
        }
    return conform_to_schema(spark.read.load(format="jdbc", **jdbc_options), kind)


def read_jdbc_database(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    connections: int = 32,
    **options: str,
) -> PostTables:
    """Read all three tables. ``tables`` maps ``pin``, ``geo`` and ``user`` to their names in the database."""
    return PostTables.build(
        lambda kind: read_jdbc_table(
            spark, url, tables[kind.name], kind, connections, **options
        )
    )
