"""Incremental extraction from the source database using a high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.model import KEY, PIN, PostTables, RecordKind
from corkboard.operators.relational import collect_scalar
from corkboard.sources.stored import StoredTable

HIGH_WATER_MARK = "high_water_mark"


class IncrementalExtract:
    """Writes extracts to ``folder`` and persists the high-water mark, the maximum key extracted so far."""

    def __init__(self, spark: SparkSession, folder: str, table_format: str = "parquet"):
        self._spark = spark
        self._folder = folder
        self._table_format = table_format
        self._marks = StoredTable(spark, f"{folder}/mark", table_format)

    def start_after(self, archived_pin: DataFrame) -> None:
        """Set the high-water mark to the maximum key of the archived raw posts, unless one is already stored."""
        if not self._marks.exists():
            self._marks.replace(archived_pin.agg(F.max(PIN.key).alias(HIGH_WATER_MARK)))

    def mark(self) -> int | None:
        return (
            collect_scalar(self._marks.read(), HIGH_WATER_MARK)
            if self._marks.exists()
            else None
        )

    def run(self, database: PostTables) -> DataFrame:
        """Store and return the raw posts above the high-water mark, joined with their geo and user records.

        The mark is a literal in the filter on each of the three tables, so the predicate is pushed down
        to the database. The mark advances only after the rows are written: if a run fails in between,
        the next one starts from the same mark and overwrites that extract.
        """
        mark = self.mark()

        def read_new_rows(kind: RecordKind) -> DataFrame:
            df = database.of(kind).withColumnRenamed(kind.key, KEY)
            return df if mark is None else df.filter(F.col(KEY) > mark)

        pin, geo, user = PostTables.build(read_new_rows)
        previous_mark = F.lit(mark).cast("bigint")
        posts = (
            pin.join(geo, KEY, "left")
            .join(user, KEY, "left")
            .withColumn(HIGH_WATER_MARK, previous_mark)
        )
        output_path = f"{self._folder}/after_{'start' if mark is None else mark}"
        stored = StoredTable(self._spark, output_path, self._table_format).replace(
            posts
        )
        self._marks.replace(
            stored.agg(F.coalesce(F.max(KEY), previous_mark).alias(HIGH_WATER_MARK))
        )
        return stored
