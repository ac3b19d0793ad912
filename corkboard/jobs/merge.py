"""Incrementally load newly landed files into a cleaned post table."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from corkboard.model import KEY, PIN
from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import decode_lines
from corkboard.sources.growing import AppendOnlyTable
from corkboard.sources.topics import TopicFolders


class MergedPosts:
    """A regular table of posts at ``path``, partitioned by ``loaded_on`` date.

    A date's partition is written even if it has no new posts, so writing the rows and marking
    the date as merged are one atomic step: a failed merge does neither.
    """

    def __init__(self, spark: SparkSession, path: str, table_format: str = "parquet"):
        self._table = AppendOnlyTable(
            spark, path, "loaded_on date", table_format, keyed=True
        )

    def start(self, history: DataFrame) -> None:
        """Write the initial load from cleaned posts, unless it already exists."""
        self._table.add(None, history.dropna(subset=[KEY]))

    def read(self) -> DataFrame:
        """Read all posts. ``loaded_on`` is the landing date, or null for the initial load."""
        return self._table.read()

    def merged_dates(self) -> set[date]:
        return set(map(date.fromisoformat, self._table.values()))

    def new_posts(self, topics: TopicFolders, day: date) -> DataFrame:
        """Return the posts with new keys that landed on ``day``. Existing keys are bucketed to avoid shuffling them."""
        landed_df = clean(
            decode_lines(topics.lines_of_day(PIN, day), PIN), PIN, drop_null_keys=True
        )
        return self._table.without_stored_keys(landed_df)

    def merge(self, topics: TopicFolders, through: date | None = None) -> list[date]:
        """Insert the new keys of each unmerged date up to ``through``, oldest first, and return those dates.

        Existing rows are never updated. Late-arriving dates are merged like any other.
        ``through`` defaults to yesterday because more files may still land today.
        """
        through = through or datetime.now(UTC).date() - timedelta(days=1)
        pending_dates = sorted(
            day
            for day in topics.landing_dates(PIN) - self.merged_dates()
            if day <= through
        )
        for day in pending_dates:
            self._table.add(day, self.new_posts(topics, day))
        return pending_dates
