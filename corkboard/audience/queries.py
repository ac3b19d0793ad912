"""Audience queries over the clicks and follows in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.audience import attribution, clicks, related
from corkboard.model import PIN
from corkboard.operators.cleaning import clean_values
from corkboard.session import new_run_folder
from corkboard.sources.dataset import Dataset
from corkboard.sources.stored import StoredTable


def _valid_clicks(data: Dataset) -> DataFrame:
    sources = (
        clean_values(raw, PIN, ["category", "poster_name"])
        for raw in (data.archive(PIN), data.source(PIN))
    )
    table = StoredTable(data.spark, new_run_folder(data.spark, "clicks"))
    return clicks.store_clicks(
        data.clicks(), clicks.combine_post_sources(*sources), table
    )


def daily_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid clicks with their post details, and report daily audience metrics per category."""
    return clicks.compute_daily_audience(_valid_clicks(Dataset(spark, data_dir)))


def follow_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each follow to its last qualifying click to show which posts drive follows."""
    data = Dataset(spark, data_dir)
    return attribution.attribute_follows(data.follows(), _valid_clicks(data))


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post, return the ten posts that the most viewers clicked within 30 minutes of it."""
    return related.find_related_posts(Dataset(spark, data_dir).clicks())
