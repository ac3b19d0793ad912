"""Incrementally compute each profile's popularity from the clicks on its posts.

Click weights decay exponentially with a fixed half-life. To avoid rescaling stored sums as time
advances, weights are stored relative to the start of their era: a time bucket a few half-lives long, which
keeps weights small. Sums within an era are additive, so late and out-of-order clicks need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import HOUR_MICROS
from corkboard.model import KEY, PIN
from corkboard.operators.relational import collect_scalar, union_by_name
from corkboard.operators.repeats import deduplicate_within_batches
from corkboard.plans.dimensions import has_poster
from corkboard.session import cached
from corkboard.sources.streams import Streams
from corkboard.streaming.answers import HISTORY_BATCH
from corkboard.streaming.job import StreamJob
from corkboard.streaming.records import first_record_per_key
from corkboard.streaming.sinks import (
    JobOutput,
    Transform,
    upsert_batch,
    foreach_batch_job,
    overwrite_batch,
)

ERA_HALF_LIVES = 16

# Popularity scores below this threshold are reported as 0.
NEGLIGIBLE_WEIGHT = 1e-300


def _sum_by_key_and_era(key: str) -> Transform:
    agg_exprs = [
        F.sum("clicks").alias("clicks"),
        F.max("last_click").alias("last_click"),
        F.sum("weight").alias("weight"),
    ]
    return lambda df: df.groupBy(key, "era").agg(*agg_exprs)


def click_popularity_job(
    clicks: DataFrame,
    streams: Streams,
    history: DataFrame,
    output: JobOutput,
    half_life_hours: float = 24,
) -> StreamJob:
    """Maintain each poster's ``clicks``, ``last_click`` and ``popularity`` as of the latest click on any poster.

    The ``clicks`` stream is deduplicated by click ID and joined to posts from the cleaned ``history``,
    falling back to the post stream. Unmatched clicks are aggregated by post and buffered in
    ``<folder>/waiting`` until the post arrives. The half-life must not change for the lifetime of the tables.
    """
    half_life_micros = round(half_life_hours * HOUR_MICROS)
    posts_table = output.batch_log("posts", keyed=True)
    posts_table.add(
        HISTORY_BATCH, history.select(KEY, "poster_name").dropna(subset=[KEY])
    )
    unmatched_table = output.working_table("waiting")
    totals_table = output.working_table("totals")
    result_table = output.result_table()

    era_offset = F.pmod(
        F.unix_micros("clicked_at"), F.lit(ERA_HALF_LIVES * half_life_micros)
    )
    valid_clicks = deduplicate_within_batches(
        clicks.select("click_id", KEY, "clicked_at").dropna(), ["click_id"]
    )
    weighted_clicks = valid_clicks.dropDuplicates(["click_id"]).select(
        KEY,
        (F.unix_micros("clicked_at") - era_offset).alias("era"),
        F.lit(1).alias("clicks"),
        F.col("clicked_at").alias("last_click"),
        F.pow(2.0, era_offset / half_life_micros).alias("weight"),
    )

    def compute_decayed_popularity() -> DataFrame:
        era_totals = totals_table.read()
        as_of_micros = F.lit(
            collect_scalar(era_totals, F.unix_micros(F.max("last_click")))
        ).cast("bigint")
        popularity = F.sum(
            F.col("weight")
            * F.pow(2.0, (F.col("era") - as_of_micros) / half_life_micros)
        )
        return era_totals.groupBy("poster_name").agg(
            F.sum("clicks").alias("clicks"),
            F.max("last_click").alias("last_click"),
            F.timestamp_micros(as_of_micros).alias("as_of"),
            F.when(popularity < NEGLIGIBLE_WEIGHT, 0.0)
            .otherwise(popularity)
            .alias("popularity"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_click = F.col("clicks").isNotNull()
        posts_table.add(
            batch_id,
            posts_table.without_stored_keys(
                batch_df.filter(~is_click).select(KEY, "poster_name")
            ),
        )
        pending_clicks = _sum_by_key_and_era(KEY)(
            union_by_name(
                [
                    batch_df.filter(is_click),
                    *([unmatched_table.read()] if unmatched_table.exists() else []),
                ]
            )
        )
        with cached(
            pending_clicks.join(
                posts_table.by_key().withColumn("is_known", F.lit(True)), KEY, "left"
            )
        ) as joined_df:
            upsert_batch(
                totals_table,
                batch_id,
                joined_df.filter(has_poster()),
                _sum_by_key_and_era("poster_name"),
            )
            overwrite_batch(
                unmatched_table,
                batch_id,
                lambda: joined_df.filter(F.col("is_known").isNull()).select(
                    pending_clicks.columns
                ),
            )
        overwrite_batch(result_table, batch_id, compute_decayed_popularity)

    events = union_by_name(
        [weighted_clicks, first_record_per_key(streams(PIN), PIN, ["poster_name"])]
    )
    return foreach_batch_job(
        "click_popularity", events, output, process_batch, result_table.read
    )
