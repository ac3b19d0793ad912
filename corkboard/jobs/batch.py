"""Batch pipeline that builds cleaned tables, analysis results and the wide table from topic folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.jobs.validation import read_as_inferred
from corkboard.model import KEY, KINDS, PostTables, RecordKind
from corkboard.operators.cleaning import clean
from corkboard.operators.relational import union_by_name
from corkboard.plans.dimensions import age_group, joining_year, post_year
from corkboard.plans.questions import answer_all
from corkboard.session import run_in_parallel
from corkboard.sources.stored import StoredTable, read_table
from corkboard.sources.topics import TopicFolders

# Maps answer columns to report columns. Unlisted columns keep their names.
_REPORT_NAMES = {
    "post_year": "answer_year",
    "joining_year": "answer_year",
    "category_count": "exact_value",
    "follower_count": "exact_value",
    "number_users_joined": "exact_value",
}
_REPORT_COLUMNS = (
    "country",
    "age_group",
    "answer_year",
    "category",
    "exact_value",
    "median_follower_count",
)


def clean_topics(
    topics: TopicFolders,
    output: str,
    table_format: str = "parquet",
    name: str | None = None,
    infer: bool = False,
) -> dict[str, str]:
    """Clean the three topics into the tables ``<output>/pin``, ``geo`` and ``user``.

    Returns each table's path, from which any Spark session can load this run's output. If ``name``
    is set, the catalog views ``<name>_pin`` and so on point to the latest run. With ``infer``,
    numeric fields use the types inferred from the files instead of the declared schema.
    """

    def write_cleaned_table(kind: RecordKind) -> tuple[str, str]:
        table = StoredTable(
            topics.spark,
            f"{output}/{kind.name}",
            table_format,
            name and f"{name}_{kind.name}",
        )
        table.replace(
            clean(read_as_inferred(topics, kind) if infer else topics.read(kind), kind)
        )
        return kind.name, table.location()

    return dict(run_in_parallel(topics.spark, write_cleaned_table, KINDS))


def read_cleaned(
    spark: SparkSession, output: str, table_format: str = "parquet"
) -> PostTables:
    """Read the tables that :func:`clean_topics` last wrote to ``output``."""
    return PostTables.build(
        lambda kind: read_table(spark, f"{output}/{kind.name}", table_format)
    )


def analyse_topics(
    topics: TopicFolders, output: str, table_format: str = "parquet"
) -> dict[int, DataFrame]:
    """Answer the eight questions from the topic folders and write each result to ``<output>/question_<n>``.

    The JSON is parsed and cleaned once, into ``<output>/cleaned``, so all queries see the same
    snapshot even while files keep landing, and each reads only the columns it needs.
    """
    clean_topics(topics, f"{output}/cleaned", table_format)
    answers = answer_all(read_cleaned(topics.spark, f"{output}/cleaned", table_format))

    def write_answer(question: int) -> DataFrame:
        return StoredTable(
            topics.spark, f"{output}/question_{question}", table_format
        ).replace(answers[question])

    return dict(zip(answers, run_in_parallel(topics.spark, write_answer, answers)))


def union_topics(cleaned_tables: PostTables) -> DataFrame:
    """Union the three tables, adding a ``topic`` column to identify each row's source."""
    return union_by_name(
        table.select(F.lit(kind.name).alias("topic"), "*")
        for kind, table in cleaned_tables.items()
    )


def union_answers(answers: dict[int, DataFrame]) -> DataFrame:
    """Union all answers into one report, adding a ``question`` column to identify each."""
    report_df = union_by_name(
        answer_df.withColumnsRenamed(_REPORT_NAMES).withColumn(
            "question", F.lit(question)
        )
        for question, answer_df in answers.items()
    )
    return report_df.select("question", *_REPORT_COLUMNS)


def denormalise_posts(cleaned_tables: PostTables) -> DataFrame:
    """Return one row per post, left-joined to its location and uploader, with year and age group dimensions."""
    pin_df, geo_df, user_df = cleaned_tables
    joined_df = (
        pin_df.filter(F.col(KEY).isNotNull())
        .join(geo_df.select("*", F.lit(True).alias("has_geo")), KEY, "left")
        .join(
            user_df.select("*", F.lit(True).alias("has_user"), age_group(user_df)),
            KEY,
            "left",
        )
        .fillna(False, ["has_geo", "has_user"])
    )
    value_columns = [
        name for table in cleaned_tables for name in table.columns if name != KEY
    ]
    return joined_df.select(
        KEY,
        *value_columns,
        "has_geo",
        "has_user",
        post_year(),
        joining_year(),
        "age_group",
    )


def build_wide_table(cleaned_tables: PostTables, table: StoredTable) -> DataFrame:
    """Overwrite ``table`` with the result of :func:`denormalise_posts`, partitioned by ``post_year``.

    Rows stay distributed by key during the write, so a high-volume year is spread across all tasks.
    """
    return table.replace(denormalise_posts(cleaned_tables), partition_by=["post_year"])
