"""Naive Bayes classifier that predicts a post's category from its title, description and tags.

Training is a single aggregation over the posts. Feature hashing limits the model to one weight per
category and hash bucket, regardless of vocabulary size. Prediction requires no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import tags, extract_words
from corkboard.model import KEY
from corkboard.session import cached

TEXT_COLUMNS = ("title", "description", "tag_list")
FEATURES = 2**15
SMOOTHING = 0.1


def _extract_terms() -> Column:
    """Tokenize the title and description and append the tags, prefixed with ``#`` to distinguish them from words."""
    prefixed_tags = F.transform(
        tags(F.coalesce("tag_list", F.lit(""))), lambda tag: F.concat(F.lit("#"), tag)
    )
    return F.concat(
        extract_words(F.concat_ws(" ", "title", "description")), prefixed_tags
    ).alias("terms")


def train_category_model(
    pin: DataFrame, model_path: str, num_features: int = FEATURES
) -> None:
    """Train on the cleaned posts that have a category and save the model to ``model_path``, which must not exist.

    Every task gets a copy of the model, which has ``num_features`` weights per category.
    """
    with cached(
        pin.filter(F.col("category").isNotNull()).select("category", *TEXT_COLUMNS)
    ) as labelled_posts:
        if labelled_posts.isEmpty():
            raise ValueError("No post has a category to learn from.")
        stages = [
            StringIndexer(inputCol="category", outputCol="label"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            NaiveBayes(smoothing=SMOOTHING),
        ]
        # Each task aggregates a dense matrix of all weights, so use at most one partition per core.
        coalesced = labelled_posts.coalesce(
            pin.sparkSession.sparkContext.defaultParallelism
        )
        Pipeline(stages=stages).fit(
            coalesced.select("category", _extract_terms())
        ).save(model_path)


def predict_categories(pin: DataFrame, model_path: str) -> DataFrame:
    """Return each cleaned post's actual category (not a model input), predicted category and its probability."""
    indexer, hasher, classifier = PipelineModel.load(model_path).stages
    scored = classifier.transform(
        hasher.transform(pin.select(KEY, "category", _extract_terms()))
    )
    return scored.select(
        KEY,
        "category",
        F.lit(list(indexer.labelsArray[0]))[F.col("prediction").cast("int")].alias(
            "predicted_category"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per category, ignoring unlabelled posts."""
    confusion_counts = (
        predictions.dropna(subset=["category"])
        .groupBy("category", "predicted_category")
        .count()
    )
    # Each confusion matrix cell counts towards two categories: actual (role 0) and predicted (role 1).
    counts_by_role = confusion_counts.select(
        F.posexplode(F.array("category", "predicted_category")).alias("role", "name"),
        (F.col("category") == F.col("predicted_category")).alias("right"),
        "count",
    )

    def count_posts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_actual = F.col("role") == 0
    counts = counts_by_role.groupBy(F.col("name").alias("category")).agg(
        count_posts_if(is_actual).alias("posts"),
        count_posts_if(~is_actual).alias("predicted"),
        count_posts_if(is_actual & F.col("right")).alias("correct"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "posts"),
        }
    )
