"""Multiple linear regression of log follower counts on age group and joining year."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.numbers import AGE_GROUPS, UNKNOWN_AGE
from corkboard.plans.dimensions import age_group, joining_year

BASE_YEAR = 2015


def fit_follower_regression(posts: DataFrame) -> DataFrame:
    """Fit ln(1 + followers) by least squares, with the youngest group joining in ``BASE_YEAR`` as the baseline.

    Posts with the same age group and year have identical features, so one pass aggregates them into the
    normal equations, a 5x6 augmented matrix. If it is rank-deficient, the minimum-norm solution is returned.
    """
    group_stats = (
        posts.filter((F.col("follower_count") >= 0) & F.col("date_joined").isNotNull())
        .filter(age_group(posts) != UNKNOWN_AGE)
        .groupBy(age_group(posts), joining_year())
        .agg(
            F.count("*").alias("posts"),
            F.sum(F.log1p("follower_count")).alias("response"),
        )
    )
    terms = {
        "intercept": F.lit(1.0),
        "joining_year": (F.col("joining_year") - BASE_YEAR).cast("double"),
    }
    terms |= {
        label: (F.col("age_group") == label).cast("double")
        for label in list(AGE_GROUPS)[1:]
    }
    weighted_cols = [
        *(term * F.col("posts") for term in terms.values()),
        F.col("response"),
    ]
    equations = F.array(
        *[
            F.array(*[F.sum(term * col) for col in weighted_cols])
            for term in terms.values()
        ]
    )
    num_posts, sums = group_stats.agg(
        F.coalesce(F.sum("posts"), F.lit(0)), equations
    ).first()

    augmented_matrix = (
        np.array(sums, dtype=float)
        if num_posts
        else np.zeros((len(terms), len(weighted_cols)))
    )
    coefficients = np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-14
    )[0]
    result = pa.table(
        {
            "term": list(terms),
            "coefficient": coefficients,
            "posts": [num_posts] * len(terms),
        }
    )
    return posts.sparkSession.createDataFrame(result)
