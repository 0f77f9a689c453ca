"""A naive Bayes classifier that stores its model as a DataFrame.

Training is one aggregation and prediction is one join. Features stay in long format throughout, so neither the
vocabulary nor the features of a hot key have to fit in a single process's memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize, run_concurrently

# Log probabilities are summed as fixed-point integers, so predictions don't depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def _compute_log_likelihoods(
    labelled: DataFrame, features: DataFrame, classes: Sequence[str], min_support: int
) -> DataFrame:
    """Compute the smoothed per-class log probabilities of each ``feature`` as the array column ``likelihoods``."""
    key = labelled.columns[0]
    weights = {
        f"weight_{i}": F.when(F.col("label") == name, F.col("weight"))
        for i, name in enumerate(classes)
    }
    sums = [
        F.coalesce(F.sum(weight), F.lit(0)).alias(name)
        for name, weight in weights.items()
    ]
    counts = (
        features.join(labelled, key)
        .groupBy("feature")
        .agg(F.count("*").alias("subjects"), *sums)
    )
    counts = materialize(counts.filter(F.col("subjects") >= min_support), "model")

    vocab_size, *totals = counts.agg(
        F.count("*"), *[F.sum(name) for name in weights]
    ).first()
    likelihoods = [
        f"BIGINT({_FIXED_POINT_SCALE} * ln(({name} + 1) / {max(1, (total or 0) + vocab_size)}))"
        for name, total in zip(weights, totals)
    ]
    return counts.selectExpr(
        "feature", f"array({', '.join(likelihoods)}) AS likelihoods"
    )


def classify(
    subjects: DataFrame,
    features: DataFrame,
    key: str,
    classes: Sequence[str],
    min_support: int = 3,
) -> DataFrame:
    """Train on the subjects with a non-null ``label`` and add a ``predicted`` class to every subject.

    ``features`` has one row per ``key`` and ``feature``, with an integer ``weight``. Features seen in fewer than
    ``min_support`` labelled subjects are ignored. A subject with no remaining features gets the most frequent class.
    """
    labelled = subjects.filter("label IS NOT NULL").select(key, "label")
    model, class_sizes = run_concurrently(
        subjects.sparkSession,
        lambda: _compute_log_likelihoods(labelled, features, classes, min_support),
        labelled.agg(*[F.count_if(F.col("label") == name) for name in classes]).first,
    )
    sums = ", ".join(f"sum(weight * likelihoods[{i}])" for i in range(len(classes)))
    log_likelihoods = (
        features.join(model, "feature")
        .groupBy(key)
        .agg(F.expr(f"array({sums}) AS _evidence"))
    )

    priors = [int(_FIXED_POINT_SCALE * math.log1p(size)) for size in class_sizes]
    posterior = F.array(
        *[
            F.expr(f"coalesce(_evidence[{i}], 0) + {prior}")
            for i, prior in enumerate(priors)
        ]
    )
    prediction = F.element_at(
        F.lit(list(classes)),
        F.array_position(posterior, F.array_max(posterior)).cast("int"),
    )
    return (
        subjects.join(log_likelihoods, key, "left")
        .withColumn("predicted", prediction)
        .drop("_evidence")
    )
