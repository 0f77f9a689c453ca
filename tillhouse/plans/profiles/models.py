"""Model-based labels: age band classification, comment rating prediction and user segmentation."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.people import AGE_BANDS, age_band, age_on, parse_birth_date
from tillhouse.functions.text import HAN_RANGE, keywords
from tillhouse.functions.times import UTC_ZONE, to_epoch_day
from tillhouse.operators.bayes import classify
from tillhouse.plans.dimensions.products import get_top_level_categories
from tillhouse.plans.profiles.labels import REPORTING_DAY
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.changelog import get_latest_images
from tillhouse.sources.tables import read_table

# Rating codes a customer can select: positive, neutral and negative.
EXPLICIT_RATINGS = ("1201", "1202", "1203")

ACTIVITY_FEATURES = ("pv", "active_days", "searches", "detail_views", "payment_views")


def _with_holdout(samples: DataFrame, key_col: str, target_col: str) -> DataFrame:
    """Hold out ids ending in 0 or 5 by setting their ``label`` to null, so they can be used to measure accuracy."""
    is_holdout = f"right({key_col}, 1) IN ('0', '5')"
    return samples.selectExpr(
        key_col,
        target_col,
        f"{is_holdout} AS held_out",
        f"IF({is_holdout}, NULL, {target_col}) AS label",
    )


def _format_feature(prefix: Column | str, value_col: str) -> Column:
    return F.concat(F.lit(prefix), F.lit(":"), value_col)


def predict_age_bands(
    pages: DataFrame, users: DataFrame, skus: DataFrame, dim_base: DataFrame, day: date
) -> DataFrame:
    """Predict each browsing user's age band from their page views, alongside the true band if the birthday is known.

    Operating system and brand are binary features per user. Search terms and the leaf and top-level categories of
    viewed products are weighted by frequency.
    """
    stack_expr = """stack(3, 'os', coalesce(substring_index(common.os, ' ', 1), ''), 'maker', common.ba,
                    page.item_type, IF(page.item_type IN ('keyword', 'sku_id'), page.item, NULL)) AS (kind, value)"""
    values = (
        pages.filter("common.uid <> ''")
        .selectExpr("common.uid", stack_expr)
        .filter("value IS NOT NULL")
    )
    counts = materialize(values.groupBy("uid", "kind", "value").count(), "counts")

    sku_categories = skus.selectExpr("id AS sku_id", "category3_id").join(
        get_top_level_categories(skus, dim_base), "sku_id", "left"
    )
    sku_views = counts.filter("kind = 'sku_id'").join(
        sku_categories, F.expr("value = sku_id")
    )
    category_col = F.explode(
        F.array(
            _format_feature("category3", "category3_id"),
            _format_feature("category1", "category1_id"),
        )
    )
    category_features = (
        sku_views.select("uid", category_col.alias("feature"), "count")
        .dropna()
        .groupBy("uid", "feature")
        .sum("count")
    )
    direct_features = counts.filter("kind <> 'sku_id'").select(
        "uid",
        _format_feature(F.col("kind"), "value").alias("feature"),
        F.expr("IF(kind = 'keyword', count, 1) AS weight"),
    )

    true_bands = users.select(
        F.col("id").alias("uid"),
        age_band(age_on(parse_birth_date("birthday"), day)).alias("true_band"),
    )
    samples = _with_holdout(
        counts.select("uid").distinct().join(true_bands, "uid", "left"),
        "uid",
        "true_band",
    )
    samples, features = run_concurrently(
        pages.sparkSession,
        partial(materialize, samples, "users"),
        partial(materialize, direct_features.union(category_features), "features"),
    )
    predictions = classify(samples, features, "uid", list(AGE_BANDS))
    return predictions.selectExpr(
        "uid", "true_band", "held_out", "predicted AS predicted_band"
    )


def age_band_model(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Predict age bands from devices, searches and viewed products, as an alternative to rule-based scores."""
    users = get_latest_images(
        read_table(spark, data_dir, "db_changes"), "user_info", "birthday"
    )
    pages, skus, dim_base = (
        read_table(spark, data_dir, name)
        for name in ("page_log", "dim_sku_info", "dim_base")
    )
    return predict_age_bands(pages, users, skus, dim_base, day)


def predict_ratings(comments: DataFrame) -> DataFrame:
    """Predict each comment's rating from its distinct tokens, alongside its explicit rating if it has one.

    Han text has no spaces, so each character is treated as a token.
    """
    comments = materialize(comments, "comments")
    tokens = F.array_distinct(
        keywords(F.regexp_replace("comment_txt", f"[{HAN_RANGE}]", " $0 "))
    )
    features = comments.select(
        "id", F.explode(tokens).alias("feature"), F.lit(1).alias("weight")
    )
    labelled = comments.withColumn(
        "true_code",
        F.when(F.col("appraise").isin(*EXPLICIT_RATINGS), F.col("appraise")),
    )
    predictions = classify(
        _with_holdout(labelled, "id", "true_code"), features, "id", EXPLICIT_RATINGS
    )
    return predictions.selectExpr(
        "id", "true_code", "held_out", "predicted AS predicted_code"
    )


def comment_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from comment text, to impute them for comments with an automatic or missing rating."""
    changes = read_table(spark, data_dir, "db_changes")
    return predict_ratings(
        get_latest_images(changes, "comment_info", "appraise", "comment_txt")
    )


def cluster_users_by_behaviour(
    pages: DataFrame, segments: int = 6, seed: int = 1, zone: str = UTC_ZONE
) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, clustering on the log-transformed counts.

    Most users have the same counts as many others, so k-means is fitted on distinct points weighted by user count.
    """
    activity = (
        pages.filter("common.uid <> ''")
        .groupBy("common.uid")
        .agg(
            F.count("*").alias("pv"),
            F.count_distinct(to_epoch_day("ts", zone)).alias("active_days"),
            F.expr("count_if(page.item_type = 'keyword') AS searches"),
            F.expr("count_if(page.page_id = 'good_detail') AS detail_views"),
            F.expr("count_if(page.page_id = 'payment') AS payment_views"),
        )
    )
    activity = materialize(activity, "activity")
    feature_vector = array_to_vector(
        F.array(*[F.log1p(name) for name in ACTIVITY_FEATURES])
    )
    points = materialize(
        activity.groupBy(*ACTIVITY_FEATURES).count(), "points"
    ).withColumn("features", feature_vector)
    if points.isEmpty():
        return activity.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        solver="row",
        tol=0.01,
    )
    return (
        kmeans.fit(points)
        .transform(activity.withColumn("features", feature_vector))
        .drop("features")
    )


def user_behaviour_segments(
    spark: SparkSession, data_dir: str, segments: int = 6, zone: str = UTC_ZONE
) -> DataFrame:
    """Cluster users by browsing activity into at most ``segments`` groups."""
    return cluster_users_by_behaviour(
        read_table(spark, data_dir, "page_log"), segments, zone=zone
    )
