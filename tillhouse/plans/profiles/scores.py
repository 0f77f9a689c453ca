"""Rule-based age band scores derived from a user's operating system and search terms."""

from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.people import AGE_BANDS
from tillhouse.operators.picks import earliest_per_key, latest_per_key
from tillhouse.plans.dimensions.names import get_category_levels
from tillhouse.plans.profiles.browsing import to_user_views
from tillhouse.sources.tables import read_table

DEVICE_WEIGHT = 0.1
SEARCH_WEIGHT = 0.15
UNKNOWN_CLASS = "unknown"

# Age band scores for each operating system, youngest band first.
DEVICE_SCORES = {
    "iOS": (0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "Android": (0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
}

# Age band scores for each preference class: fashion, value for money, health, family, tech and learning.
SEARCH_SCORES = {
    "时尚与潮流": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "性价比": (0.2, 0.4, 0.6, 0.7, 0.8, 0.8),
    "健康与养生": (0.1, 0.2, 0.4, 0.6, 0.8, 0.7),
    "家庭与育儿": (0.1, 0.2, 0.4, 0.6, 0.8, 0.7),
    "科技与数码": (0.8, 0.6, 0.4, 0.3, 0.2, 0.1),
    "学习与发展": (0.4, 0.5, 0.6, 0.7, 0.8, 0.7),
}


def _build_band_score_exprs(
    prefix: str,
    column: str,
    score_map: Mapping[str, Sequence[float]],
    weight: float,
    other: str,
) -> list[str]:
    """Build one CASE expression per age band mapping ``column`` to a weighted score, rounded half up to three decimals."""

    def apply_weight(score: float) -> Decimal:
        return (Decimal(str(score)) * Decimal(str(weight))).quantize(
            Decimal("0.001"), ROUND_HALF_UP
        )

    def build_when_clauses(band_index: int) -> str:
        return " ".join(
            f"WHEN '{value}' THEN {apply_weight(scores[band_index])}D"
            for value, scores in score_map.items()
        )

    return [
        f"CASE {column} {build_when_clauses(index)} ELSE {other} END AS {prefix}_{band}"
        for index, band in enumerate(AGE_BANDS)
    ]


def build_device_score_exprs(weight: float = DEVICE_WEIGHT) -> list[str]:
    """Build the six age band score expressions for ``judge_os``; unmapped operating systems score null."""
    return _build_band_score_exprs(
        "device", "judge_os", DEVICE_SCORES, weight, other="NULL"
    )


def build_search_score_exprs(weight: float = SEARCH_WEIGHT) -> list[str]:
    """Build the six age band score expressions for ``search_category``; unmapped classes score 0."""
    return _build_band_score_exprs(
        "search", "search_category", SEARCH_SCORES, weight, other="0D"
    )


def build_term_classes(dim_base: DataFrame, preferences: DataFrame) -> DataFrame:
    """Map each leaf category name, as a search ``term``, to its top-level category and that category's preference class."""
    level3, level2, level1 = get_category_levels(dim_base)
    hierarchy = level3.join(level2, "category2_id").join(level1, "category1_id")
    term_categories = hierarchy.selectExpr(
        "category3_name AS term", "category3_id", "category1_name AS b1_category"
    )
    category_classes = earliest_per_key(
        preferences.withColumnRenamed("category_name", "b1_category"),
        ["b1_category"],
        ["id"],
    )
    term_classes = latest_per_key(term_categories, ["term"], ["category3_id"]).join(
        category_classes, "b1_category", "left"
    )
    return term_classes.select("term", "b1_category", "search_category")


def read_term_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_term_classes(
        read_table(spark, data_dir, "dim_base"),
        read_table(spark, data_dir, "category_compare_dic"),
    )


def with_search_class(df: DataFrame, term_classes: DataFrame) -> DataFrame:
    """Left join the :func:`build_term_classes` lookup on ``term``, defaulting a missing class to ``UNKNOWN_CLASS``."""
    return df.join(term_classes, "term", "left").fillna(
        {"search_category": UNKNOWN_CLASS}
    )


def device_age_scores(
    spark: SparkSession, data_dir: str, weight: float = DEVICE_WEIGHT
) -> DataFrame:
    """Return six age band scores per user, based on their lexicographically first operating system."""
    user_os = (
        to_user_views(read_table(spark, data_dir, "page_log"))
        .select("uid", "os")
        .distinct()
    )
    return (
        user_os.groupBy("uid")
        .agg(F.min("os").alias("judge_os"))
        .selectExpr("*", *build_device_score_exprs(weight))
    )


def search_age_scores(
    spark: SparkSession, data_dir: str, weight: float = SEARCH_WEIGHT
) -> DataFrame:
    """Return each search term with its top-level category, preference class and six age band scores."""
    searches = read_table(spark, data_dir, "page_log").filter(
        "page.item_type = 'keyword' AND page.item IS NOT NULL"
    )
    term_counts = searches.groupBy(F.col("page.item").alias("term")).agg(
        F.count("*").alias("views")
    )
    return with_search_class(
        term_counts, read_term_classes(spark, data_dir)
    ).selectExpr("*", *build_search_score_exprs(weight))
