"""Promotion reports: order line discounts and coupon redemptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_amount, parse_integer, total
from tillhouse.plans.trade.facts import LINE_STAR, order_lines
from tillhouse.sources.changelog import ExtractSpec, read_extracts
from tillhouse.sources.tables import read_table

_PROMOTION_TYPES = ("activity", "coupon")
_NAME_EXTRACTS = {
    promotion_type: ExtractSpec(
        f"{promotion_type}_names", f"{promotion_type}_info", (f"{promotion_type}_name",)
    )
    for promotion_type in _PROMOTION_TYPES
}
_COUPON_CLAIMS = ExtractSpec(
    "claims", "coupon_use", ("coupon_id", "user_id", "get_time", "used_time")
)


def summarize_promotion_discounts(
    lines: DataFrame, promotion_names: DataFrame
) -> DataFrame:
    """Aggregate line and order counts, pre-discount amount, and discount amount and rate per activity and coupon."""
    stack_args = ", ".join(
        f"'{promotion_type}', {promotion_type}_id, split_{promotion_type}_amount"
        for promotion_type in _PROMOTION_TYPES
    )
    line_promotions = lines.selectExpr(
        "order_id",
        "split_original_amount",
        f"stack(2, {stack_args}) AS (promotion_kind, promotion_id, discount)",
    )
    keys = ["promotion_kind", "promotion_id"]
    metrics = (
        line_promotions.filter("promotion_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            total(parse_amount("split_original_amount")).alias("original_amount"),
            total(parse_amount("discount")).alias("discount_amount"),
        )
    )
    rate_expr = (
        "try_divide(DOUBLE(discount_amount), DOUBLE(original_amount)) AS discount_rate"
    )
    return metrics.join(promotion_names, keys, "left").selectExpr(
        *keys, "promotion_name", *metrics.columns[2:], rate_expr
    )


def promotion_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total discount that each activity and coupon applied to order lines."""
    inputs = read_extracts(
        read_table(spark, data_dir, "db_changes"),
        [*LINE_STAR.extracts, *_NAME_EXTRACTS.values()],
    )
    activities, coupons = (
        inputs[extract.name].selectExpr(
            f"'{promotion_type}'", "id", f"{promotion_type}_name"
        )
        for promotion_type, extract in _NAME_EXTRACTS.items()
    )
    promotion_names = activities.union(coupons).toDF(
        "promotion_kind", "promotion_id", "promotion_name"
    )
    return summarize_promotion_discounts(order_lines(inputs), promotion_names)


def summarize_coupon_redemptions(changes: DataFrame) -> DataFrame:
    """Aggregate claims, distinct users, redemptions, mean time to redemption and redemption rate per coupon."""
    claims, coupon_names = read_extracts(
        changes, [_COUPON_CLAIMS, _NAME_EXTRACTS["coupon"]]
    ).values()
    metrics = (
        claims.filter("coupon_id IS NOT NULL")
        .groupBy("coupon_id")
        .agg(
            F.expr("count(*) AS claimed_count"),
            F.expr("count(DISTINCT user_id) AS user_count"),
            F.count(parse_integer("used_time")).alias("used_count"),
            F.avg(
                F.try_subtract(parse_integer("used_time"), parse_integer("get_time"))
            ).alias("mean_wait_ms"),
        )
    )
    return metrics.join(
        coupon_names.selectExpr("id AS coupon_id", "coupon_name"), "coupon_id", "left"
    ).selectExpr(
        "coupon_id",
        "coupon_name",
        *metrics.columns[1:],
        "used_count / claimed_count AS redemption_rate",
    )


def coupon_redemption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redemption count, redemption rate and mean time to redemption for each coupon."""
    return summarize_coupon_redemptions(read_table(spark, data_dir, "db_changes"))
