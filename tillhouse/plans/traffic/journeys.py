"""User journey analytics: purchase funnel, page transitions, cohort retention and product PageRank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import UTC_ZONE, format_epoch_day, to_epoch_day
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import materialize
from tillhouse.sources.tables import read_table


def compute_session_funnel(pages: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Count sessions per day and channel, and how many reach product page, cart, order and payment in that order.

    Two aggregations determine every funnel step without sorting or collecting a session's events. The first finds
    each session's first product view and last payment. The second finds the first cart view after that product view
    and the last order before that payment.
    """
    views = pages.filter("common.sid <> ''").select(
        "common.sid", "common.ch", "page.page_id", "ts", "seq"
    )
    sessions = views.groupBy("sid").agg(
        F.expr("min(struct(ts, seq, ch)).ch AS ch"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) - min(ts) AS span_ms"),
        F.expr("min(struct(ts, page_id)) = max(struct(ts, page_id)) AS is_bounce"),
        F.expr("min(IF(page_id = 'good_detail', ts, NULL)) AS first_detail"),
        F.expr("max(IF(page_id = 'payment', ts, NULL)) AS last_payment"),
    )
    sessions = materialize(sessions, "sessions")
    funnel_bounds = sessions.filter("first_detail IS NOT NULL").select(
        "sid", "first_detail", "last_payment"
    )
    step_times = (
        skew_aware_join(
            views.filter("page_id IN ('cart', 'order')"), funnel_bounds, ["sid"]
        )
        .groupBy("sid")
        .agg(
            F.expr(
                "min(IF(page_id = 'cart' AND ts > first_detail, ts, NULL)) AS first_cart"
            ),
            F.expr("max(IF(page_id = 'order', ts, NULL)) AS last_order"),
            F.expr(
                "max(IF(page_id = 'order' AND ts < last_payment, ts, NULL)) AS last_paid_order"
            ),
        )
    )
    funnel = (
        sessions.join(step_times, "sid", "left")
        .groupBy(to_epoch_day("first_ts", zone).alias("day"), "ch")
        .agg(
            F.expr("count(*) AS session_count"),
            F.expr("count_if(is_bounce) AS bounce_count"),
            F.expr("sum(span_ms) AS span_ms"),
            F.expr("count(first_detail) AS detail_count"),
            F.expr("count(first_cart) AS cart_count"),
            F.expr("count_if(last_order > first_cart) AS order_count"),
            F.expr("count_if(last_paid_order > first_cart) AS payment_count"),
        )
    )
    return funnel.select(format_epoch_day("day").alias("cur_date"), *funnel.columns[1:])


def session_funnel_daily(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Return session counts for each funnel step (product page, cart, order, payment) per day and channel."""
    return compute_session_funnel(read_table(spark, data_dir, "page_log"), zone)


def compute_page_transitions(pages: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Compute daily page transition counts and their share of the source page's outgoing transitions.

    Session entries have a null ``from_page``.
    """
    transitions = pages.filter("page.page_id IS NOT NULL").select(
        to_epoch_day("ts", zone).alias("day"),
        F.expr("nullif(page.last_page_id, '') AS from_page"),
        F.expr("page.page_id AS to_page"),
        "mid",
    )
    counts = transitions.groupBy("day", "from_page", "to_page").agg(
        F.expr("count(*) AS move_count"), F.expr("count(DISTINCT mid) AS device_count")
    )
    share = F.col("move_count") / F.sum("move_count").over(
        Window.partitionBy("day", "from_page")
    )
    return counts.select(
        format_epoch_day("day").alias("cur_date"),
        *counts.columns[1:],
        share.alias("move_share")
    )


def page_flow_daily(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Return daily counts of entry pages and page-to-page transitions."""
    return compute_page_transitions(read_table(spark, data_dir, "page_log"), zone)


def compute_cohort_retention(pages: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Compute active devices and retention by first-visit date and day offset.

    Each device's window partition holds only one row per day.
    """
    device_days = pages.select("mid", to_epoch_day("ts", zone).alias("day")).distinct()
    visits = device_days.withColumn(
        "cohort", F.min("day").over(Window.partitionBy("mid"))
    )
    counts = visits.groupBy("cohort", "day").agg(F.count("*").alias("active_count"))
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("active_count").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.withColumn(
        "cohort_date", format_epoch_day("cohort")
    ).selectExpr(
        "cohort_date",
        "CAST(day - cohort AS INT) AS day_offset",
        "active_count",
        "cohort_size",
        "active_count / cohort_size AS retention",
    )


def visitor_retention(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Return daily device retention for each first-visit cohort."""
    return compute_cohort_retention(read_table(spark, data_dir, "page_log"), zone)


def compute_sku_pagerank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each SKU's PageRank over transitions between consecutive product views within a session."""
    detail_pages = pages.filter(
        "page.page_id = 'good_detail' AND page.item IS NOT NULL AND common.sid <> ''"
    )
    views = detail_pages.select("common.sid", "ts", "seq", "page.item")
    with_previous = KeyOrder(views, ["sid"], ["ts", "seq"]).previous(
        views, "before", "item"
    )
    # A session's first product view and consecutive views of the same SKU have a null source; they only add the node.
    edges = with_previous.selectExpr(
        "nullif(before.item, item) AS source", "item AS target"
    )
    edges = materialize(
        edges.groupBy("source", "target").agg(F.count("*").alias("weight")), "moves"
    )
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.expr("sum(IF(source IS NULL, 0, weight)) AS in_moves")
    )
    scores = page_rank(nodes, edges.filter("source IS NOT NULL"), iterations, damping)
    return scores.selectExpr("node AS sku_id", "score", "in_moves")


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU PageRank scores based on navigation between product pages."""
    return compute_sku_pagerank(read_table(spark, data_dir, "page_log"))
