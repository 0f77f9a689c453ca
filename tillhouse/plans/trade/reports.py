"""Daily sales reports and their export to an analytics store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import TOTAL_TYPE, parse_amount, parse_integer, total
from tillhouse.functions.times import UTC_ZONE, format_epoch_day, to_epoch_day
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.picks import sum_by_key
from tillhouse.plans.dimensions.names import with_province_name
from tillhouse.plans.dimensions.products import (
    read_catalogue,
    get_top_level_categories,
    with_sku_attributes,
)
from tillhouse.plans.trade.facts import (
    ORDER_CANCELLED,
    PAYMENT_SUCCEEDED,
    REFUND_COMPLETED,
)
from tillhouse.plans.trade.feed import last_versions, select_line_versions
from tillhouse.session import materialize, create_scratch_folder
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.changelog import (
    ExtractSpec,
    extract_messages,
    get_latest_messages,
)
from tillhouse.sources.tables import to_camel_case, read_table, with_camel_case

_TRADE_EXTRACTS = [
    ExtractSpec(
        "order", "order_info", ("user_id", "province_id", "order_status", "create_time")
    ),
    ExtractSpec("line", "order_detail", ("order_id", "split_total_amount")),
    ExtractSpec("payment", "payment_info", ("order_id", "payment_status")),
    ExtractSpec(
        "refund", "order_refund_info", ("order_id", "refund_status", "refund_amount")
    ),
]

_EXPORT_SCHEMA = {
    "cur_date": "string",
    "province_id": "string",
    "province_name": "string",
    "order_count": "bigint",
    "order_amount": TOTAL_TYPE,
}


def summarize_orders(changes: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return one row per order with its amounts and paid flag, using a single aggregation to avoid joins."""
    latest_records = get_latest_messages(extract_messages(changes, _TRADE_EXTRACTS))
    order_struct = F.struct(
        to_epoch_day(parse_integer("create_time"), zone).alias("day"),
        "province_id",
        "user_id",
        "order_status",
    )
    is_refunded = F.expr(f"extract = 'refund' AND refund_status = '{REFUND_COMPLETED}'")
    order_totals = latest_records.groupBy(
        F.expr("IF(extract = 'order', id, order_id) AS order_id")
    ).agg(
        F.max(F.when(F.expr("extract = 'order'"), order_struct)).alias("image"),
        F.expr(
            f"bool_or(extract = 'payment' AND payment_status <=> '{PAYMENT_SUCCEEDED}') AS is_paid"
        ),
        F.sum(
            F.when(F.expr("extract = 'line'"), parse_amount("split_total_amount"))
        ).alias("order_amount"),
        F.sum(F.when(is_refunded, parse_amount("refund_amount"))).alias(
            "refund_amount"
        ),
    )
    orders = order_totals.filter("image IS NOT NULL")
    return orders.select(
        "order_id", "image.*", "is_paid", "order_amount", "refund_amount"
    )


def compute_daily_trade(
    changes: DataFrame, dim_base: DataFrame, zone: str = UTC_ZONE
) -> DataFrame:
    """Aggregate order metrics by province and order date, attributing later payments and refunds to that date."""
    metrics = (
        summarize_orders(changes, zone)
        .groupBy("day", "province_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT user_id) AS buyer_count"),
            F.expr(f"count_if(order_status = '{ORDER_CANCELLED}') AS cancelled_count"),
            F.expr("count_if(is_paid) AS paid_count"),
            total("order_amount").alias("order_amount"),
            total(F.expr("IF(is_paid, order_amount, NULL)")).alias("paid_amount"),
            total("refund_amount").alias("refund_amount"),
        )
    )
    enriched = with_province_name(metrics, dim_base)
    return enriched.select(
        format_epoch_day("day").alias("cur_date"),
        "province_id",
        "province_name",
        *metrics.columns[2:],
    )


def trade_daily_by_province(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Return daily order, buyer, payment, cancellation and refund metrics per province."""
    return compute_daily_trade(
        read_table(spark, data_dir, "db_changes"),
        read_table(spark, data_dir, "dim_base"),
        zone,
    )


def compute_refund_rates(
    changes: DataFrame, skus: DataFrame, spus: DataFrame, dim_base: DataFrame
) -> DataFrame:
    """Compute sales, refunds and the refund rate per top-level category and trademark.

    SKU attributes are joined after aggregating by SKU.
    """
    extracts = [
        ExtractSpec(
            "line", "order_detail", ("sku_id", "sku_num", "split_total_amount")
        ),
        ExtractSpec(
            "refund",
            "order_refund_info",
            ("sku_id", "refund_status", "refund_num", "refund_amount"),
        ),
    ]
    latest_records = get_latest_messages(extract_messages(changes, extracts))
    measures = {
        "sold_pieces": parse_integer("sku_num"),
        "sold_amount": parse_amount("split_total_amount"),
        "refunded_pieces": parse_integer("refund_num"),
        "refunded_amount": parse_amount("refund_amount"),
    }
    sales_and_refunds = latest_records.filter(
        f"extract = 'line' OR refund_status = '{REFUND_COMPLETED}'"
    ).withColumns(measures)
    sku_totals = with_sku_attributes(
        sum_by_key(sales_and_refunds.select("sku_id", *measures), ["sku_id"]),
        skus,
        spus,
        dim_base,
    )
    group_keys = ["category1_id", "category1_name", "trademark_id", "trademark_name"]
    metrics = sum_by_key(sku_totals.select(*group_keys, *measures), group_keys)
    return metrics.selectExpr(
        "*", "try_divide(DOUBLE(refunded_amount), DOUBLE(sold_amount)) AS refund_rate"
    )


def category_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund rate per top-level category and trademark."""
    return compute_refund_rates(
        read_table(spark, data_dir, "db_changes"), *read_catalogue(spark, data_dir)
    )


def _compute_daily_sales(lines: DataFrame, dimension: str, zone: str) -> DataFrame:
    sales = lines.groupBy(to_epoch_day("ts_ms", zone).alias("day"), dimension).agg(
        F.expr("count(DISTINCT order_id) AS order_count"),
        total(parse_amount("split_total_amount")).alias("order_amount"),
    )
    return sales.select(
        format_epoch_day("day").alias("cur_date"),
        dimension,
        "order_count",
        "order_amount",
    )


def rank_best_sellers(
    feed: DataFrame, categories: DataFrame, top_n: int = 10, zone: str = UTC_ZONE
) -> DataFrame:
    """Return the ``top_n`` SKUs by amount per day and top-level category, using each order line's latest version.

    Spark applies the top-N limit within each task before the ranking shuffle, and category totals are aggregated
    separately, so no task receives an entire category.
    """
    latest_lines = last_versions(
        feed.select("id", "seq", "ts_ms", "sku_id", "order_id", "split_total_amount")
    )
    sales = _compute_daily_sales(
        latest_lines.filter("ts_ms IS NOT NULL AND sku_id IS NOT NULL"), "sku_id", zone
    )
    sales = materialize(sales.join(categories, "sku_id", "left"), "sales")
    group_keys = ["cur_date", "category1_id"]
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("order_amount"), "sku_id")
    )
    ranked = sales.withColumn("sales_rank", rank).filter(F.col("sales_rank") <= top_n)
    category_totals = sales.groupBy(*group_keys).agg(
        total("order_amount").alias("category_amount")
    )
    return null_safe_join(ranked, category_totals, group_keys).select(
        "cur_date",
        "sku_id",
        "category1_id",
        "sales_rank",
        "order_count",
        "order_amount",
        "category_amount",
    )


def category_sales_ranking(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Return the ten best-selling SKUs per day and top-level category."""
    categories = get_top_level_categories(
        read_table(spark, data_dir, "dim_sku_info"),
        read_table(spark, data_dir, "dim_base"),
    )
    return rank_best_sellers(
        read_table(spark, data_dir, "order_feed"), categories, zone=zone
    )


def export_province_totals(
    spark: SparkSession, data_dir: str, output: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Export daily province totals as JSON Lines and return the rows read back from the files.

    Keys are camelCase and null fields are omitted. Each export is a full snapshot that replaces the previous one
    once the write completes.
    """
    feed = read_table(spark, data_dir, "order_feed")
    lines = last_versions(
        select_line_versions(
            feed, ["ts_ms", "province_id", "order_id", "split_total_amount"]
        )
    )
    totals = with_province_name(
        _compute_daily_sales(lines, "province_id", zone),
        read_table(spark, data_dir, "dim_base"),
    )
    BatchFolder(spark, output, "json").publish(
        with_camel_case(totals.select(*_EXPORT_SCHEMA))
    )

    schema = ", ".join(
        f"{to_camel_case(name)} {data_type}"
        for name, data_type in _EXPORT_SCHEMA.items()
    )
    parsed = spark.read.text(output).withColumn("object", F.from_json("value", schema))
    json_keys_expr = "array_join(sort_array(json_object_keys(value)), ',')"
    return parsed.selectExpr("object.*", json_keys_expr).toDF(
        *_EXPORT_SCHEMA, "members"
    )


def olap_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily province totals to a scratch folder as JSON Lines and read them back."""
    return export_province_totals(
        spark, data_dir, create_scratch_folder(spark, "export")
    )
