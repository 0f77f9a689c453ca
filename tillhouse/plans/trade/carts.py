"""Cart analytics: quantity changes, daily unique cart users, and cart abandonment."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_integer
from tillhouse.operators.picks import latest_per_key
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    get_row_image,
    entries,
    filter_by_table,
)
from tillhouse.sources.tables import read_table
from tillhouse.streaming.firsts import DailyDistinctCounter
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.totals import WindowAggregation


def cart_additions(changes: DataFrame) -> DataFrame:
    """Return one row per cart change event. ``sku_num`` is the quantity for inserts and the quantity delta otherwise."""
    new_quantity = F.expr("after['sku_num']")
    old_quantity = F.expr("before['sku_num']")
    quantity_delta = F.when(F.expr("op = 'c'"), new_quantity).otherwise(
        F.try_subtract(parse_integer(new_quantity), parse_integer(old_quantity)).cast(
            "string"
        )
    )
    carts = filter_by_table(changes, "cart_info").withColumn("sku_num", quantity_delta)
    return carts.selectExpr(
        "seq", *entries("id", "user_id", "sku_id"), "sku_num", "ts_ms AS ts"
    )


def stream_cart_additions(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Publish the cart fact to an upsert topic folder, as JSON lines with the cart row's id as ``key``."""
    facts = cart_additions(run.read(spark, "db_changes"))
    topic = run.append_files(
        facts.selectExpr("id AS key", "struct(*) AS value"), "json"
    )
    return StreamJob(topic.query, lambda: topic.read().select("value.*"))


def cart_add_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity added or removed by each cart change."""
    return stream_cart_additions(
        spark, StreamRun.replay(spark, data_dir, "db_changes")
    ).finish()


def _select_cart_users(facts: DataFrame) -> DataFrame:
    return facts.selectExpr("user_id", "ts AS ts_ms").filter("user_id IS NOT NULL")


CART_USERS = DailyDistinctCounter(
    WindowAggregation.plain("ts_ms", 5000, [], ["cart_add_uu_ct"]),
    entity=["user_id"],
    select=_select_cart_users,
    count_firsts=lambda first_events: first_events.selectExpr(
        "ts_ms", "1 AS cart_add_uu_ct"
    ),
)


def stream_cart_users(
    spark: SparkSession, run: StreamRun, delay_ms: int = 0, from_facts: bool = False
) -> StreamJob:
    """Publish user counts per five-second window, counting each user at their first cart change of the day.

    The input is the change log or, with ``from_facts``, the output of the cart fact job.
    """
    if not from_facts:
        return CART_USERS.over_stream(
            run, cart_additions(run.read(spark, "db_changes")), delay_ms
        )
    facts = spark.readStream.json(
        run.input, "value struct<user_id: string, ts: bigint>"
    )
    users = facts.selectExpr("value.user_id", "value.ts AS ts_ms")
    return replace(CART_USERS, select=lambda df: df.dropna()).over_stream(
        run, users, delay_ms
    )


def cart_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at their first cart change of the day, in five-second windows."""
    return stream_cart_users(
        spark, StreamRun.replay(spark, data_dir, "db_changes")
    ).finish()


def count_cart_outcomes(changes: DataFrame, skus: DataFrame) -> DataFrame:
    """Count cart rows per SKU by their latest status: ordered, removed without an order, or still in the cart."""
    cart_changes = (
        filter_by_table(changes, "cart_info")
        .withColumn("cart", get_row_image())
        .selectExpr(
            *[f"cart['{name}'] AS {name}" for name in ("id", "sku_id", "sku_num")],
            "CASE WHEN cart['is_ordered'] = '1' THEN 'ordered' WHEN op = 'd' THEN 'removed' ELSE 'waiting' END AS fate",
            *CHANGE_ORDER,
        )
    )
    carts = latest_per_key(
        cart_changes.filter("id IS NOT NULL"), ["id"], CHANGE_ORDER
    ).filter("sku_id IS NOT NULL")
    waiting_quantity = F.sum(
        F.when(F.expr("fate = 'waiting'"), parse_integer("sku_num"))
    )
    metrics = carts.groupBy("sku_id").agg(
        F.expr("count(*) AS cart_count"),
        *[
            F.expr(f"count_if(fate = '{outcome}') AS {outcome}_count")
            for outcome in ("ordered", "removed", "waiting")
        ],
        F.coalesce(waiting_quantity, F.lit(0)).alias("waiting_pieces"),
    )
    return metrics.join(
        skus.selectExpr("id AS sku_id", "sku_name"), "sku_id", "left"
    ).selectExpr(
        "sku_id",
        "sku_name",
        *metrics.columns[1:],
        "(cart_count - ordered_count) / cart_count AS abandonment_rate",
    )


def cart_abandonment_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered, removed and waiting cart row counts and the abandonment rate for each SKU."""
    return count_cart_outcomes(
        read_table(spark, data_dir, "db_changes"),
        read_table(spark, data_dir, "dim_sku_info"),
    )
