"""Dimension lookups by key, and row key generation for storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import row_key
from tillhouse.operators.picks import latest_per_key
from tillhouse.sinks.files import Location
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.tables import read_table, get_table_path
from tillhouse.streaming.run import StreamJob, StreamRun


def filter_by_keys(
    dim_df: DataFrame, key_values: str | Sequence[str], key: str = "id"
) -> DataFrame:
    """Return the rows matching one or more keys. The filter is pushed down to the scan; missing keys return no rows."""
    return dim_df.filter(
        F.col(key).isin(
            [key_values] if isinstance(key_values, str) else list(key_values)
        )
    )


def join_dimension(
    df: DataFrame, dim_df: DataFrame, join_key: str, key: str = "id"
) -> DataFrame:
    """Left join a dimension and add a ``found`` flag indicating whether each row matched."""
    lookup_df = dim_df.withColumnRenamed(key, join_key).withColumn("found", F.lit(True))
    return df.join(lookup_df, join_key, "left").fillna({"found": False})


def stream_product_views(
    spark: SparkSession, run: StreamRun, data_dir: str
) -> StreamJob:
    """Publish product page views enriched with SKU data. Each batch reloads the dimension to pick up changes."""
    sink = BatchFolder(spark, run.output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_dimension(
            batch_df, read_table(spark, data_dir, "dim_sku_info"), "sku_id"
        )
        sink.append(
            enriched_df.select(
                "seq", "mid", "sku_id", "found", "sku_name", "spu_id", "price", "ts"
            ),
            batch_id,
        )

    views_df = run.read(spark, "page_log").filter(
        "page.item_type = 'sku_id' AND page.item IS NOT NULL"
    )
    return StreamJob(
        run.for_each_batch(
            views_df.selectExpr("seq", "mid", "page.item AS sku_id", "ts"),
            process_batch,
        ),
        sink.read,
    )


def sku_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product page view enriched by a lookup in the SKU dimension."""
    return stream_product_views(
        spark, StreamRun.replay(spark, data_dir, "page_log"), data_dir
    ).finish()


def get_first_rows(dim_df: DataFrame, limit: int, key: str = "id") -> DataFrame:
    """Return the first rows in lexicographic key order, numbered from 1. Each task emits at most ``limit`` rows."""
    value_cols = [name for name in dim_df.columns if name != key]
    first_rows_df = (
        dim_df.select(F.col(key).cast("string").alias("row_key"), *value_cols)
        .orderBy("row_key")
        .limit(limit)
    )
    numbered_df = first_rows_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    ).select(F.posexplode("rows"))
    return numbered_df.selectExpr(
        "col.row_key",
        "pos + 1 AS scan_position",
        *[f"col.`{name}`" for name in value_cols],
    )


def dim_scan_first_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "dim_sku_info",
    limit: int = 100,
    key: str = "id",
) -> DataFrame:
    """Return the first ``limit`` rows of a dimension in row key order."""
    path = get_table_path(data_dir, table)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no table {table!r} in {data_dir}")
    return get_first_rows(spark.read.parquet(path), limit, key)


def dim_row_key_build(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("user_id", "order_id", "id"),
    separator: str = "_",
    hashed_fields: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Build plain, partially hashed and fully hashed row keys for loading order lines into a key-ordered store."""
    versions_df = read_table(spark, data_dir, "order_feed").filter("ts_ms IS NOT NULL")
    lines_df = latest_per_key(
        versions_df.select(*dict.fromkeys(["id", "seq", *fields])), ["id"], ["seq"]
    )
    return lines_df.select(
        "id",
        row_key(fields, separator).alias("plain_key"),
        row_key(fields, separator, hashed_fields).alias("salted_key"),
        row_key(fields, separator, hash_whole=True).alias("hashed_key"),
    )
