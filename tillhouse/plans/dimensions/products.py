"""Product catalogue: denormalization, change log merges and point-in-time lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import PRICE_TYPE, parse_amount
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.picks import earliest_per_key
from tillhouse.plans.dimensions.names import get_category_levels, select_base_dimension
from tillhouse.plans.dimensions.sync import DimensionStore
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    SHOP_DATABASE,
    get_row_image,
    entries,
    filter_by_table,
    filter_row_changes,
)
from tillhouse.sources.tables import read_table

SKU_ATTRIBUTES = (
    "sku_name",
    "spu_id",
    "spu_name",
    "trademark_id",
    "trademark_name",
    "category3_id",
    "category3_name",
    "category2_id",
    "category2_name",
    "category1_id",
    "category1_name",
)

_MIN_CHANGE_ORDER = -(2**63)


def read_catalogue(
    spark: SparkSession,
    data_dir: str,
    dim_store_path: str | None = None,
    sku_ids_df: DataFrame | None = None,
) -> list[DataFrame]:
    """Read the current SKU, SPU (product model) and base dimension tables.

    ``dim_store_path`` is the output of the dimension sync job. If set, its tables of the same names are applied as
    updates to the SKUs and SPUs. If ``sku_ids_df`` is also set, only those SKUs and their SPUs are returned.
    """
    skus_df, spus_df = (
        read_table(spark, data_dir, name) for name in ("dim_sku_info", "dim_spu_info")
    )
    if dim_store_path is not None:
        store = DimensionStore(spark, dim_store_path)
        skus_df = store.applied_to("dim_sku_info", skus_df, sku_ids_df)
        spus_df = store.applied_to(
            "dim_spu_info",
            spus_df,
            None if sku_ids_df is None else skus_df.select("spu_id"),
        )
    return [skus_df, spus_df, read_table(spark, data_dir, "dim_base")]


def _rename_sku_columns(skus_df: DataFrame) -> DataFrame:
    return skus_df.selectExpr(
        "id AS sku_id", "sku_name", "spu_id", "tm_id AS trademark_id", "category3_id"
    )


def _join_product_dimensions(
    df: DataFrame, spus_df: DataFrame, dim_base_df: DataFrame
) -> DataFrame:
    """Left join each stored table directly so Spark knows its size. An unmatched key leaves dependent columns null."""
    level3_df, level2_df, level1_df = get_category_levels(dim_base_df)
    return (
        df.join(spus_df.selectExpr("id AS spu_id", "spu_name"), "spu_id", "left")
        .join(select_base_dimension(dim_base_df, "trademark"), "trademark_id", "left")
        .join(level3_df, "category3_id", "left")
        .join(level2_df, "category2_id", "left")
        .join(level1_df.withColumn("has_top", F.lit(True)), "category1_id", "left")
    )


def with_sku_attributes(
    df: DataFrame, skus_df: DataFrame, spus_df: DataFrame, dim_base_df: DataFrame
) -> DataFrame:
    """Add the SKU name, SPU, trademark and categories for each row's ``sku_id``."""
    return _join_product_dimensions(
        df.join(_rename_sku_columns(skus_df), "sku_id", "left"), spus_df, dim_base_df
    ).drop("has_top")


def denormalize_skus(
    skus_df: DataFrame, spus_df: DataFrame, dim_base_df: DataFrame
) -> DataFrame:
    """Return each SKU with its SPU, trademark and categories. ``full_path`` flags a complete category hierarchy."""
    enriched_df = _join_product_dimensions(
        _rename_sku_columns(skus_df), spus_df, dim_base_df
    )
    return enriched_df.selectExpr(
        "sku_id", *SKU_ATTRIBUTES, "has_top IS NOT NULL AS full_path"
    )


def sku_wide_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize SKU, SPU, trademark and the three category levels into one product dimension."""
    return denormalize_skus(*read_catalogue(spark, data_dir))


def get_top_level_categories(skus_df: DataFrame, dim_base_df: DataFrame) -> DataFrame:
    """Map each ``sku_id`` to its ``category1_id``, dropping SKUs with no matching level 3 or level 2 category."""
    level3_df, level2_df, _ = get_category_levels(dim_base_df)
    return (
        skus_df.join(level3_df, "category3_id")
        .join(level2_df, "category2_id")
        .selectExpr("id AS sku_id", "category1_id")
    )


def merge_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply upserts and deletes to a table of string columns keyed by ``id``, writing only non-empty values.

    Changes are first reduced to one row per id: its latest delete, its latest upsert, and each column's latest value.
    """
    value_cols = [name for name in target_df.columns if name != "id"]

    def get_latest_change(condition: str, *field_exprs: str) -> Column:
        return F.expr(
            f"max(IF({condition}, struct({', '.join(['struct(ts_ms, seq) AS at', *field_exprs])}), NULL))"
        )

    keyed_df = changes_df.withColumn("id", get_row_image()["id"]).filter(
        "id IS NOT NULL"
    )
    compacted_df = (
        keyed_df.selectExpr("id", "op", *CHANGE_ORDER, *entries(*value_cols))
        .groupBy("id")
        .agg(
            get_latest_change("op = 'd'").alias("deleted"),
            get_latest_change("op <> 'd'").alias("written"),
            *[
                get_latest_change(
                    f"op <> 'd' AND {name} <> ''", f"{name} AS value"
                ).alias(f"new_{name}")
                for name in value_cols
            ],
        )
    )
    merge_exprs = [
        f"CASE WHEN deleted IS NULL THEN coalesce(new_{name}.value, {name})"
        f" WHEN new_{name}.at > deleted.at THEN new_{name}.value END AS {name}"
        for name in value_cols
    ]
    return (
        target_df.join(compacted_df, "id", "full")
        .filter("deleted IS NULL OR written > deleted")
        .selectExpr("id", *merge_exprs)
    )


def merge_skus(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Merge the change log into the SKU dimension and publish it as a new version.

    The first run starts from the input dimension, later runs from the latest version. A failed run publishes nothing.
    """
    output_table = BatchFolder(spark, output)
    latest_df = output_table.read_newest()
    target_df = (
        read_table(spark, data_dir, "dim_sku_info") if latest_df is None else latest_df
    )
    changes_df = filter_by_table(
        filter_row_changes(read_table(spark, data_dir, "db_changes")), "sku_info"
    )
    return output_table.publish(merge_changes(target_df, changes_df))


def sku_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU dimension after applying the change log's inserts, partial updates and deletes."""
    return merge_skus(spark, data_dir, create_scratch_folder(spark, "skus"))


def compute_price_differences(changes_df: DataFrame, skus_df: DataFrame) -> DataFrame:
    """Return each order line's first version, the list price at that time and its difference from the price charged."""
    line_versions_df = filter_by_table(changes_df, "order_detail").selectExpr(
        *entries("id", "sku_id", "order_price"), *CHANGE_ORDER
    )
    lines_df = earliest_per_key(
        line_versions_df.filter("id IS NOT NULL"), ["id"], CHANGE_ORDER
    )
    lines_df = lines_df.select(
        "id",
        "sku_id",
        "ts_ms",
        parse_amount("order_price", PRICE_TYPE).alias("order_price"),
    )

    sku_changes_df = filter_by_table(changes_df, "sku_info").filter(
        f"source['db'] = '{SHOP_DATABASE}' AND op <> 'd'"
    )
    initial_prices_df = skus_df.select(
        "id", "price", F.lit(_MIN_CHANGE_ORDER).alias("ts_ms"), F.lit(0).alias("seq")
    )
    prices_df = initial_prices_df.unionByName(
        sku_changes_df.selectExpr(*entries("id", "price"), *CHANGE_ORDER)
    )
    list_price = parse_amount("price", PRICE_TYPE).alias("list_price")
    prices_df = prices_df.select(
        F.col("id").alias("sku_id"), list_price, *CHANGE_ORDER
    ).dropna()

    priced_lines_df = as_of_join(
        lines_df, prices_df, "sku_id", "ts_ms", row_id="id", version_order="seq"
    )
    return priced_lines_df.selectExpr("*", "order_price - list_price AS price_gap")


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each order line with the list price at order time."""
    return compute_price_differences(
        read_table(spark, data_dir, "db_changes"),
        read_table(spark, data_dir, "dim_sku_info"),
    )
