"""Type 2 slowly changing dimensions (SCD2): every version of a row, with its validity period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import materialize
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    ROW_OPS,
    get_row_image,
    entries,
    filter_by_table,
)
from tillhouse.sources.tables import read_table


def build_scd2_history(
    changes_df: DataFrame, table: str, tracked_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Build a source table's SCD2 history. A change to a tracked column opens a version, and a delete closes one."""
    keyed_df = (
        filter_by_table(changes_df, table)
        .filter(F.col("op").isin(*ROW_OPS))
        .withColumn(key_col, get_row_image()["id"])
    )
    state_sql = (
        f"IF(op = 'd', NULL, struct({', '.join(entries(*tracked_cols))})) AS state"
    )
    messages_df = materialize(
        keyed_df.filter(f"{key_col} IS NOT NULL").selectExpr(
            key_col, *CHANGE_ORDER, state_sql
        ),
        "history",
    )

    key_order = KeyOrder(messages_df, [key_col], CHANGE_ORDER)
    transitions_df = (
        key_order.previous(messages_df, "before", "state")
        .filter("state IS DISTINCT FROM before.state")
        .drop("before")
    )
    versions_df = key_order.running(
        transitions_df, sums={"version_no": F.expr("IF(state IS NULL, 0, 1)")}
    )
    return (
        key_order.following(versions_df, "closing", "ts_ms")
        .filter("state IS NOT NULL")
        .selectExpr(
            key_col,
            "CAST(version_no AS INT) AS version_no",
            "state.*",
            "ts_ms AS valid_from_ms",
            "closing.ts_ms AS valid_to_ms",
            "closing IS NULL AS is_current",
        )
    )


def user_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's level, gender and email, with its validity period."""
    changes_df = read_table(spark, data_dir, "db_changes")
    return build_scd2_history(
        changes_df, "user_info", ["user_level", "gender", "email"], "user_id"
    )
