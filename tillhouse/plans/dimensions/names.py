"""Name lookups for codes and ids. No broadcast hints are set: Spark broadcasts these tables while they are small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_code_names(
    dictionary_df: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Select the code and name from the code dictionary, renamed for a join."""
    return dictionary_df.select("dic_code", "info.dic_name").toDF(code_col, name_col)


def select_base_dimension(
    dim_base_df: DataFrame, kind: str, parent_kind: str | None = None
) -> DataFrame:
    """Select one base dimension as ``<kind>_id``, ``<kind>_name`` and, optionally, ``<parent_kind>_id``."""
    columns = [
        f"id AS {kind}_id",
        f"name AS {kind}_name",
        *([f"parent_id AS {parent_kind}_id"] if parent_kind else []),
    ]
    return dim_base_df.filter(F.col("kind") == kind).selectExpr(*columns)


def get_category_levels(
    dim_base_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the three category levels, from leaf to top level."""
    return (
        select_base_dimension(dim_base_df, "category3", "category2"),
        select_base_dimension(dim_base_df, "category2", "category1"),
        select_base_dimension(dim_base_df, "category1"),
    )


def with_province_name(df: DataFrame, dim_base_df: DataFrame) -> DataFrame:
    return df.join(
        select_base_dimension(dim_base_df, "province"), "province_id", "left"
    )
