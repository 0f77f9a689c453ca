"""Exact sums of integers that are too wide for any Spark type, such as 256-bit amounts."""

from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LIMB_DIGITS = 14


def sum_wide_integers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum decimal or ``0x`` hexadecimal integer strings per key, returning ``total`` as a decimal string.

    ``row_count`` counts all rows, and ``bad_count`` counts non-null values that cannot be parsed. Numbers are split
    into fixed-width limbs that Spark sums by position; carries are propagated once per key.
    """
    base_sql = rf"CASE WHEN text RLIKE r'^0x[0-9a-fA-F]+\z' THEN 16 WHEN text RLIKE r'^[0-9]+\z' THEN 10 END AS base"
    numbers_df = df.select(
        *keys, F.coalesce(value_col, F.lit("0")).alias("text")
    ).selectExpr("*", base_sql)
    digits_sql = (
        "CASE base WHEN 16 THEN substring(text, 3) WHEN 10 THEN text ELSE '0' END"
    )
    limbs_df = numbers_df.selectExpr(
        *keys,
        "base",
        f"posexplode(regexp_extract_all(reverse({digits_sql}), '.{{1,{_LIMB_DIGITS}}}', 0)) AS (place, limb)",
    )
    limb_sums_df = limbs_df.groupBy(*keys, "base", "place").agg(
        F.expr(
            "sum(CAST(conv(reverse(limb), base, 10) AS DECIMAL(18, 0))) AS subtotal"
        ),
        F.expr("count(*) AS limbs"),
    )
    per_key_df = limb_sums_df.groupBy(*keys).agg(
        F.expr("sum(IF(place = 0, limbs, 0)) AS row_count"),
        F.expr("sum(IF(base IS NULL, limbs, 0)) AS bad_count"),
        F.expr(
            "collect_list(struct(base, place, subtotal)) FILTER (WHERE base IS NOT NULL) AS places"
        ),
    )

    @F.pandas_udf("string")
    def combine_limbs(subtotals: pd.Series) -> pd.Series:
        totals = (
            sum(
                int(limb["subtotal"])
                * int(limb["base"]) ** (_LIMB_DIGITS * int(limb["place"]))
                for limb in limbs
            )
            for limbs in subtotals
        )
        return pd.Series([f"{Decimal(total):f}" for total in totals], dtype=object)

    return per_key_df.select(
        *keys, "row_count", "bad_count", combine_limbs("places").alias("total")
    )


def shift_decimal_point(digits_col: str, scale: int) -> Column:
    """Divide a column of decimal digits by ``10**scale``, returning a string with exactly ``scale`` decimal places."""
    padded = F.lpad(digits_col, F.greatest(F.length(digits_col), F.lit(scale + 1)), "0")
    return F.concat(
        F.left(padded, F.length(padded) - scale),
        F.lit("."),
        F.right(padded, F.lit(scale)),
    )
