"""Correct the new-visitor flag, which is unreliable because a device that loses its cache reports itself as new again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import UTC_ZONE, to_epoch_day
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.picks import earliest_per_key


def get_first_records(records: DataFrame) -> DataFrame:
    """Return the timestamp and ``claimed_new`` flag of each device's earliest record."""
    return earliest_per_key(
        records.select("mid", "ts", "seq", "claimed_new"), ["mid"], ["ts", "seq"]
    )


def get_new_visitor_days(first_records: DataFrame, zone: str) -> DataFrame:
    """Return ``new_day``, the only day a device counts as new, for devices whose first record is flagged as new."""
    return first_records.filter("claimed_new = '1'").select(
        "mid", to_epoch_day("ts", zone).alias("new_day")
    )


def compute_is_new_flag(new_day_column: str, zone: str) -> Column:
    return F.when(to_epoch_day("ts", zone) == F.col(new_day_column), "1").otherwise("0")


def validate_new_visitor_claims(
    records: DataFrame, first_records: DataFrame, zone: str = UTC_ZONE
) -> DataFrame:
    """Return records flagged as new, with ``is_new`` set to '1' on the device's ``new_day`` and '0' otherwise."""
    flagged_records = skew_aware_join(
        records.filter("claimed_new = '1'"),
        get_new_visitor_days(first_records, zone),
        ["mid"],
        "left",
    )
    return flagged_records.withColumn(
        "is_new", compute_is_new_flag("new_day", zone)
    ).drop("new_day")


def select_not_claimed_new(records: DataFrame) -> DataFrame:
    """Return records not flagged as new, using the reported value as ``is_new``. No join or shuffle is needed."""
    return records.filter("claimed_new IS DISTINCT FROM '1'").withColumn(
        "is_new", F.col("claimed_new")
    )


def with_corrected_is_new(
    records: DataFrame, first_records: DataFrame, zone: str = UTC_ZONE
) -> DataFrame:
    """Return all records with a corrected ``is_new`` flag. ``records`` is scanned twice."""
    return select_not_claimed_new(records).unionByName(
        validate_new_visitor_claims(records, first_records, zone)
    )
