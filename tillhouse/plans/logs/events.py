"""Parse the raw app log into one typed table per event type and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import UTC_ZONE
from tillhouse.plans.logs.visitors import get_first_records, with_corrected_is_new
from tillhouse.session import materialize, create_scratch_folder
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.applog import (
    parse_lines,
    read_lines,
    parse_records_with_field,
    parse_valid_records,
)

_DEVICE_FIELDS = ("uid", "sid", "ar", "ch", "vc", "os")
_PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type", "during_time")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, each with the reason for its first validation failure."""
    return (
        parse_lines(lines).filter("reason IS NOT NULL").select("seq", "reason", "line")
    )


def quarantine_lines(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Publish invalid log lines as a new version of the quarantine folder."""
    return BatchFolder(spark, output).publish(bad_lines(read_lines(spark, data_dir)))


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined log lines with their rejection reasons."""
    return quarantine_lines(spark, data_dir, create_scratch_folder(spark, "quarantine"))


def parsed_log(lines: DataFrame) -> DataFrame:
    """Parse and materialize the log so :func:`page_views` and :func:`bad_lines` can reuse it instead of raw lines.

    The raw text is retained only for invalid lines.
    """
    if "reason" in lines.columns:
        return lines
    parsed = parse_lines(lines, "page", "start").selectExpr(
        "seq",
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
        "mid",
        "ts",
        "start",
        f"struct({', '.join(f'common.{name}' for name in _DEVICE_FIELDS)}, common.is_new) AS common",
        f"struct({', '.join(f'page.{name}' for name in _PAGE_FIELDS)}) AS page",
    )
    return materialize(parsed, "records")


def page_views(lines: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return flattened non-launch records with the new-visitor flag corrected. Each line is parsed only once."""
    records = parse_valid_records(parsed_log(lines), "page", "start").selectExpr(
        "seq",
        "mid",
        "ts",
        "common.is_new AS claimed_new",
        "start IS NOT NULL AS is_launch",
        *[f"common.{name}" for name in _DEVICE_FIELDS],
        *[f"page.{name}" for name in _PAGE_FIELDS],
    )
    views = with_corrected_is_new(
        records.filter("NOT is_launch"), get_first_records(records), zone
    )
    return views.select(
        "seq", "mid", *_DEVICE_FIELDS, "claimed_new", "is_new", *_PAGE_FIELDS, "ts"
    )


def to_page_log(views: DataFrame) -> DataFrame:
    """Convert flat page views to the nested schema expected by the traffic jobs."""
    return views.selectExpr(
        "seq",
        "mid",
        f"struct({', '.join(_DEVICE_FIELDS)}, is_new) AS common",
        f"struct({', '.join(_PAGE_FIELDS)}) AS page",
        "ts",
    )


def log_page_table(
    spark: SparkSession, data_dir: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Build a typed page view table from the raw log, with the new-visitor flag corrected."""
    return page_views(read_lines(spark, data_dir), zone)


def log_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app error events with their device and page context."""
    return parse_records_with_field(
        read_lines(spark, data_dir), "err", "page", "start"
    ).selectExpr(
        "seq",
        "mid",
        "common.vc",
        "common.os",
        "page.page_id",
        "start IS NOT NULL AS at_start",
        "err.error_code",
        "err.msg",
        "ts",
    )


def log_start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app launch events with their entry point, loading time and splash ad."""
    launches = parse_records_with_field(read_lines(spark, data_dir), "start")
    return launches.select(
        "seq", "mid", "common.uid", "common.ch", "common.vc", "start.*", "ts"
    )


def _explode_events(lines: DataFrame, array_field: str, *columns: str) -> DataFrame:
    """Explode an array field of each page record into one row per element, with device and page context."""
    records = parse_records_with_field(lines, array_field, "page", "start").filter(
        "start IS NULL"
    )
    exploded = records.selectExpr("*", f"posexplode({array_field}) AS (pos, element)")
    return exploded.selectExpr(
        "seq", "pos", "mid", "common.uid", "page.page_id", *columns
    )


def log_display_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product impression on a page."""
    return _explode_events(read_lines(spark, data_dir), "displays", "element.*", "ts")


def log_action_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user action on a page, with the action's timestamp."""
    columns = (
        "element.action_id",
        "element.item",
        "element.item_type",
        "element.ts AS action_ts",
    )
    return _explode_events(read_lines(spark, data_dir), "actions", *columns)
