"""Page log deduplication: daily first visits per device and distinct page views."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import format_epoch_day, to_epoch_day
from tillhouse.operators.copies import deduplicate_hot_rows
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.picks import earliest_per_key
from tillhouse.sinks.tables import KeyedTable, union_with_stored
from tillhouse.streaming.run import StreamJob, StreamRun


def get_daily_first_visits(views: DataFrame) -> DataFrame:
    """Return each device's first view per ``day``, with the number of days since its previous visit.

    Each device's window partition holds only one row per day.
    """
    first_visits = earliest_per_key(views, ["mid", "day"], ["ts", "seq"])
    days_since_last = F.col("day") - F.lag("day").over(
        Window.partitionBy("mid").orderBy("day")
    )
    return first_visits.withColumn("days_since_last", days_since_last.cast("int"))


def stream_first_visits(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Maintain a table of each device's first view per day. Each micro-batch upserts only new or changed rows."""
    visits_table = KeyedTable(spark, run.output, ["mid", "day"], lookup_by=["mid"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = visits_table.lookup(batch_df, batch_id)
        first_visits = get_daily_first_visits(union_with_stored(batch_df, existing))
        visits_table.upsert(
            first_visits if existing is None else first_visits.subtract(existing),
            batch_id,
        )

    def read_output() -> DataFrame:
        visits = visits_table.read().withColumn("cur_date", format_epoch_day("day"))
        return visits.select(
            "mid", "cur_date", "seq", "ts", "ch", "page_id", "days_since_last"
        )

    pages = run.read(spark, "page_log")
    views = pages.select(
        "mid",
        to_epoch_day("ts", run.zone).alias("day"),
        "seq",
        "ts",
        "common.ch",
        "page.page_id",
    )
    return StreamJob(run.for_each_batch(views, process_batch), read_output)


def first_visit_of_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first page view per day, with the number of days since its previous visit."""
    return stream_first_visits(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()


def stream_distinct_views(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Publish deduplicated page views, regardless of how late a duplicate arrives.

    The output table doubles as the deduplication state, which avoids storing a second copy of the log. Duplicates
    share an event time, so each micro-batch is compared only with stored views that have matching timestamps.
    """
    views = run.read(spark, "page_log").select("mid", "ts", "common.*", "page.*")
    keys = ["ts", *views.drop("ts").columns]
    views_table = KeyedTable(
        spark, run.output, keys, lambda df: df, lookup_by=["ts"], distinct=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_views = deduplicate_hot_rows(batch_df)
        if (existing := views_table.lookup(batch_df, batch_id)) is not None:
            new_views = null_safe_join(
                new_views, existing, views_table.keys, "left_anti"
            )
        views_table.upsert(new_views, batch_id)

    return StreamJob(run.for_each_batch(views, process_batch), views_table.read)


def page_log_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views with duplicate deliveries removed."""
    return stream_distinct_views(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()
