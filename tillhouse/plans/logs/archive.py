"""Archive the raw log unchanged, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from tillhouse.functions.times import format_epoch_day_compact, to_epoch_day
from tillhouse.sinks.folders import BATCH_COLUMN, BatchFolder, PartitionedBatchFolder
from tillhouse.sources.applog import with_json_object
from tillhouse.streaming.run import StreamJob, StreamRun

ERROR_BUCKET = "error_bucket"

# Epoch timestamps below this threshold are treated as seconds, all others as milliseconds.
_EPOCH_SECONDS_THRESHOLD = 10_000_000_000


def with_day(lines: DataFrame, time_member: str, zone: str) -> DataFrame:
    """Return each ``line`` with its ``day`` partition value as yyyyMMdd.

    JSON objects without a timestamp default to epoch 0. Malformed lines and invalid timestamps go to the error bucket.
    """
    parsed = with_json_object(lines, StructType().add(time_member, VariantType()))
    timestamped = parsed.withColumn("time", F.col("record")[time_member]).selectExpr(
        "line",
        """CASE WHEN record IS NULL THEN NULL
                WHEN time IS NULL OR is_variant_null(time) THEN 0
                WHEN schema_of_variant(time) = 'BIGINT' THEN CAST(time AS BIGINT) END AS time""",
    )
    time_ms = F.expr(
        f"IF(time < {_EPOCH_SECONDS_THRESHOLD}, try_multiply(time, 1000), time)"
    )
    return timestamped.select(
        "line",
        F.coalesce(
            format_epoch_day_compact(to_epoch_day(time_ms, zone)), F.lit(ERROR_BUCKET)
        ).alias("day"),
    )


def stream_archive(
    spark: SparkSession,
    run: StreamRun,
    time_member: str = "ts",
    by_day: bool = True,
    file_bytes: int = 128 * 2**20,
) -> StreamJob:
    """Archive raw lines unchanged as text, in ``day=yyyyMMdd`` folders and ``day=error_bucket``, or all in one.

    Nothing is shuffled. Spark rolls files by line count, which is set from each batch's mean line length.
    """
    archive = (
        PartitionedBatchFolder(spark, run.output, "day", "text")
        if by_day
        else BatchFolder(spark, run.output, "text")
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        avg_line_bytes = lines.selectExpr("avg(octet_length(line) + 1)").first()[0] or 1
        output_df = with_day(lines, time_member, run.zone) if by_day else lines
        archive.append(
            output_df,
            batch_id,
            maxRecordsPerFile=max(1, int(file_bytes / avg_line_bytes)),
        )

    lines = run.read(spark, "app_log").select("line").filter("line IS NOT NULL")
    return StreamJob(
        run.for_each_batch(lines, process_batch),
        lambda: archive.read().drop(BATCH_COLUMN),
    )


def log_day_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log and return line and character counts per partition, computed from the written files."""
    archived = stream_archive(
        spark, StreamRun.replay(spark, data_dir, "app_log")
    ).finish()
    bucket = F.expr(f"IF(day = '{ERROR_BUCKET}', day, concat('day=', day)) AS bucket")
    return archived.groupBy(bucket).agg(
        F.expr("count(*) AS line_count"), F.expr("sum(length(line)) AS char_count")
    )
