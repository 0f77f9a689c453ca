"""Transfer the changelog between systems as JSON Lines and load exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.ingest.capture import serialize_envelopes
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.changelog import validate_envelopes, exclude_bootstrap
from tillhouse.sources.tables import load_table, get_table_path
from tillhouse.streaming.run import StreamJob, StreamRun


def stream_json_changelog(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Append the changelog to a topic folder as one JSON envelope per line, including each event's log position."""
    return run.append_files(
        serialize_envelopes(run.read(spark, "db_changes"), "arrived_at"), "text"
    )


def stream_changelog_figures(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Maintain control totals per database, table and operation to reconcile two copies of the changelog.

    A malformed message fails the job, because skipping it would make the reconciliation unreliable.
    """
    keys = ["source_db", "source_table", "op"]
    messages = exclude_bootstrap(
        validate_envelopes(run.read(spark, "db_changes"))
    ).selectExpr(
        "source['db'] AS source_db",
        "source['table'] AS source_table",
        "op",
        "timestamp_millis(ts_ms) AS event_time",
        *[
            f"coalesce(array_compact(map_values({image})), array()) AS {image}"
            for image in ("before", "after")
        ],
    )
    control_totals = messages.groupBy(*keys).agg(
        F.expr("count(*) AS message_count"),
        F.expr("unix_millis(min(event_time)) AS first_ms"),
        F.expr("unix_millis(max(event_time)) AS last_ms"),
        F.expr("sum(size(before)) AS before_values"),
        F.expr("sum(size(after)) AS after_values"),
        F.expr("sum(length(array_join(after, ''))) AS after_chars"),
    )
    table = KeyedTable(spark, run.output, keys)
    return StreamJob(run.for_each_update(control_totals, table.upsert), table.read)


def changelog_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changelog as JSON Lines, read it back and return its control totals."""
    publish_run = StreamRun.replay(spark, data_dir, "db_changes")
    stream_json_changelog(spark, publish_run).query.awaitTermination()
    folder = create_scratch_folder(spark, "figures")
    read_run = StreamRun(
        publish_run.output,
        f"{folder}/output",
        f"{folder}/checkpoint",
        input_format="json",
    )
    return stream_changelog_figures(spark, read_run).finish()


def table_load_camel_case(
    spark: SparkSession,
    data_dir: str,
    table: str = "cart_snapshots",
    rename: bool = True,
) -> DataFrame:
    """Load an exported table as typed records, converting column names from snake_case to camelCase by default."""
    return load_table(spark, get_table_path(data_dir, table), rename=rename)
