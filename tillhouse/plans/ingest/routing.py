"""Rule-based routing for simple facts that need no dedicated job. Each rule maps a change to a sink and its columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import join_sorted_values
from tillhouse.session import create_scratch_folder
from tillhouse.sinks.folders import BATCH_COLUMN, BatchFolder, PartitionedBatchFolder
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    select_image_fields,
    validate_envelopes,
    exclude_bootstrap,
)
from tillhouse.sources.rules import IDENTITY, final_rules, rule_changes
from tillhouse.sources.tables import read_table
from tillhouse.streaming.run import StreamJob, StreamRun


def _select_routable_changes(changes: DataFrame) -> DataFrame:
    routable = exclude_bootstrap(changes).filter("after IS NOT NULL")
    return routable.selectExpr(
        "seq", "source['table'] AS source_table", "op AS source_type", "ts_ms", "after"
    )


def _join_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Broadcast join the rules to avoid skew: shuffling by rule would send all of a rule's changes to one task."""
    return _select_routable_changes(changes).join(F.broadcast(rules), IDENTITY["fact"])


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matching change with its ``sink_table`` and a ``record`` map of the rule's columns plus ``ts_ms``."""
    selected_fields = F.map_filter(
        select_image_fields("after", "sink_columns"), lambda name, _: name != "ts_ms"
    )
    record = F.map_concat(
        selected_fields, F.expr("map('ts_ms', CAST(ts_ms AS STRING))")
    )
    return _join_rules(changes, rules).select(
        "seq", record.alias("record"), "sink_table"
    )


def stream_routed_facts(
    spark: SparkSession, run: StreamRun, data_dir: str
) -> StreamJob:
    """Write each routed change exactly once as JSON, partitioned by sink table. Rules are reloaded for every batch."""
    sink = PartitionedBatchFolder(spark, run.output, "sink_table", "json")

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        rules = final_rules(read_table(spark, data_dir, "route_config"), "fact")
        sink.append(route_changes(changes, rules), batch_id)

    changes = validate_envelopes(run.read(spark, "db_changes")).drop(
        "before", "arrived_at"
    )
    return StreamJob(
        run.for_each_batch(changes, process_batch),
        lambda: sink.read().drop(BATCH_COLUMN),
    )


def fact_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route changes using the final rules and return one row per routed field, with its sink table."""
    routed = stream_routed_facts(
        spark, StreamRun.replay(spark, data_dir, "db_changes"), data_dir
    ).finish()
    return routed.selectExpr(
        "seq", "explode(record) AS (column_name, column_value)", "sink_table"
    )


def build_rule_history(config: DataFrame) -> DataFrame:
    """Return each fact rule version with its validity interval, excluding deletes and versions without a sink."""
    rule_window = Window.partitionBy(*IDENTITY["fact"]).orderBy(*CHANGE_ORDER)
    rule_versions = rule_changes(config, "fact").withColumn(
        "until_ms", F.lead("ts_ms").over(rule_window)
    )
    return rule_versions.filter("op <> 'd' AND sink_table IS NOT NULL").selectExpr(
        *IDENTITY["fact"],
        "seq AS rule_seq",
        "sink_table",
        "sink_columns",
        "ts_ms AS from_ms",
        "until_ms"
    )


def route_by_rule_history(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Route changes with a point-in-time join to the rules and publish a new version partitioned by sink table."""
    rule_versions = build_rule_history(read_table(spark, data_dir, "route_config"))
    matched = _join_rules(read_table(spark, data_dir, "db_changes"), rule_versions)
    routed = matched.filter(
        "ts_ms >= from_ms AND (until_ms IS NULL OR ts_ms < until_ms)"
    )
    record = select_image_fields("after", "sink_columns").alias("record")
    records = routed.select("seq", "rule_seq", "ts_ms", record, "sink_table")
    return BatchFolder(spark, output, "json").publish(records, "sink_table")


def fact_route_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routed change with the rule in effect at its event time and the columns that rule selected."""
    routed = route_by_rule_history(
        spark, data_dir, create_scratch_folder(spark, "routed")
    )
    kept_columns = join_sorted_values(F.map_keys("record")).alias("kept_columns")
    return routed.select("seq", "rule_seq", "sink_table", kept_columns, "ts_ms")
