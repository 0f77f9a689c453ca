"""Split the raw app log into one typed topic per event type.

Downstream jobs need no JSON parsing: every output is Parquet, and the traffic jobs read the page output directly
as their page log. Fields not declared in the schema are preserved as strings in the ``undeclared`` map.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.picks import latest_per_key
from tillhouse.plans.logs.visitors import (
    validate_new_visitor_claims,
    compute_is_new_flag,
    get_new_visitor_days,
    select_not_claimed_new,
)
from tillhouse.session import cached, materialize, run_concurrently
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sources.applog import parse_lines, extract_undeclared_fields
from tillhouse.sources.schemas import LOG_FIELDS, REVISION_COLUMN
from tillhouse.sources.tables import count_input_splits, ensure_min_parallelism
from tillhouse.streaming.run import StreamJob, StreamRun

OUTPUTS = ("page", "start", "display", "action", "err", "dirty")

# Columns every event inherits from its record. ``common.is_new`` is corrected; ``claimed_new`` is the reported value.
_CONTEXT_COLUMNS = ("seq", "arrived_at", "mid", "ts", "claimed_new", "common", "page")


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into fields or a rejection ``reason``. Only invalid lines and error events keep their raw text."""
    return parse_lines(lines, *LOG_FIELDS).withColumns(
        {
            "claimed_new": F.col("common.is_new"),
            "undeclared": F.when(F.expr("reason IS NULL"), extract_undeclared_fields()),
            "line": F.expr("IF(reason IS NOT NULL OR err IS NOT NULL, line, NULL)"),
        }
    )


def split_events_by_type(records: DataFrame) -> dict[str, DataFrame]:
    """Split valid records with a corrected ``is_new`` into one DataFrame per output, excluding ``dirty``."""
    records = records.withColumn(
        "common", F.col("common").withField("is_new", F.col("is_new"))
    )
    pages = records.filter("start IS NULL")
    return {
        "page": pages.selectExpr(*_CONTEXT_COLUMNS, "undeclared"),
        "start": records.filter("start IS NOT NULL").selectExpr(
            *_CONTEXT_COLUMNS, "start", "displays", "actions", "undeclared"
        ),
        "display": pages.selectExpr(
            *_CONTEXT_COLUMNS, "posexplode(displays) AS (pos, display)"
        ),
        "action": pages.selectExpr(
            *_CONTEXT_COLUMNS, "posexplode(actions) AS (pos, action)"
        ),
        "err": records.filter("err IS NOT NULL").selectExpr(
            *_CONTEXT_COLUMNS, "err", "start", "displays", "actions", "line"
        ),
    }


def drop_superseded_events(
    events: DataFrame, keys: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the latest revision of each event. Only events with ``claimed_new = '1'`` are ever revised."""
    latest_revisions = latest_per_key(
        events.filter("claimed_new = '1'"), [*keys, "mid"], [REVISION_COLUMN]
    )
    return events.filter("claimed_new IS DISTINCT FROM '1'").unionByName(
        latest_revisions
    )


def _index(name: str, df: DataFrame) -> DataFrame:
    """Project an output onto the common columns used to union all outputs."""
    if name == "dirty":
        return df.selectExpr("seq", f"'{name}' AS output", "0 AS pos")
    pos = "pos" if "pos" in df.columns else "0 AS pos"
    return df.selectExpr(
        "seq",
        f"'{name}' AS output",
        pos,
        "mid",
        "common.is_new",
        "ts",
        "claimed_new",
        REVISION_COLUMN,
    )


def _get_first_records_with_batch(records: DataFrame) -> DataFrame:
    """Return each device's earliest record and the ID of the batch in which the device was first seen (``since``)."""
    first_record = F.expr("min(struct(ts, seq, claimed_new)) AS first")
    return (
        records.groupBy("mid")
        .agg(first_record, F.min("since").alias("since"))
        .select("mid", "first.*", "since")
    )


def _find_changed_devices(
    previous_state: DataFrame, current_state: DataFrame, zone: str
) -> DataFrame:
    """Return previously seen devices whose ``new_day`` differs from ``former_day`` because of a late-arriving record."""
    previous_days = get_new_visitor_days(previous_state, zone).withColumnRenamed(
        "new_day", "former_day"
    )
    device_days = (
        previous_state.select("mid", "since")
        .join(previous_days, "mid", "left")
        .join(get_new_visitor_days(current_state, zone), "mid", "left")
    )
    return device_days.filter("new_day IS DISTINCT FROM former_day")


def _build_event_revisions(
    stored_events: DataFrame, changed_devices: DataFrame, batch_id: int, zone: str
) -> DataFrame:
    """Build a corrected revision of each stored event of ``changed_devices`` whose ``is_new`` flag has changed."""
    candidates = stored_events.filter(
        f"claimed_new = '1' AND {REVISION_COLUMN} IS NULL"
    ).join(changed_devices, "mid")
    is_new = compute_is_new_flag("new_day", zone)
    revised_columns = {
        "common": F.col("common").withField("is_new", is_new),
        REVISION_COLUMN: F.lit(batch_id).cast("bigint"),
    }
    return candidates.filter(
        is_new != compute_is_new_flag("former_day", zone)
    ).withColumns(revised_columns)


def stream_log_split(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Validate the raw log, correct the new-visitor flag and write one folder per event type.

    If a device's earliest record arrives late, stored events whose flag changes are re-emitted with the batch ID as
    their ``revision``. Both the traffic jobs and :func:`drop_superseded_events` apply these revisions.
    """
    state_table = run.state_table(
        spark, "first_records", ["mid"], _get_first_records_with_batch
    )
    outputs = {name: BatchFolder(spark, f"{run.output}/{name}") for name in OUTPUTS}

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        def write_output(name: str, df: DataFrame) -> None:
            """Coalesce to the input split count and append, so repartitioning for parsing adds no small files."""
            outputs[name].append(df.coalesce(count_input_splits(lines)), batch_id)

        def write_events(name: str, df: DataFrame) -> None:
            df = df.withColumn(REVISION_COLUMN, F.lit(None).cast("bigint"))
            if first_affected_batch is not None:
                stored_events = outputs[name].read_numbered(
                    range(first_affected_batch, batch_id)
                )
                df = df.union(
                    _build_event_revisions(
                        stored_events, changed_devices, batch_id, run.zone
                    ).select(df.columns)
                )
            write_output(name, df)

        with cached(parse_and_validate_lines(ensure_min_parallelism(lines))) as parsed:
            invalid_lines = parsed.filter("reason IS NOT NULL").select(
                "seq", "arrived_at", "reason", "line"
            )
            records = parsed.filter("reason IS NULL").drop("reason")
            state_table.upsert(records.withColumn("since", F.lit(batch_id)), batch_id)
            current_state, first_affected_batch = state_table.written(batch_id), None
            if (
                previous_state := state_table.lookup(current_state, batch_id)
            ) is not None:
                previous_state = materialize(previous_state, "firsts")
                current_state = _get_first_records_with_batch(
                    current_state.union(previous_state)
                )
                changed_devices = _find_changed_devices(
                    previous_state, current_state, run.zone
                )
                first_affected_batch = changed_devices.agg(F.min("since")).first()[0]
            corrected_records = materialize(
                validate_new_visitor_claims(records, current_state, run.zone), "claims"
            )
            events_by_type = split_events_by_type(
                select_not_claimed_new(records).unionByName(corrected_records)
            )
            write_tasks = [
                partial(write_events, name, df) for name, df in events_by_type.items()
            ]
            run_concurrently(
                spark, *write_tasks, partial(write_output, "dirty", invalid_lines)
            )

    def read_outputs() -> DataFrame:
        output_dfs = [_index(name, folder.read()) for name, folder in outputs.items()]
        events = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs
        )
        if len(outputs["page"].batches()) > 1:
            events = drop_superseded_events(events, ["seq", "output", "pos"])
        return events.drop("claimed_new", REVISION_COLUMN)

    return StreamJob(
        run.for_each_batch(run.read(spark, "app_log"), process_batch), read_outputs
    )


def log_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event in the page, start, display, action, error and dirty outputs."""
    return stream_log_split(
        spark, StreamRun.replay(spark, data_dir, "app_log")
    ).finish()
