from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql, collect_sorted_rows
from tests.rows import (
    DAY,
    T0,
    make_cdc_event,
    append_input_file,
    read_json_lines,
    ms_to_datetime,
    make_stream_run,
)
from tillhouse.plans.definitions import read_sql_definition
from tillhouse.plans.ingest.capture import capture_exports
from tillhouse.plans.ingest.routing import stream_routed_facts
from tillhouse.plans.ingest.transport import (
    stream_changelog_figures,
    stream_json_changelog,
)
from tillhouse.plans.trade.facts import stream_order_lines
from tillhouse.streaming.run import StreamRun


def test_capture_exports_resumes_after_last_snapshot(spark, tmp_path):
    def make_cart_row(day, cart_id, price):
        return {
            "id": cart_id,
            "snap_date": date(2025, 3, day),
            "cart_price": Decimal(price),
            "create_time": ms_to_datetime(T0),
        }

    def run_capture():
        return collect_sorted_rows(
            capture_exports(spark, str(tmp_path), f"{tmp_path}/topic").select(
                "ts_ms", "op"
            )
        )

    append_input_file(
        tmp_path,
        "cart_snapshots",
        [
            make_cart_row(1, 1, "1.50"),
            make_cart_row(1, 2, "2.00"),
            make_cart_row(1, 3, "3.00"),
        ],
    )
    assert run_capture() == run_capture() == [(T0, "r")] * 3
    append_input_file(
        tmp_path,
        "cart_snapshots",
        [
            make_cart_row(4, 1, "1.75"),
            make_cart_row(4, 3, "3.00"),
            make_cart_row(4, 4, "4.00"),
        ],
    )
    assert run_capture() == [(T0, "r")] * 3 + [(T0 + 3 * DAY, op) for op in "cdu"]

    (update_event,) = [
        event for event in read_json_lines(tmp_path / "topic") if event["op"] == "u"
    ]
    assert list(update_event) == ["before", "after", "source", "op", "ts_ms", "seq"]
    assert (
        update_event["before"]["cart_price"],
        update_event["after"]["cart_price"],
    ) == ("1.50", "1.75")
    assert repr(update_event["after"]["create_time"]) == repr(T0)
    assert update_event["source"] == {
        "db": "shop",
        "table": "cart_snapshots",
        "snapshot": "false",
    }


def test_json_changelog_producer_and_consumer_resume_from_checkpoints(
    spark, awkward_shop, tmp_path
):
    changelog = pq.read_table(f"{awkward_shop}/db_changes.parquet")
    producer_run = make_stream_run(tmp_path, "db_changes")
    consumer_run = StreamRun(
        producer_run.output,
        f"{tmp_path}/figures",
        f"{tmp_path}/figures-checkpoint",
        "json",
    )
    for batch in (changelog[:700], changelog[700:]):
        append_input_file(tmp_path, "db_changes", batch)
        stream_json_changelog(spark, producer_run).finish()
        metrics_df = stream_changelog_figures(spark, consumer_run).finish()
    assert_same_rows(
        metrics_df,
        run_sql(read_sql_definition("changelog_json_roundtrip"), awkward_shop),
    )


def test_job_requiring_arrival_order_rejects_json_without_seq(spark, tmp_path):
    (tmp_path / "topic.json").write_text(
        '{"source": {"table": "order_info"}, "op": "c", "after": {"id": "1"}}\n'
    )
    run = StreamRun(
        f"{tmp_path}/topic.json", f"{tmp_path}/output", f"{tmp_path}/checkpoint", "json"
    )
    with pytest.raises(StreamingQueryException, match="has to state its seq"):
        stream_order_lines(spark, run).finish()


def test_routing_fails_on_cdc_envelope_without_op(spark, awkward_shop, tmp_path):
    append_input_file(
        tmp_path,
        "db_changes",
        [
            make_cdc_event(1, "favor_info", "c", {"id": "1"}),
            make_cdc_event(2, "favor_info", None),
        ],
    )
    with pytest.raises(StreamingQueryException, match="malformed change envelope"):
        stream_routed_facts(
            spark, make_stream_run(tmp_path, "db_changes"), awkward_shop
        ).finish()
    assert read_json_lines(tmp_path / "output") == []


def test_routed_record_is_written_to_sink_table_partition(
    spark, awkward_shop, tmp_path
):
    append_input_file(
        tmp_path,
        "db_changes",
        [make_cdc_event(1, "favor_info", "c", {"id": "1", "seq": None, "ts_ms": "7"})],
    )
    stream_routed_facts(
        spark, make_stream_run(tmp_path, "db_changes"), awkward_shop
    ).finish()
    assert read_json_lines(tmp_path / "output/sink_table=007") == [
        {"seq": 1, "record": {"seq": None, "ts_ms": str(T0)}}
    ]
