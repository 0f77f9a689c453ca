"""Tests for forwarding to Kafka and external stores, using a Parquet sink as the connector and a fake broker address."""

import json

from tests.comparing import collect_sorted_rows
from tests.rows import (
    HOUR,
    make_cdc_event,
    append_input_file,
    create_df,
    make_stream_run,
    make_order_line_version,
    view,
)
from tillhouse.plans.ingest.forwarding import (
    to_kafka_records,
    stream_to_kafka,
    stream_to_store,
)
from tillhouse.plans.texts.comments import stream_comments
from tillhouse.plans.trade.feed import stream_current_lines, stream_expiring_bookings
from tillhouse.plans.traffic.windows import stream_logins
from tillhouse.streaming.run import StreamRun


def _run_forwarding(spark, data_dir, input_format, key_columns):
    run = StreamRun(
        f"{data_dir}/output",
        "kafka://broker.invalid:9092/facts",
        f"{data_dir}/sending",
        input_format,
    )
    stream_to_kafka(
        spark,
        run,
        key_columns,
        connector="parquet",
        options={"path": f"{data_dir}/sent"},
    ).finish()
    return collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/sent").select("key", "value")
    )


def test_keyed_table_forwards_latest_rows_and_tombstones_once(spark, tmp_path):
    def upsert_and_forward():
        stream_current_lines(
            spark, make_stream_run(tmp_path, "order_feed", batch_limit=1)
        ).finish()
        records = _run_forwarding(spark, tmp_path, "parquet", ["id"])
        return [
            (json.loads(key)["id"], value and json.loads(value)["sku_id"])
            for key, value in records
        ]

    append_input_file(
        tmp_path,
        "order_feed",
        [
            make_order_line_version(1, "a", sku_id="old"),
            make_order_line_version(2, "b", sku_id="gone"),
        ],
    )
    append_input_file(
        tmp_path,
        "order_feed",
        [
            make_order_line_version(3, "a", sku_id="new"),
            make_order_line_version(4, "b", at=None),
        ],
    )
    assert upsert_and_forward() == [("a", "new"), ("b", None)]
    append_input_file(
        tmp_path, "order_feed", [make_order_line_version(5, "c", sku_id="later")]
    )
    assert upsert_and_forward() == [("a", "new"), ("b", None), ("c", "later")]


def test_forwarded_booking_totals_include_all_batches(spark, tmp_path):
    append_input_file(
        tmp_path,
        "order_feed",
        [make_order_line_version(1, "a", split_total_amount="5")],
    )
    append_input_file(
        tmp_path,
        "order_feed",
        [make_order_line_version(2, "a", arrived=HOUR, split_total_amount="7")],
    )
    stream_expiring_bookings(
        spark, make_stream_run(tmp_path, "order_feed", batch_limit=1)
    ).finish()
    (totals,) = [
        json.loads(value)
        for _, value in _run_forwarding(spark, tmp_path, "parquet", ["id"])
    ]
    assert (totals["version_count"], totals["booked_amount"], totals["overcount"]) == (
        2,
        12,
        5,
    )


def test_forwards_latest_comment_when_events_arrive_out_of_order(
    spark, awkward_shop, tmp_path
):
    for seq, (text, offset_ms) in enumerate([("newer", 5), ("older", 4)]):
        comment = {"id": "1", "appraise": "1201", "comment_txt": text}
        append_input_file(
            tmp_path,
            "db_changes",
            [make_cdc_event(seq, "comment_info", "c", comment, at=offset_ms)],
        )
    stream_comments(
        spark, make_stream_run(tmp_path, "db_changes", batch_limit=1), awkward_shop
    ).finish()
    assert [
        json.loads(value)["comment_txt"]
        for _, value in _run_forwarding(spark, tmp_path, "parquet", ["id"])
    ] == ["newer"]


def test_json_lines_are_forwarded_unchanged(spark, tmp_path):
    append_input_file(tmp_path, "page_log", [view(1, uid="7")])
    stream_logins(spark, make_stream_run(tmp_path, "page_log")).finish()
    (line,) = [
        text
        for path in (tmp_path / "output").rglob("part-*")
        for text in path.read_text().splitlines()
    ]
    assert _run_forwarding(spark, tmp_path, "json", ["stt"]) == [
        ('{"stt":"2025-03-01 00:00:00"}', line)
    ]


def test_rows_are_routed_by_topic_column(spark):
    input_df = create_df(
        spark,
        "id int, sink_table string, batch int",
        [(1, "favourites", 0), (1, "coupons", 0)],
    )
    records_df = to_kafka_records(input_df, topic_column="sink_table")
    assert records_df.columns == ["value", "topic"]
    assert collect_sorted_rows(records_df) == [
        ('{"id":1}', "coupons"),
        ('{"id":1}', "favourites"),
    ]


def test_store_receives_each_changed_window_once_per_load_with_camel_case_columns(
    spark, tmp_path
):
    def aggregate_and_load():
        stream_logins(
            spark, make_stream_run(tmp_path, "page_log", batch_limit=1)
        ).finish()
        run = StreamRun(
            f"{tmp_path}/output",
            f"{tmp_path}/store",
            f"{tmp_path}/loading",
            input_format="json",
        )
        stream_to_store(spark, run, "parquet", key=["stt"]).finish()
        return spark.read.parquet(run.output)

    append_input_file(tmp_path, "page_log", [view(1, uid="a")])
    append_input_file(tmp_path, "page_log", [view(2, uid="b")])
    loaded_df = aggregate_and_load()
    assert loaded_df.dtypes[2:] == [
        ("curDate", "string"),
        ("uuCt", "bigint"),
        ("backCt", "bigint"),
    ]
    assert collect_sorted_rows(loaded_df.select("stt", "uuCt")) == [
        ("2025-03-01 00:00:00", 2)
    ]

    append_input_file(tmp_path, "page_log", [view(3, at=3 * HOUR, uid="c")])
    loaded_df = aggregate_and_load()
    assert collect_sorted_rows(loaded_df.select("stt", "uuCt")) == [
        ("2025-03-01 00:00:00", 2),
        ("2025-03-01 03:00:00", 1),
    ]
