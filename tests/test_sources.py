import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.rows import (
    T0,
    append_input_file,
    create_df,
    log_line,
    ms_to_datetime,
    make_stream_run,
    table,
    view,
)
from tillhouse.plans.logs.archive import stream_archive
from tillhouse.plans.logs.split import stream_log_split
from tillhouse.plans.profiles.browsing import stream_device_search_records
from tillhouse.plans.traffic.visits import stream_distinct_views
from tillhouse.sources.applog import parse_lines, parse_records_with_field
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.tables import (
    to_camel_case,
    load_table,
    read_table,
    get_table_path,
    with_camel_case,
)
from tillhouse.sources.topics import decode, from_kafka, build_kafka_options
from tillhouse.streaming.run import StreamRun


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    # Synthetic, deliberately corrupted lines.
    valid_line = f'{{"common": {{"mid": "m"}}, "ts": {T0}}}'
    expected = {
        valid_line: None,
        valid_line.replace(
            '"ts"', '"page": {"during_time": "long"}, "displays": 3, "ts"'
        ): None,
        "": "empty",
        valid_line + "}": "malformed",
        valid_line + valid_line: "malformed",
        valid_line + ',"x":1': "malformed",
        '1,"record":' + valid_line: "malformed",
        f"{valid_line},{valid_line}": "malformed",
        valid_line + '],"x":[1': "malformed",
        valid_line + "]}": "malformed",
        f"[{valid_line}]": "malformed",
        valid_line.replace('"', "'"): "malformed",
        valid_line.replace('"ts"', '"page": {"item": oops}, "ts"'): "malformed",
        '{"common": {"mid": 5}}': "no_device",
        '{"common": "m"}': "no_device",
        valid_line.replace(str(T0), f'"{T0}"'): "bad_time",
        valid_line.replace(str(T0), f"{T0}.0"): "bad_time",
        valid_line.replace(str(T0), f"{T0}0"): "bad_time",
    }
    lines_df = table(
        spark, "app_log", [log_line(seq, line) for seq, line in enumerate(expected)]
    )
    assert (
        dict(
            collect_sorted_rows(
                parse_lines(lines_df, "page", "displays").select("line", "reason")
            )
        )
        == expected
    )


def test_line_is_parsed_once_regardless_of_downstream_filters(spark, shop):
    errors_df = parse_records_with_field(
        read_table(spark, shop, "app_log"), "err"
    ).filter("err.error_code > 0 AND common.ch <> ''")
    assert get_executed_plan(errors_df.select("mid", "err.msg")).count("from_json") == 1


def test_kafka_records_decode_to_declared_schema(spark):
    def decode_messages(topic, *messages):
        rows = [
            (key, value and json.dumps(value).encode(), 2, offset, ms_to_datetime(T0))
            for offset, (key, value) in enumerate(messages)
        ]
        kafka_df = create_df(
            spark,
            "key binary, value binary, partition int, offset bigint, timestamp timestamp",
            rows,
        )
        decoded_df = decode(from_kafka(kafka_df), topic)
        assert decoded_df.schema.simpleString() == SCHEMAS[topic].simpleString()
        return decoded_df.orderBy("seq")

    feed_df = decode_messages(
        "order_feed",
        (b'{"id":"7"}', {"id": "7", "sku_num": 2, "ts_ms": 5}),
        (b'{"id":"7"}', None),
    )
    assert [(row.id, row.sku_num, row.ts_ms) for row in feed_df.collect()] == [
        ("7", "2", 5),
        ("7", None, None),
    ]
    envelope = {
        "before": None,
        "after": {"id": 1, "note": None},
        "source": {"table": "t"},
        "op": "c",
        "ts_ms": 5,
    }
    changes_df = decode_messages("db_changes", (None, envelope), (b"1", None))
    assert [row.after for row in changes_df.collect()] == [{"id": "1", "note": None}]
    page_view = decode_messages(
        "page_log", (None, {"common": {"mid": "m", "uid": "u"}, "ts": 5})
    ).first()
    assert (page_view.mid, page_view.common.uid, page_view.page) == ("m", "u", None)
    assert decode_messages("app_log", (None, "any text")).first().line == '"any text"'


def test_kafka_location_is_parsed_into_brokers_and_topic():
    options = build_kafka_options("one.invalid:9092,two.invalid:9092/orders", 10)
    assert options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("orders", "10")
    with pytest.raises(ValueError, match="host:port/topic"):
        build_kafka_options("orders")


def test_json_topic_backlog_matches_stream_schema(spark, tmp_path):
    (tmp_path / "topic.json").write_text('{"seq": 4, "mid": "m", "ts": 1}\n')
    run = StreamRun(
        f"{tmp_path}/topic.json",
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        input_format="json",
    )
    backlog_df = run.backlog(spark, "page_log")
    assert backlog_df.dtypes == run.read(spark, "page_log").dtypes
    assert collect_sorted_rows(backlog_df.select("seq", "mid", "ts")) == [(4, "m", 1)]


def test_raw_log_sequence_numbers_follow_line_order(spark, tmp_path):
    (tmp_path / "app.log").write_bytes(b"same\nsame\r\n\nlast\n")
    run = StreamRun(
        f"{tmp_path}/app.log",
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        input_format="json",
    )
    lines_by_seq = dict(
        collect_sorted_rows(run.backlog(spark, "app_log").select("seq", "line"))
    )
    assert list(lines_by_seq.values()) == ["same", "same", "", "last"]


def _write_raw_input(folder, file_name, lines, mtime_ms):
    (folder / "log").mkdir(exist_ok=True)
    (folder / "log" / file_name).write_text("\n".join(lines) + "\n")
    os.utime(folder / "log" / file_name, ns=(mtime_ms * 10**6,) * 2)
    return StreamRun(
        f"{folder}/log", f"{folder}/output", f"{folder}/checkpoint", input_format="json"
    )


def test_raw_log_sequence_numbers_are_unique_regardless_of_file_size_and_mtime(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2m"})
    line_count = 2**21 + 1
    _write_raw_input(tmp_path, "z.log", map(str, range(line_count)), T0)
    _write_raw_input(tmp_path, "b.log", [str(line_count + 1)], T0 + 1)
    lines_df = _write_raw_input(tmp_path, "a.log", [str(line_count)], T0 + 1).backlog(
        spark, "app_log"
    )
    assert lines_df.selectExpr(
        "count(*)", "count(DISTINCT seq - BIGINT(line))"
    ).first() == (line_count + 2, 1)


@pytest.mark.parametrize(
    "job", [stream_log_split, stream_device_search_records, stream_archive]
)
def test_jobs_read_raw_logs_in_splits_and_resume_sequence_after_restart(
    with_other_cases, tmp_path_factory, job
):
    def check(spark, job):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
        folder = tmp_path_factory.mktemp(job.__name__)
        records = [
            {
                "common": {"mid": "m", "uid": str(n)},
                "page": {"page_id": "p"},
                "ts": T0 + n,
            }
            for n in range(12)
        ]
        lines = list(map(json.dumps, records))
        _write_raw_input(folder, "a.log", lines[:7], T0)
        job(spark, _write_raw_input(folder, "b.log", lines[7:9], T0)).wait()
        output_df = job(
            spark, _write_raw_input(folder, "c.log", lines[9:], T0)
        ).finish()
        if job is stream_archive:
            assert sorted(row.line for row in output_df.collect()) == sorted(lines)
            assert len(output_df.inputFiles()) > 3
        else:
            assert collect_sorted_rows(output_df.select("seq", "ts")) == [
                (n, T0 + n) for n in range(12)
            ]

    with_other_cases(check)


def test_malformed_json_message_fails_job(spark, tmp_path):
    (tmp_path / "topic.json").write_text('{"mid": "m", "ts": 1}\n{"mid": "m", "ts"\n')
    run = StreamRun(
        f"{tmp_path}/topic.json",
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        input_format="json",
    )
    with pytest.raises(StreamingQueryException, match="MALFORMED_RECORD"):
        stream_distinct_views(spark, run).finish()


def test_rejects_existing_output_with_different_checkpoint(spark, tmp_path):
    append_input_file(tmp_path, "page_log", [view(1)])
    run = make_stream_run(tmp_path, "page_log")
    stream_distinct_views(spark, run).finish()
    with pytest.raises(FileExistsError, match="another checkpoint"):
        stream_distinct_views(
            spark, StreamRun(run.input, run.output, f"{tmp_path}/other")
        )


def test_camel_case_names(spark, shop):
    assert [
        to_camel_case(name)
        for name in ("id", "snap_date", "a__b_", "category3_id", "keepThis_x")
    ] == [
        "id",
        "snapDate",
        "aB",
        "category3Id",
        "keepThisX",
    ]
    assert (
        "sku_name"
        in load_table(spark, get_table_path(shop, "dim_sku_info"), rename=False).columns
    )
    with pytest.raises(ValueError, match="collide"):
        with_camel_case(create_df(spark, "a_b int, a__b int", []))
