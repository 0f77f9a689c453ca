import json
from operator import itemgetter

from tests.comparing import collect_sorted_rows
from tests.rows import DAY, T0, append_input_file, log_line, make_stream_run
from tillhouse.plans.logs.archive import stream_archive
from tillhouse.plans.logs.split import stream_log_split
from tillhouse.plans.traffic.windows import stream_page_views
from tillhouse.streaming.run import StreamRun


def _drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: _drop_nulls(field_value)
            for name, field_value in value.items()
            if field_value is not None
        }
    return list(map(_drop_nulls, value)) if isinstance(value, list) else value


def test_log_split_writes_expected_records_to_each_output(spark, tmp_path):
    common = {"mid": "m", "is_new": "1"}
    launch_event = {
        "common": common,
        "start": {"entry": "icon"},
        "displays": [{"item": "9"}],
        "ts": T0,
    }
    page_event = {
        "common": common,
        "page": {"page_id": "首页"},
        "trial": {"group": None},
        "ts": T0 + DAY,
    }
    err = {"error_code": 7, "msg": "a\nb"}
    displays = [{"item": "1"}, {"item": "2"}]
    actions = [{"action_id": "tap"}]
    full_event = page_event | {"err": err, "displays": displays, "actions": actions}
    lines = [
        launch_event | {"err": err},
        full_event,
        page_event | {"displays": []},
        "cut off, made up for the test {",
        None,
    ]
    append_input_file(
        tmp_path, "app_log", [log_line(seq, line) for seq, line in enumerate(lines)]
    )
    stream_log_split(spark, make_stream_run(tmp_path, "app_log")).finish()

    def read_output(output_name):
        rows = (
            spark.read.parquet(f"{tmp_path}/output/{output_name}")
            .drop("arrived_at", "batch")
            .collect()
        )
        return sorted(
            (_drop_nulls(row.asDict(recursive=True)) for row in rows),
            key=itemgetter("seq"),
        )

    device_fields = {"mid": "m", "claimed_new": "1"}
    expected_launch = device_fields | {
        "seq": 0,
        "ts": T0,
        "common": {"is_new": "1"},
        "start": launch_event["start"],
    }
    expected_launch["displays"] = launch_event["displays"]
    expected_view = device_fields | {
        "seq": 1,
        "ts": T0 + DAY,
        "common": {"is_new": "0"},
        "page": page_event["page"],
    }
    undeclared_fields = {"undeclared": {"trial": '{"group":null}'}}
    assert read_output("start") == [expected_launch | {"undeclared": {}}]
    assert read_output("page") == [
        expected_view | undeclared_fields,
        expected_view | undeclared_fields | {"seq": 2},
    ]
    assert read_output("display") == [
        expected_view | {"pos": pos, "display": display}
        for pos, display in enumerate(displays)
    ]
    assert read_output("action") == [expected_view | {"pos": 0, "action": actions[0]}]
    assert read_output("err") == [
        expected_launch | {"err": err, "line": json.dumps(lines[0])},
        expected_view
        | {
            "err": err,
            "displays": displays,
            "actions": actions,
            "line": json.dumps(full_event),
        },
    ]
    assert read_output("dirty") == [
        {"seq": 3, "reason": "malformed", "line": lines[3]},
        {"seq": 4, "reason": "empty"},
    ]
    assert len(list((tmp_path / "output/page").rglob("part-*"))) == 1

    downstream_run = StreamRun(
        f"{tmp_path}/output/page", f"{tmp_path}/windows", f"{tmp_path}/progress"
    )
    windows_df = stream_page_views(spark, downstream_run).finish()
    assert collect_sorted_rows(
        windows_df.select("cur_date", "is_new", "uv_ct", "pv_ct")
    ) == [("2025-03-02", "0", 1, 2)]


def test_archive_partitions_raw_lines_by_configured_time_field(spark, tmp_path):
    lines_by_partition = {
        "day=20250301": [
            f'{{"at": {T0}, "ts": 1}}',
            f' {{ "at":{T0 // 1000}, "note": "é\\"" }}',
        ],
        "day=19700101": ['{"at": null}'],
        "day=error_bucket": ["", '{"at": 1.5}', f'{{"at": {10**18}}}'],
    }
    append_input_file(
        tmp_path,
        "app_log",
        [log_line(1, line) for lines in lines_by_partition.values() for line in lines]
        + [log_line(2, None)],
    )
    stream_archive(
        spark, make_stream_run(tmp_path, "app_log"), time_member="at"
    ).finish()
    actual = {
        partition_dir.name: [
            line
            for path in partition_dir.rglob("part-*")
            for line in path.read_text(encoding="utf-8").splitlines()
        ]
        for partition_dir in (tmp_path / "output").glob("day=*")
    }
    assert actual == lines_by_partition


def test_archive_without_day_partitions_rolls_files_by_size(spark, tmp_path):
    append_input_file(
        tmp_path, "app_log", [log_line(seq, f"line {seq:04}") for seq in range(100)]
    )
    archived_df = stream_archive(
        spark, make_stream_run(tmp_path, "app_log"), by_day=False, file_bytes=250
    ).finish()
    assert [
        path.stat().st_size for path in (tmp_path / "output/batch=0").glob("part-*")
    ] == [250] * 4
    assert archived_df.count() == 100
