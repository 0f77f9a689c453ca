from datetime import UTC, date, datetime

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import append_input_file, read_json_lines, make_stream_run, view
from tillhouse.catalog import JOBS, QUERIES
from tillhouse.cli import build_parser, main


def test_every_catalog_entry_has_subcommand_with_help(capsys):
    parser = build_parser()
    for function in (*JOBS, *QUERIES):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([function.__name__, "--help"])
        assert "--" in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type():
    parse_args = build_parser().parse_args
    path_args = "--input i --output o --checkpoint c"
    labels_args = parse_args(
        f"stream_base_labels {path_args} --live --day 2026-01-31 --delay-ms 0".split()
    )
    assert (labels_args.live, labels_args.day, labels_args.delay_ms) == (
        True,
        date(2026, 1, 31),
        0,
    )
    assert parse_args(f"stream_archive {path_args} --no-by-day".split()).by_day is False
    audit_args = parse_args(
        "--conf a=1 --conf b=x=y late_row_audit --data-dir d --delays-ms 5 10".split()
    )
    assert (audit_args.conf, audit_args.delays_ms) == (["a=1", "b=x=y"], [5, 10])
    load_args = parse_args(
        "load_daily_traffic --data-dir d --output o --load-no 2 --since 2025-03-11".split()
    )
    assert (load_args.since, load_args.until) == (
        datetime(2025, 3, 11, tzinfo=UTC),
        None,
    )


def test_streaming_job_runs_to_completion(spark, tmp_path):
    append_input_file(tmp_path, "page_log", [view(1, uid="7")])
    run = make_stream_run(tmp_path, "page_log")
    main(
        [
            "stream_logins",
            "--input",
            run.input,
            "--output",
            run.output,
            "--checkpoint",
            run.checkpoint,
        ],
        spark,
    )
    window = {
        "stt": "2025-03-01 00:00:00",
        "edt": "2025-03-01 03:00:00",
        "cur_date": "2025-03-01",
    }
    assert read_json_lines(run.output) == [window | {"uu_ct": 1, "back_ct": 0}]


def test_query_result_is_saved_or_printed(spark, tmp_path, capsys):
    append_input_file(
        tmp_path,
        "page_log",
        [view(1, "Kiosk"), view(2, "a"), view(3, "b"), view(4, "b")],
    )
    argv = [
        "bucket_skew_report",
        "--data-dir",
        str(tmp_path),
        "--buckets",
        "1",
        "--pinned",
        "kiosk=9500",
    ]
    main([*argv, "--save-to", f"{tmp_path}/report"], spark)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        ("0000", 3, 2, 2, 0.75),
        ("9500", 1, 1, 1, 0.25),
    ]
    main(argv, spark)
    assert "9500" in capsys.readouterr().out
