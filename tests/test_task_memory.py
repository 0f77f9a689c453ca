"""Test that no single task holds the memory for all of a job's partitions."""

from tests.rows import T0, append_input_file, log_line, make_stream_run
from tests.tasks import get_task_metrics
from tillhouse.plans.profiles.labels import stream_device_search_labels


def test_label_job_peak_task_memory_does_not_scale_with_partition_count(
    spark, configure, awkward_shop, tmp_path
):
    lines = [
        log_line(n, {"common": {"mid": "m", "uid": str(n), "os": "iOS"}, "ts": T0})
        for n in range(300)
    ]

    def measure_peak_memory(num_partitions):
        configure(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            }
        )
        run = make_stream_run(
            append_input_file(tmp_path / str(num_partitions), "app_log", lines),
            "app_log",
        )
        job = stream_device_search_labels(spark, run, awkward_shop)
        assert job.finish().count() == len(lines)
        return max(
            task.peakExecutionMemory()
            for task in get_task_metrics(spark, str(job.query.runId))
        )

    assert 0 < measure_peak_memory(24) < 2 * measure_peak_memory(2)
