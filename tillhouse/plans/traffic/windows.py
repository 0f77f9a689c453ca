"""Page view, visitor and login counts in tumbling event-time windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import window_labels
from tillhouse.sources.schemas import REVISION_COLUMN
from tillhouse.streaming.firsts import DailyDistinctCounter
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.totals import WindowAggregation

# A user who logs in after at least this many days counts as returning.
RETURN_AFTER_DAYS = 8

_SEGMENT_COLUMNS = ["vc", "ch", "ar", "is_new"]


def _select_segmented_views(pages: DataFrame) -> DataFrame:
    """Select segment and metric columns, replacing ``seq`` with a sort key that puts a view's latest revision first."""
    revision_expr = (
        f"coalesce({REVISION_COLUMN}, 0)" if REVISION_COLUMN in pages.columns else "0L"
    )
    return pages.selectExpr(
        f"struct(seq, -{revision_expr} AS age) AS seq",
        "mid",
        "ts",
        *[f"common.{name}" for name in _SEGMENT_COLUMNS],
        "IF(coalesce(page.last_page_id, '') = '', 1, 0) AS sv_ct",
        "coalesce(page.during_time, 0) AS dur_sum",
    )


def _count_views(views: DataFrame) -> DataFrame:
    """Return signed metric deltas. A revision is added under its ``is_new`` value and retracted from the opposite one."""
    signed_views = views.withColumn(
        "pv_ct", F.expr("explode(IF(seq.age = 0, array(1), array(1, -1)))")
    )
    deltas = signed_views.withColumn(
        "is_new", F.expr("IF(pv_ct = 1, is_new, IF(is_new = '1', '0', '1'))")
    )
    return deltas.selectExpr(
        "ts",
        *_SEGMENT_COLUMNS,
        "sv_ct * pv_ct AS sv_ct",
        "pv_ct",
        "dur_sum * pv_ct AS dur_sum",
    )


PAGE_VIEWS = DailyDistinctCounter(
    WindowAggregation.plain(
        "ts", 10_000, _SEGMENT_COLUMNS, ["uv_ct", "sv_ct", "pv_ct", "dur_sum"]
    ),
    entity=["mid"],
    select=_select_segmented_views,
    count_firsts=lambda firsts: firsts.selectExpr(
        "ts", *_SEGMENT_COLUMNS, "1 AS uv_ct"
    ),
    count_all=_count_views,
)


def stream_page_views(
    spark: SparkSession, run: StreamRun, delay_ms: int = 1000
) -> StreamJob:
    """Publish traffic metrics per app version, channel, area and visitor type in ten-second windows."""
    return PAGE_VIEWS.over_stream(run, run.read(spark, "revised_page_log"), delay_ms)


def traffic_page_view_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, sessions, views and dwell time per ten-second window, version, channel, area and visitor type."""
    return stream_page_views(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()


_ENTRY_PAGES = ("home", "good_detail")

HOME_AND_DETAIL_VISITORS = DailyDistinctCounter(
    WindowAggregation.plain("ts", 3000, [], [f"{page}_uv_ct" for page in _ENTRY_PAGES]),
    entity=["mid", "page_id"],
    select=lambda pages: pages.filter(F.col("page.page_id").isin(*_ENTRY_PAGES)).select(
        "mid", "page.page_id", "ts"
    ),
    count_firsts=lambda firsts: firsts.selectExpr(
        "ts",
        *[f"IF(page_id = '{page}', 1, 0) AS {page}_uv_ct" for page in _ENTRY_PAGES],
    ),
)


def stream_home_and_detail_visitors(
    spark: SparkSession, run: StreamRun, delay_ms: int = 3000
) -> StreamJob:
    """Publish daily unique visitor counts for the home and product pages in three-second windows."""
    return HOME_AND_DETAIL_VISITORS.over_stream(
        run, run.read(spark, "page_log"), delay_ms
    )


def home_detail_visitor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily unique visitors to the home and product pages, by the three-second window of their first visit."""
    return stream_home_and_detail_visitors(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()


def _select_logins(pages: DataFrame) -> DataFrame:
    """Select login events: views by a logged-in user that follow the login page or start a session."""
    logins = pages.filter(
        "common.uid <> '' AND coalesce(page.last_page_id, '') IN ('', 'login')"
    )
    return logins.select("common.uid", "ts")


def _count_logins(firsts: DataFrame) -> DataFrame:
    """Flag unique and returning users. The input has one row per user per day, so window partitions stay small."""
    days_since_last = F.col("day") - F.lag("day").over(
        Window.partitionBy("uid").orderBy("day")
    )
    is_returning = F.when(days_since_last >= RETURN_AFTER_DAYS, 1).otherwise(0)
    return firsts.select("ts", F.lit(1).alias("uu_ct"), is_returning.alias("back_ct"))


LOGINS = DailyDistinctCounter(
    WindowAggregation.plain("ts", 3 * 3_600_000, [], ["uu_ct", "back_ct"]),
    entity=["uid"],
    select=_select_logins,
    count_firsts=_count_logins,
    across_days=True,
)


def stream_logins(spark: SparkSession, run: StreamRun, delay_ms: int = 0) -> StreamJob:
    """Publish daily unique and returning user counts in three-hour windows."""
    return LOGINS.over_stream(run, run.read(spark, "page_log"), delay_ms)


def user_login_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily unique and returning user counts in three-hour windows."""
    return stream_logins(spark, StreamRun.replay(spark, data_dir, "page_log")).finish()


def stream_closed_page_counts(
    spark: SparkSession, run: StreamRun, delay_ms: int = 3000, length_ms: int = 10_000
) -> StreamJob:
    """Append each window's page counts once, when the watermark closes it. Late rows are dropped.

    Unlike the other window jobs, this one never updates emitted rows, so the watermark delay also applies between
    the micro-batches of a replay.
    """
    views = run.read(spark, "page_log").selectExpr(
        "timestamp_millis(ts) AS event_time",
        "page.page_id",
        "coalesce(page.during_time, 0) AS during_time",
    )
    counts = (
        views.withWatermark("event_time", f"{delay_ms} milliseconds")
        .groupBy(F.window("event_time", f"{length_ms} milliseconds"), "page_id")
        .agg(F.expr("count(*) AS pv_ct"), F.expr("sum(during_time) AS dur_sum"))
        .withColumns(window_labels(F.unix_millis("window.start"), length_ms, run.zone))
    )
    return run.append_files(counts.select("stt", "page_id", "edt", "pv_ct", "dur_sum"))


def closed_window_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page counts for closed ten-second windows, using a three-second watermark delay."""
    return stream_closed_page_counts(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()
