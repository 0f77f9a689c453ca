"""User labels derived from master data, devices and searches, plus a wide table with one row per user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import TOTAL_TYPE, parse_amount, total
from tillhouse.functions.people import age_on, parse_birth_date, decade, zodiac_sign
from tillhouse.functions.times import (
    UTC_ZONE,
    epoch_day_to_date,
    to_epoch_day,
    format_datetime,
    window_start,
)
from tillhouse.operators.intervals import IntervalJoin
from tillhouse.operators.picks import latest_per_key
from tillhouse.plans.profiles.browsing import (
    USER_VIEW_COLUMNS,
    DEVICE_ATTRIBUTES,
    MISSING_VALUE_PLACEHOLDER,
    unpivot_attributes,
    to_user_views,
)
from tillhouse.plans.profiles.scores import (
    DEVICE_WEIGHT,
    SEARCH_WEIGHT,
    build_device_score_exprs,
    read_term_classes,
    build_search_score_exprs,
    with_search_class,
)
from tillhouse.plans.trade.facts import ORDER_CANCELLED
from tillhouse.session import materialize, run_concurrently
from tillhouse.sinks.tables import KeyedTable, union_with_stored
from tillhouse.sources.applog import parse_valid_records
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    ExtractSpec,
    get_row_image,
    entries,
    filter_by_table,
    read_extracts,
)
from tillhouse.sources.tables import read_table
from tillhouse.streaming.order import fail_if_out_of_order
from tillhouse.streaming.pairs import stream_interval_join
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.sightings import deduplicate_stream

# As-of date for computing ages, unless a job runs live or is passed another date.
REPORTING_DAY = date(2025, 3, 31)

MEASUREMENT_TOLERANCE_MS = 300_000
LABEL_WINDOW_MS = 120_000

_MEASUREMENT_JOIN = IntervalJoin(
    "uid", "measured_ms", "ts_ms", MEASUREMENT_TOLERANCE_MS, MEASUREMENT_TOLERANCE_MS
)
_MEASUREMENT_FIELDS = ("height", "unit_height", "weight", "unit_weight")
_CONTACT_FIELDS = ("user_level", "login_name", "phone_num", "email")


def _extract_measurements_and_users(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = filter_by_table(changes, "user_info").selectExpr(
        "seq",
        "ts_ms",
        "after['id'] AS uid",
        "after['name'] AS uname",
        *entries(*_CONTACT_FIELDS, "gender", "birthday"),
    )
    measurements = filter_by_table(changes, "user_info_sup_msg").selectExpr(
        "seq AS sup_seq", "ts_ms AS measured_ms", *entries("uid", *_MEASUREMENT_FIELDS)
    )
    return measurements.filter("uid <> ''"), users.filter("uid <> ''")


def derive_base_labels(user_measurements: DataFrame, day: date | Column) -> DataFrame:
    """Add birthday-derived labels to user change events joined with body measurements."""
    labelled = user_measurements.withColumn(
        "born", parse_birth_date("birthday")
    ).withColumns(
        {
            "gender": F.coalesce("gender", F.lit(MISSING_VALUE_PLACEHOLDER)),
            "birthday": F.col("born").cast("string"),
            "age": age_on("born", day),
            "decade": decade("born"),
            "zodiac_sign": zodiac_sign("born"),
        }
    )
    label_cols = ("gender", "birthday", "age", "decade", "zodiac_sign")
    return labelled.select(
        "seq",
        "sup_seq",
        "uid",
        "uname",
        *_CONTACT_FIELDS,
        *label_cols,
        *_MEASUREMENT_FIELDS,
        "ts_ms",
    )


def stream_base_labels(
    spark: SparkSession,
    run: StreamRun,
    day: date | None = None,
    delay_ms: int = 3000,
    hot_users: Sequence[str] = (),
) -> StreamJob:
    """Publish users with their age as of ``day``, birth decade, zodiac sign and interval-joined body measurements.

    If ``day`` is omitted, a live run uses each batch's processing date. ``hot_users`` are spread across tasks up front
    to avoid skew.
    """
    today = epoch_day_to_date(
        to_epoch_day(F.unix_millis(F.current_timestamp()), run.zone)
    )
    joined = stream_interval_join(
        spark,
        run,
        _extract_measurements_and_users,
        _MEASUREMENT_JOIN,
        delay_ms,
        hot_users,
    )
    return run.append_files(
        derive_base_labels(joined, day or (today if run.live else REPORTING_DAY))
    )


def user_base_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with age, birth decade, zodiac sign and body measurements within five minutes of the user change."""
    return stream_base_labels(
        spark, StreamRun.replay(spark, data_dir, "db_changes")
    ).finish()


def _build_window_profiles(
    first_seen: DataFrame, prior_profiles: DataFrame | None
) -> DataFrame:
    """Build each user's cumulative profile at the end of each window with new values, starting from ``prior_profiles``.

    New values are pre-aggregated per window, so the running aggregates process one row per user and window.
    """
    deltas = first_seen.groupBy(
        "uid", window_start("arrived_ms", LABEL_WINDOW_MS).alias("window_ms")
    ).agg(
        F.expr("count_if(attribute = 'record') AS pv"),
        F.expr("count_if(attribute = 'term') AS term_count"),
        F.expr("min(IF(attribute = 'term', value, NULL)) AS term"),
        *[
            F.expr(
                f"nullif(collect_list(IF(attribute = '{name}', value, NULL)), array()) AS {name}"
            )
            for name in DEVICE_ATTRIBUTES
        ],
    )
    combined = union_with_stored(
        deltas.withColumn("is_new", F.lit(True)), prior_profiles
    )
    running_window = Window.partitionBy("uid").orderBy(
        F.asc_nulls_first("is_new"), "window_ms"
    )
    running_aggs = {
        "pv": F.sum("pv").over(running_window),
        "term_count": F.sum("term_count").over(running_window),
        "term": F.min("term").over(running_window),
        **{
            name: F.sort_array(F.flatten(F.collect_list(name).over(running_window)))
            for name in DEVICE_ATTRIBUTES
        },
    }
    return combined.withColumns(running_aggs).filter("is_new").drop("is_new")


def _score_profiles(
    profiles: DataFrame,
    term_classes: DataFrame,
    device_weight: float,
    search_weight: float,
) -> DataFrame:
    """Compute device and search age band scores. Search scores only apply to users with exactly one distinct term."""
    score_inputs = profiles.withColumns(
        {
            "judge_os": F.array_min("os"),
            "term": F.expr("IF(term_count = 1, term, NULL)"),
        }
    )
    list_exprs = [f"array_join({name}, ',') AS {name}" for name in DEVICE_ATTRIBUTES]
    score_exprs = [
        "judge_os",
        *build_device_score_exprs(device_weight),
        "search_category",
        *build_search_score_exprs(search_weight),
    ]
    return with_search_class(score_inputs, term_classes).selectExpr(
        "uid", "stt", "pv", *list_exprs, "term_count", *score_exprs
    )


def stream_device_search_labels(
    spark: SparkSession,
    run: StreamRun,
    data_dir: str,
    device_weight: float = DEVICE_WEIGHT,
    search_weight: float = SEARCH_WEIGHT,
) -> StreamJob:
    """Maintain each user's age band scores for every two-minute arrival-time window with new values for that user."""
    profile_state = run.state_table(spark, "profiles", ["uid"])
    label_table = KeyedTable(spark, run.output, ["stt", "uid"])
    arrival_window = window_start("arrived_ms", LABEL_WINDOW_MS)

    def process_batch(first_seen: DataFrame, batch_id: int) -> None:
        prior_profiles = profile_state.lookup(first_seen, batch_id)
        if prior_profiles is not None and run.has_one_order:
            fail_if_out_of_order(
                first_seen.join(prior_profiles, "uid").filter(
                    arrival_window < F.col("window_ms")
                )
            )
        # Materialize the term classes so Spark knows the table is small and avoids shuffling the profiles by term.
        window_profiles, term_classes = run_concurrently(
            spark,
            lambda: materialize(
                _build_window_profiles(first_seen, prior_profiles), "profiles"
            ),
            lambda: materialize(read_term_classes(spark, data_dir), "classes"),
        )
        window_profiles = window_profiles.withColumn(
            "stt", format_datetime("window_ms", run.zone)
        )
        run_concurrently(
            spark,
            lambda: profile_state.upsert(
                latest_per_key(window_profiles.drop("stt"), ["uid"], ["window_ms"]),
                batch_id,
            ),
            lambda: label_table.upsert(
                _score_profiles(
                    window_profiles, term_classes, device_weight, search_weight
                ),
                batch_id,
            ),
        )

    views = to_user_views(
        parse_valid_records(run.read(spark, "app_log"), "page")
    ).selectExpr(
        "*",
        f"to_json(array({', '.join(USER_VIEW_COLUMNS)})) AS record",
        "unix_millis(arrived_at) AS arrived_ms",
    )
    unpivoted = unpivot_attributes(
        views, ["record", *DEVICE_ATTRIBUTES, "term"], "arrived_ms"
    )
    first_seen_agg = F.min("arrived_ms").alias("arrived_ms")
    first_seen = deduplicate_stream(
        unpivoted,
        ["uid", "attribute", "value"],
        first_seen_agg,
        arrival_window if run.has_one_order else None,
    )
    return StreamJob(run.for_each_update(first_seen, process_batch), label_table.read)


def device_search_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's age band scores per two-minute window, based on the devices and search terms seen so far."""
    return stream_device_search_labels(
        spark, StreamRun.replay(spark, data_dir, "app_log"), data_dir
    ).finish()


def _get_current_users(changes: DataFrame, day: date) -> DataFrame:
    user_changes = (
        filter_by_table(changes, "user_info")
        .withColumn("uid", get_row_image()["id"])
        .filter("uid IS NOT NULL")
    )
    row_images = user_changes.selectExpr(
        "uid", "op", *CHANGE_ORDER, *entries("user_level", "gender", "birthday")
    )
    users = (
        latest_per_key(row_images, ["uid"], CHANGE_ORDER)
        .filter("op <> 'd'")
        .fillna({"gender": MISSING_VALUE_PLACEHOLDER})
    )
    return users.select(
        "uid",
        "user_level",
        "gender",
        age_on(parse_birth_date("birthday"), day).alias("age"),
    )


def build_wide_profiles(
    changes: DataFrame, pages: DataFrame, day: date, zone: str = UTC_ZONE
) -> DataFrame:
    """Build one row per current user. Each source is aggregated by user first, so the joins share a partitioning."""
    extract_specs = [
        ExtractSpec("measures", "user_info_sup_msg", ("uid", "height", "weight")),
        ExtractSpec(
            "orders", "order_info", ("user_id", "order_status", "total_amount")
        ),
    ]
    measurements, orders = read_extracts(changes, extract_specs).values()
    latest_measurements = latest_per_key(
        measurements.select("uid", "height", "weight", *CHANGE_ORDER),
        ["uid"],
        CHANGE_ORDER,
    )
    orders_by_user = orders.filter(
        f"order_status IS DISTINCT FROM '{ORDER_CANCELLED}'"
    ).groupBy(F.col("user_id").alias("uid"))
    order_stats = orders_by_user.agg(
        F.count("*").alias("order_count"),
        total(parse_amount("total_amount")).alias("order_amount"),
    )

    views = pages.select(
        "common.uid",
        to_epoch_day("ts", zone).alias("day"),
        "page.item",
        "page.item_type",
    )
    view_stats = views.groupBy("uid").agg(
        F.expr("count(*) AS pv"), F.expr("count(DISTINCT day) AS active_days")
    )
    term_counts = (
        views.filter("item_type = 'keyword' AND item IS NOT NULL")
        .groupBy("uid", "item")
        .count()
    )
    top_terms = term_counts.groupBy("uid").agg(
        F.expr("min(struct(-count, item)).item AS top_term")
    )

    profiles = _get_current_users(changes, day)
    for user_features in (latest_measurements, order_stats, view_stats, top_terms):
        profiles = profiles.join(user_features, "uid", "left")
    return profiles.fillna(0, ["order_count", "pv", "active_days"]).selectExpr(
        "uid",
        "user_level",
        "gender",
        "age",
        "height",
        "weight",
        "order_count",
        f"CAST(coalesce(order_amount, 0) AS {TOTAL_TYPE}) AS order_amount",
        "pv",
        "active_days",
        "top_term",
    )


def user_wide_profile(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY, zone: str = UTC_ZONE
) -> DataFrame:
    """Return one row per current user with master data, body measurements, and order and browsing metrics."""
    return build_wide_profiles(
        read_table(spark, data_dir, "db_changes"),
        read_table(spark, data_dir, "page_log"),
        day,
        zone,
    )
