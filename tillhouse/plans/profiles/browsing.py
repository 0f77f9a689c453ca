"""User browsing profiles: operating systems, channels, device models, brands and search terms.

Anonymous visitors share one profile, so the data is heavily skewed toward that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import join_sorted_values
from tillhouse.operators.picks import latest_per_key
from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import run_concurrently
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sinks.tables import KeyedTable, union_with_stored
from tillhouse.sources.applog import parse_valid_records
from tillhouse.streaming.order import fail_if_out_of_order
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.sightings import deduplicate_stream

# Default value for a missing user id or gender.
MISSING_VALUE_PLACEHOLDER = "home"

DEVICE_ATTRIBUTES = ("os", "ch", "md", "ba")
USER_VIEW_COLUMNS = ("uid", "ar", *DEVICE_ATTRIBUTES, "vc", "term")

# Maps each array column of a current profile to the source column it collects.
_PROFILE_LIST_COLUMNS = {name: name for name in DEVICE_ATTRIBUTES} | {
    "search_items": "term"
}

_USER_ATTRIBUTE_KEYS = ["uid", "attribute", "value"]
_MIN_SEQ = -(2**62)


def to_user_views(records: DataFrame) -> DataFrame:
    """Flatten page views or log records to user, device attributes and search ``term``, stripping the ``os`` version."""
    return records.selectExpr(
        "seq",
        "arrived_at",
        "ts",
        f"coalesce(common.uid, '{MISSING_VALUE_PLACEHOLDER}') AS uid",
        "common.ar",
        "substring_index(common.os, ' ', 1) AS os",
        "common.ch",
        "common.md",
        "common.ba",
        "common.vc",
        "IF(page.item_type = 'keyword', page.item, NULL) AS term",
    ).filter("uid <> ''")


def unpivot_attributes(
    views: DataFrame, attributes: Sequence[str], *extra_id_cols: str
) -> DataFrame:
    """Unpivot to one row per view, ``attribute`` and non-null ``value``."""
    return views.unpivot(
        ["uid", *extra_id_cols], list(attributes), "attribute", "value"
    ).filter("value IS NOT NULL")


def stream_device_search_records(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Deduplicate on user, device attributes and search term, and publish the first record for each combination."""
    views = to_user_views(parse_valid_records(run.read(spark, "app_log"), "page"))
    first_seen_agg = F.expr("struct(min(seq) AS seq, min_by(ts, seq) AS ts) AS first")
    deduplicated = deduplicate_stream(
        views,
        USER_VIEW_COLUMNS,
        first_seen_agg,
        F.col("seq") if run.has_one_order else None,
    )
    records = deduplicated.select(
        "first.seq", *USER_VIEW_COLUMNS, "first.ts"
    ).withColumnRenamed("term", "search_item")
    sink = BatchFolder(spark, run.output)
    return StreamJob(run.for_each_update(records, sink.append), sink.read)


def device_search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log deduplicated on user, device attributes and search term."""
    return stream_device_search_records(
        spark, StreamRun.replay(spark, data_dir, "app_log")
    ).finish()


def _build_partial_profiles(views: DataFrame) -> DataFrame:
    """Pre-aggregate each user's views into one partial profile per device attribute combination and one per term.

    This sends a value to the task that builds the user's arrays once, rather than once per upstream task that saw it.
    """
    keys = ["uid", *DEVICE_ATTRIBUTES, "term"]
    parts = views.groupingSets(
        [["uid", *DEVICE_ATTRIBUTES], ["uid", "term"]], *keys
    ).agg(
        F.expr("count(*) * grouping(term) AS pv"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
    )
    array_exprs = [
        f"IF({source} IS NULL, NULL, array({source})) AS {name}"
        for name, source in _PROFILE_LIST_COLUMNS.items()
    ]
    return parts.selectExpr("uid", "pv", "first_ts", "last_ts", *array_exprs)


def _merge_profiles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("uid").agg(
        F.expr("sum(pv) AS pv"),
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last_ts) AS last_ts"),
        *[
            F.expr(
                f"sort_array(array_distinct(flatten(collect_list({name})))) AS {name}"
            )
            for name in _PROFILE_LIST_COLUMNS
        ],
    )


def stream_current_profiles(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Maintain a table with one current profile per user.

    Each batch writes only profile deltas, which the table merges on read or compaction. This avoids rewriting the
    large anonymous profile for every new view.
    """
    profiles = KeyedTable(spark, run.output, ["uid"], _merge_profiles)
    views = to_user_views(run.read(spark, "page_log")).select(
        "uid", "ts", *DEVICE_ATTRIBUTES, "term"
    )
    query = run.for_each_batch(
        views,
        lambda batch, batch_id: profiles.upsert(
            _build_partial_profiles(batch), batch_id
        ),
    )
    return StreamJob(query, profiles.read)


def user_profile_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current profile per user, with all devices, channels and search terms seen."""
    return stream_current_profiles(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()


def _get_first_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_USER_ATTRIBUTE_KEYS).agg(F.min("seq").alias("seq"))


def _build_profile_updates(
    first_seen: DataFrame,
    prior_values: DataFrame | None,
    prior_counts: DataFrame | None,
) -> DataFrame:
    """Build profile updates by ``seq``: updated ``lists``, ``terms`` increments and carried-over ``views`` counts."""
    initial_counts = None
    if prior_values is not None:
        prior_values = prior_values.withColumn("seq", F.lit(_MIN_SEQ))
        initial_counts = prior_counts.withColumn("seq", F.lit(_MIN_SEQ))
        first_seen = first_seen.join(prior_values, _USER_ATTRIBUTE_KEYS, "left_anti")

    running_window = Window.partitionBy("uid").orderBy("seq")
    list_cols = [
        join_sorted_values(
            F.collect_list(F.expr(f"IF(attribute = '{name}', value, NULL)")).over(
                running_window
            )
        ).alias(name)
        for name in DEVICE_ATTRIBUTES
    ]
    device_values = union_with_stored(first_seen, prior_values).filter(
        F.col("attribute").isin(*DEVICE_ATTRIBUTES)
    )
    list_updates = device_values.select(
        "uid", "seq", F.struct(*list_cols).alias("lists")
    )
    term_increments = first_seen.filter("attribute = 'term'").selectExpr(
        "uid", "seq", "1 AS terms"
    )
    return union_with_stored(
        list_updates.unionByName(term_increments, allowMissingColumns=True),
        initial_counts,
    )


def build_cumulative_profiles(
    views: DataFrame,
    first_seen: DataFrame,
    prior_values: DataFrame | None,
    prior_counts: DataFrame | None,
) -> DataFrame:
    """Return each view with the user's cumulative profile up to and including that view.

    ``first_seen`` holds the first occurrence of each value per user within ``views``. From earlier batches,
    ``prior_values`` holds the users' device attribute values and any terms that recur here, and ``prior_counts`` holds
    their ``views`` and ``terms`` counts. A profile's lists only change on a first occurrence, so they are computed at
    those rows and forward-filled to the views in between.
    """
    # Sort each update immediately before the view that caused it.
    updates = (
        _build_profile_updates(first_seen, prior_values, prior_counts)
        .withColumn("position", F.expr("2 * seq"))
        .drop("seq")
    )
    view_rows = views.selectExpr("uid", "seq", "2 * seq + 1 AS position", "1L AS views")
    profiles = KeyOrder(view_rows, ["uid"], ["position"]).running(
        view_rows.unionByName(updates, allowMissingColumns=True),
        sums={"views": F.col("views"), "terms": F.col("terms")},
        lasts={"lists": F.col("lists")},
    )
    list_exprs = [f"coalesce(lists.{name}, '') AS {name}" for name in DEVICE_ATTRIBUTES]
    return profiles.filter("seq IS NOT NULL").selectExpr(
        "seq", "uid", "views AS pv", *list_exprs, "coalesce(terms, 0) AS term_count"
    )


def stream_running_profiles(spark: SparkSession, run: StreamRun) -> StreamJob:
    """Publish the user's cumulative profile with every page view. Fails if batches are not in arrival order."""
    device_state = run.state_table(
        spark, "details", _USER_ATTRIBUTE_KEYS, _get_first_seen, lookup_by=["uid"]
    )
    term_state = run.state_table(spark, "terms", _USER_ATTRIBUTE_KEYS, _get_first_seen)
    count_state = run.state_table(
        spark, "counts", ["uid"], lambda rows: latest_per_key(rows, ["uid"], ["seq"])
    )
    sink = BatchFolder(spark, run.output)

    def process_batch(views: DataFrame, batch_id: int) -> None:
        def upsert_and_lookup(
            table: KeyedTable, attributes: Sequence[str]
        ) -> tuple[DataFrame, DataFrame | None]:
            table.upsert(unpivot_attributes(views, attributes, "seq"), batch_id)
            return table.written(batch_id), table.lookup(
                table.written(batch_id), batch_id
            )

        (batch_devices, prior_devices), (batch_terms, prior_terms) = run_concurrently(
            spark,
            lambda: upsert_and_lookup(device_state, DEVICE_ATTRIBUTES),
            lambda: upsert_and_lookup(term_state, ["term"]),
        )
        prior_values = (
            None if prior_devices is None else prior_devices.union(prior_terms)
        )
        prior_counts = count_state.lookup(views, batch_id)
        if prior_counts is not None and run.has_one_order:
            fail_if_out_of_order(
                views.join(prior_counts.selectExpr("uid", "seq AS last"), "uid").filter(
                    "seq < last"
                )
            )
        sink.append(
            build_cumulative_profiles(
                views, batch_devices.union(batch_terms), prior_values, prior_counts
            ),
            batch_id,
        )
        published = sink.read_batch(batch_id)
        count_state.upsert(
            published.selectExpr("uid", "seq", "pv AS views", "term_count AS terms"),
            batch_id,
        )

    views = to_user_views(run.read(spark, "page_log")).select(
        "seq", "uid", *DEVICE_ATTRIBUTES, "term"
    )
    return StreamJob(run.for_each_batch(views, process_batch), sink.read)


def user_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page view with the user's running view count and the devices and channels seen so far."""
    return stream_running_profiles(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()
