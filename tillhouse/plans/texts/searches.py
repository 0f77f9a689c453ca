"""Search analytics: streaming keyword counts, search term segmentation and blocklist checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import keywords
from tillhouse.functions.times import UTC_ZONE
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.segments import (
    make_best_path_segmenter,
    make_longest_match_segmenter,
)
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.tables import read_table, read_word_list
from tillhouse.streaming.run import StreamJob, StreamRun
from tillhouse.streaming.totals import WindowAggregation, stream_totals

KEYWORD_WINDOW_MS = 3000

_KEYWORD_WINDOWS = WindowAggregation(
    "ts",
    KEYWORD_WINDOW_MS,
    ["keyword"],
    lambda totals: totals.select("stt", "keyword", "cur_date", "keyword_count"),
)


def _extract_searches(pages: DataFrame) -> DataFrame:
    return pages.filter(
        "page.item_type = 'keyword' AND page.item IS NOT NULL"
    ).withColumn("term", F.col("page.item"))


def _extract_typed_searches(pages: DataFrame) -> DataFrame:
    return (
        _extract_searches(pages)
        .filter("page.last_page_id = 'search'")
        .select("ts", "term")
    )


def keyword_counts(
    pages: DataFrame, delay_ms: int | None = None, zone: str = UTC_ZONE
) -> DataFrame:
    """Count searches per keyword and window in a batch or streaming DataFrame. ``delay_ms`` sets the watermark delay."""
    keyword = F.explode(keywords(F.col("term"))).alias("keyword")
    keyword_events = _extract_typed_searches(pages).select(
        F.timestamp_millis("ts").alias("event_time"), keyword
    )
    if delay_ms is not None:
        keyword_events = keyword_events.withWatermark(
            "event_time", f"{delay_ms} milliseconds"
        )
    counts = keyword_events.groupBy(
        F.window("event_time", f"{KEYWORD_WINDOW_MS} milliseconds"), "keyword"
    ).count()
    totals = counts.selectExpr(
        "unix_millis(window.start) AS window_ms", "keyword", "count AS keyword_count"
    )
    return _KEYWORD_WINDOWS.rows(totals, zone)


def stream_keywords(
    spark: SparkSession,
    run: StreamRun,
    delay_ms: int = 0,
    lexicon: str | None = None,
    data_dir: str | None = None,
) -> StreamJob:
    """Publish three-second keyword counts as JSON lines, with last-write-wins semantics per window and keyword.

    If ``lexicon`` names a word list in ``data_dir``, Han text is segmented by longest match against it. The word list
    is reloaded for every batch.
    """
    pages = run.read(spark, "page_log")
    if not lexicon:
        table = KeyedTable(spark, run.output, ["stt", "keyword"], file_format="json")
        counts = keyword_counts(pages, run.delay(delay_ms), run.zone)
        return StreamJob(run.for_each_update(counts, table.upsert), table.read)
    if data_dir is None:
        raise ValueError("a lexicon needs the data_dir that holds the word lists")

    def build_keyword_increments(searches: DataFrame, _: int) -> DataFrame:
        # Materialize the searches: they are used twice, and each use would otherwise scan all page views in the batch.
        searches = materialize(searches, "searches")
        segmenter = make_longest_match_segmenter(
            read_word_list(spark, data_dir, lexicon)
        )
        term_keywords = _explode_segments(
            segmenter.split(searches.select("term").distinct(), "term")
        )
        return skew_aware_join(searches, term_keywords, ["term"]).selectExpr(
            "ts", "keyword", "1 AS keyword_count"
        )

    return stream_totals(
        run,
        _extract_typed_searches(pages),
        _KEYWORD_WINDOWS,
        build_keyword_increments,
        run.delay(delay_ms),
    )


def search_keyword_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search keywords in three-second tumbling windows."""
    return stream_keywords(
        spark, StreamRun.replay(spark, data_dir, "page_log")
    ).finish()


def flag_blocked_terms(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return view and distinct device counts per search term, flagging exact matches against the blocklist."""
    by_term = _extract_searches(pages).filter("term <> ''").groupBy("term")
    term_stats = by_term.agg(
        F.expr("count(*) AS views"), F.expr("count(DISTINCT mid) AS devices")
    )
    joined = term_stats.join(blocklist.distinct(), F.expr("term = word"), "left")
    return joined.selectExpr(
        "term", "word IS NOT NULL AS is_sensitive", "views", "devices"
    )


def search_blocklist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every search term against the sensitive word list."""
    return flag_blocked_terms(
        read_table(spark, data_dir, "page_log"),
        read_word_list(spark, data_dir, "sensitive"),
    )


def _explode_segments(terms: DataFrame) -> DataFrame:
    """Explode ``segments`` into one row per keyword and position.

    An inner explode would make Spark segment every term twice, once just to filter out terms with no segments.
    """
    return terms.selectExpr(
        "term", "posexplode_outer(segments) AS (pos, keyword)"
    ).filter("pos IS NOT NULL")


def search_term_segments(
    spark: SparkSession, data_dir: str, lexicon: str = "lexicon"
) -> DataFrame:
    """Segment search terms into keywords by longest match against the word list named by ``lexicon``."""
    terms = (
        _extract_searches(read_table(spark, data_dir, "page_log"))
        .select("term")
        .distinct()
    )
    return _explode_segments(
        make_longest_match_segmenter(read_word_list(spark, data_dir, lexicon)).split(
            terms, "term"
        )
    )


def search_smart_segments(
    spark: SparkSession,
    data_dir: str,
    lexicon: str = "lexicon",
    measure_words: str = "measure",
) -> DataFrame:
    """Segment search terms into keywords, resolving overlapping matches and merging numbers with their measure words."""

    def load_words(name: str) -> DataFrame:
        return read_word_list(spark, data_dir, name).union(
            read_word_list(spark, data_dir, name, "segment_words")
        )

    logged_terms = _extract_searches(read_table(spark, data_dir, "page_log")).select(
        "term"
    )
    terms = (
        logged_terms.union(read_table(spark, data_dir, "search_terms").select("term"))
        .dropna()
        .distinct()
    )
    return _explode_segments(
        make_best_path_segmenter(load_words(lexicon), load_words(measure_words)).split(
            terms, "term"
        )
    )
