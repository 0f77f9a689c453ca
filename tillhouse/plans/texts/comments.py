"""Product comments: the comment fact table and the moderation checks applied before a comment is shown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import count_disallowed_characters, is_blank
from tillhouse.operators.picks import latest_per_key
from tillhouse.operators.words import with_matched_words
from tillhouse.plans.dimensions.names import select_code_names
from tillhouse.sinks.tables import KeyedTable, union_with_stored
from tillhouse.sources.changelog import (
    CHANGE_ORDER,
    entries,
    get_latest_images,
    filter_by_table,
)
from tillhouse.sources.tables import read_table, read_word_list
from tillhouse.streaming.run import StreamJob, StreamRun


def _extract_comment_inserts(changes: DataFrame) -> DataFrame:
    inserts = filter_by_table(changes, "comment_info").filter(
        "op = 'c' AND after['id'] IS NOT NULL"
    )
    return inserts.selectExpr(
        *entries("id", "user_id", "sku_id", "appraise", "comment_txt"), *CHANGE_ORDER
    )


def _with_rating_name(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    enriched = comments.join(
        select_code_names(dictionary, "appraise", "appraise_name"), "appraise"
    )
    return enriched.select(
        "id",
        "user_id",
        "sku_id",
        "appraise",
        "appraise_name",
        "comment_txt",
        *CHANGE_ORDER
    )


def _get_latest_comments(comments: DataFrame) -> DataFrame:
    return latest_per_key(comments, ["id"], CHANGE_ORDER)


def new_comments(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return comments as inserted, enriched with their rating name. Comments with an unknown rating are dropped."""
    return _get_latest_comments(
        _with_rating_name(_extract_comment_inserts(changes), dictionary)
    ).drop("seq")


def stream_comments(spark: SparkSession, run: StreamRun, data_dir: str) -> StreamJob:
    """Upsert comments from the change log into the fact table. The code lookup table is reloaded for every batch."""
    fact_table = KeyedTable(spark, run.output, ["id"], lookup_by=["id"])

    def process_batch(comments: DataFrame, batch_id: int) -> None:
        enriched = _with_rating_name(comments, read_table(spark, data_dir, "base_dic"))
        existing = fact_table.lookup(comments, batch_id)
        fact_table.upsert(
            _get_latest_comments(union_with_stored(enriched, existing)), batch_id
        )

    query = run.for_each_batch(
        _extract_comment_inserts(run.read(spark, "db_changes")), process_batch
    )
    return StreamJob(query, lambda: fact_table.read().drop("seq"))


def comment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly inserted comments with their rating name."""
    return stream_comments(
        spark, StreamRun.replay(spark, data_dir, "db_changes"), data_dir
    ).finish()


def build_charset_report(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Flag blank text, count disallowed characters, and mark rows that pass both checks as clean."""
    checked = df.select(
        key_col,
        is_blank(text_col).alias("is_blank"),
        count_disallowed_characters(text_col).alias("bad_chars"),
    )
    return checked.selectExpr(
        key_col, "is_blank", "NOT is_blank AND bad_chars = 0 AS is_clean", "bad_chars"
    )


def comment_charset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check comments for blank text and for characters outside the allowed set."""
    comments = get_latest_images(
        read_table(spark, data_dir, "db_changes"), "comment_info", "comment_txt"
    )
    return build_charset_report(comments, "id", "comment_txt")


def build_sensitive_word_report(
    df: DataFrame, key_col: str, text_col: str, word_list: DataFrame
) -> DataFrame:
    """Report the words from ``word_list`` found in each text, using case-insensitive substring matching."""
    lowercased = df.select(key_col, F.lower(text_col).alias("lowered"))
    matches = with_matched_words(
        lowercased,
        key_col,
        "lowered",
        word_list.selectExpr("lower(trim(word)) AS word"),
        "hit_words",
    )
    return matches.selectExpr(
        key_col,
        "hit_words",
        "size(hit_words) AS hit_count",
        "size(hit_words) > 0 AS flagged",
    )


def comment_sensitive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag comments that contain sensitive words, including in text written without spaces."""
    comments = get_latest_images(
        read_table(spark, data_dir, "db_changes"), "comment_info", "comment_txt"
    )
    return build_sensitive_word_report(
        comments, "id", "comment_txt", read_word_list(spark, data_dir, "sensitive")
    )
