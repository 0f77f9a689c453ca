"""Keyword statistics for a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import Splitter, keywords
from tillhouse.sources.tables import read_table, ensure_min_parallelism


def token_counts(
    documents: DataFrame, text_col: str = "text", tokenizer: Splitter = keywords
) -> DataFrame:
    """Return each token's total count and document frequency.

    Tokens are deduplicated within each document's row, so only partial token counts are shuffled.
    """
    tokens = documents.select(tokenizer(F.col(text_col)).alias("tokens"))
    stacked = tokens.selectExpr(
        "stack(2, tokens, 1, 0, array_distinct(tokens), 0, 1) AS (tokens, occurrence, document)"
    )
    by_token = stacked.selectExpr(
        "explode(tokens) AS token", "occurrence", "document"
    ).groupBy("token")
    return by_token.agg(
        F.sum("occurrence").alias("token_count"), F.sum("document").alias("doc_count")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each keyword in the documents table."""
    return token_counts(
        ensure_min_parallelism(read_table(spark, data_dir, "documents").select("text"))
    )
