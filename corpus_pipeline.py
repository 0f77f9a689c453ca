"""Build a training mix from raw documents in five stages, each run on the full output of the previous stage.

Each stage takes the session, the input documents and the corpus directory, which also holds the labels and benchmark.
Columns other than ``doc_id``, ``text`` and ``source`` pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.contamination import decontaminate
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tillhouse.llm.personal_data import fit_personal_data_model, redact
from tillhouse.llm.quality import corpus_quality_model
from tillhouse.llm.similarity import drop_near_duplicates
from tillhouse.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows on text alone, using the quality rules and tree model. Null and empty texts are dropped."""
    return docs.filter(corpus_quality_model(spark, sf_dir).verdict()["kept"])


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Keeps all rows; null-text rows are unchanged."""
    redacted_df = docs.withColumn(
        "text", redact("text", fit_personal_data_model(docs).spans())
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, numbered by ``copy``, to match the source weights. Null counts as a source."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix for a corpus. Each stage's output is materialized to shared storage for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
