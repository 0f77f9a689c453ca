"""Mix sources to target weights using a sample balanced on each source's word and document counts."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.corpus import read_corpus_table, row_key
from tillhouse.llm.cube import run_flight_phase, run_landing_phase
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.sequences import KeyOrder
from tillhouse.session import materialize

DEFAULT_WEIGHTS = (5, 2, 1)

# The flight phase balances document and word counts, so it leaves at most two units undecided.
_NUM_CONSTRAINTS = 2


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in lexicographic order with null last."""
    sources = materialize(
        docs.selectExpr("source", "source IS NULL AS is_null").distinct(), "sources"
    )
    ranked = KeyOrder(sources, [], ["is_null", "source"]).running(
        sources, sums={"rank": F.lit(1)}
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    block_units: int = 256,
) -> DataFrame:
    """Compute the number of ``copies`` of each distinct row to include in the mix.

    A budget of ``total_share`` times the corpus word count is allocated to sources by their ``weights``. Each
    ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed by weight. All
    documents in a source have the same expected number of copies. The integer part is guaranteed; the fractional part
    is sampled with the cube method, so the source's word and document counts both match their expected values. The
    flight phase runs on blocks of about ``block_units``, then on merged blocks of undecided units, until at most two
    documents per source remain for the landing phase. The plan depends on ``seed`` but not on partitioning.

    Duplicate rows collapse into one ``key`` with their count in ``rows`` and their total copies. Null sources and ids
    are treated as ordinary values. A source with no positive weight or no words gets no copies. If a source has
    multiple weights, the largest is used.
    """
    if block_units < 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"block_units must be at least {2 * _NUM_CONSTRAINTS}")
    word_count = map_texts(
        "text", lambda texts: pa.array(TokenizedTexts(texts).counts), "long"
    )
    units = docs.select(row_key(docs).alias("key"), "source", word_count.alias("size"))
    units = materialize(
        units.groupBy(*units.columns).agg(F.count("*").alias("rows")), "units"
    )
    sources = _compute_source_targets(units, weights, total_share, max_repeats)

    expected_copies = F.col("rows") * F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    )
    key_hash = F.xxhash64("key", F.lit(seed))
    block_id = F.pmod(key_hash, F.ceil(F.col("units") / block_units))
    pending_df = null_safe_join(units, sources, ["source"]).withColumns(
        {"copies": expected_copies, "draw": key_hash, "block": block_id}
    )
    num_blocks = math.ceil((sources.agg(F.max("units")).first()[0] or 0) / block_units)
    merge_factor = block_units // _NUM_CONSTRAINTS
    decided_dfs = []
    while num_blocks > 1:
        flight_df = materialize(_run_flight_pass(pending_df, land=False), "flights")
        decided_dfs.append(flight_df.filter("copies % 1 = 0"))
        pending_df = flight_df.filter("copies % 1 <> 0").withColumn(
            "block", F.expr(f"block DIV {merge_factor}")
        )
        num_blocks = math.ceil(num_blocks / merge_factor)
    plan = reduce(DataFrame.union, decided_dfs, _run_flight_pass(pending_df, land=True))
    return plan.select(
        "key",
        "source",
        "rows",
        "size",
        "source_size",
        "target",
        F.col("copies").cast("long"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to ``plan``, adding a 1-based ``copy`` column that replaces any existing one."""
    unique_docs = docs.select(
        row_key(docs).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    sampled_docs = unique_docs.join(
        plan.filter("copies > 0").select("key", "copies"), "key"
    )
    copies = sampled_docs.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return copies.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``units``, ``source_size`` and ``target``, allocating targets by weighted water-filling."""
    sizes = units.groupBy("source").agg(
        F.expr("count(*) AS units"), F.expr("sum(rows * size) AS source_size")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(sizes, weights, ["source"], "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = materialize(sources, "source-sizes")
    max_target = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = max_target <= scale * F.col("weight")
        remaining_budget = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(max_target, scale * F.col("weight"))
            ).drop("weight")
        scale = next_scale


def _run_flight_pass(units: DataFrame, land: bool) -> DataFrame:
    """Run the flight phase per source and block, largest documents first, and rehash ``draw`` for the next pass."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes, (base_copies, probs) = block["size"].to_numpy(), np.divmod(
            block["copies"].to_numpy(), 1
        )
        rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint64).sum())
        probs = run_flight_phase(
            probs, np.column_stack([np.ones(len(sizes)), sizes / max(1, sizes[0])]), rng
        )
        copies = base_copies + (run_landing_phase(probs, sizes) if land else probs)
        return block.drop_columns("copies").append_column("copies", pa.array(copies))

    flight_df = units.groupBy("source", "block").applyInArrow(
        sample_block, units.schema
    )
    return flight_df.withColumn("draw", F.xxhash64("draw"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix. Duplicate rows split their copies evenly."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    report = plan_mix(docs, assign_cyclic_weights(docs)).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    report = report.withColumn("copies", F.expr("(copies + place) DIV rows"))
    return report.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )
