"""Verify that the near-duplicates in a large cell are pairwise similar, using one comparison per text.

Let any shingle set ``C`` be the cell's core. Two texts containing ``a`` and ``b`` core shingles share at least
``a + b - |C|``, which gives a lower bound on their similarity. That bound lies between the bounds for each text paired
with itself. So the texts whose own bound meets the threshold form a clique, and its size determines their link counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import from_binary
from tillhouse.llm.vectors import distinct, is_first_occurrence, factorize_within_groups
from tillhouse.llm.words import compute_shingles
from tillhouse.operators.joins import skew_aware_join


def find_cliques(
    large_cells: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return the ``node`` and ``copies`` of each text that belongs to the ``clique`` of its ``cell``.

    ``large_cells`` must be materialized, with each cell split into ``cut_into`` task-sized stripes. A cell's core is
    the shingles found in most texts of ``stripe`` 0. A poor core shrinks the clique but never causes false positives.
    """

    def compute_core(stripe: pa.Table) -> pa.Table:
        shingles, inverse = distinct(_build_shingle_sets(stripe, shingle_size)[1])
        core = shingles[2 * np.bincount(inverse) > stripe.num_rows]
        return stripe.select(["cell", "cut_into"])[:1].append_column(
            "core", pa.array([core.tobytes()])
        )

    def filter_clique_members(stripe: pa.Table, cores: pa.Table) -> pa.Table:
        members = stripe.select(["cell", "node", "copies"])
        if stripe.num_rows == 0:
            return members
        core, (set_ids, shingles) = from_binary(
            cores["core"], np.uint64
        ), _build_shingle_sets(stripe, shingle_size)
        min_overlap = 2 * np.bincount(set_ids, np.isin(shingles, core)) - len(core)
        return members.filter(
            min_overlap / (2 * np.bincount(set_ids) - min_overlap) >= threshold
        )

    cores = (
        large_cells.filter("stripe = 0")
        .groupBy("cell")
        .applyInArrow(compute_core, "cell long, cut_into long, core binary")
    )
    replicated_cores = cores.selectExpr(
        "cell", "explode(sequence(0, cut_into - 1)) AS stripe", "core"
    )
    stripes = large_cells.select(
        *(
            F.col(name).alias(name)
            for name in ("cell", "stripe", "node", "copies", "text")
        )
    )
    cogrouped = stripes.groupBy("cell", "stripe").cogroup(
        replicated_cores.groupBy("cell", "stripe")
    )
    members = cogrouped.applyInArrow(
        filter_clique_members, "cell long, node long, copies long"
    )
    return members.select("node", "copies", F.xxhash64("cell").alias("clique"))


def count_clique_links(cliques: DataFrame) -> DataFrame:
    """For each ``node`` in a non-singleton clique, return its ``root`` and the other members' row count (``links``)."""
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return (
        skew_aware_join(cliques, totals, ["clique"])
        .selectExpr("node", "root", "rows - copies AS links")
        .filter("links > 0")
    )


def _build_shingle_sets(
    table: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    set_ids, shingles = compute_shingles(table["text"].combine_chunks(), shingle_size)
    is_first = is_first_occurrence(factorize_within_groups(set_ids, shingles))
    return set_ids[is_first], shingles[is_first]
