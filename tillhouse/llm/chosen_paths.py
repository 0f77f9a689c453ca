"""Chosen Path candidate search (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).

Each set is embedded as its MinHash tokens. Buckets of sets are split recursively on an average of ``1 / threshold``
sampled tokens, so a sufficiently similar pair shares one path per run in expectation, while dissimilar pairs are
quickly separated. A bucket's id is the hash of the token path that leads to it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_binary, from_binary
from tillhouse.llm.corpus import fits_broadcast
from tillhouse.llm.vectors import expand_groups, mix64, make_permutation_multipliers
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

_NUM_MIN_HASHES = 128


def compute_min_hash_tokens(set_ids: np.ndarray, shingles: np.ndarray) -> pa.Array:
    """Compute each set's MinHash signature. ``set_ids`` gives each shingle's set, in order; no set may be empty."""
    starts = np.flatnonzero(np.diff(set_ids, prepend=-1))
    values = shingles.astype(np.uint32)
    tokens = np.column_stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in make_permutation_multipliers(_NUM_MIN_HASHES)
        ]
    )
    return to_binary(tokens, np.arange(len(starts) + 1))


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds pairs of similarity ``threshold`` with probability ``recall``, and more similar pairs with higher recall.

    Each pass splits buckets ``splits_per_pass`` times, then counts their sizes. Buckets of up to ``bucket_size`` sets
    are left for brute-force comparison, as are all buckets remaining after ``passes`` passes, regardless of size.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 32
    splits_per_pass: int = 4
    passes: int = 2

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall between 0 and 1"
            )

    def runs(self) -> int:
        """Return the minimum number of runs needed to reach the target recall.

        A pair's shared paths form a branching process. Its extinction probability depends on the number of tokens
        that the two signatures share, which is binomially distributed.
        """
        shared_counts = np.arange(_NUM_MIN_HASHES + 1)
        coeffs = np.array(
            [float(math.comb(_NUM_MIN_HASHES, count)) for count in shared_counts]
        )
        pmf = (
            coeffs
            * self.threshold**shared_counts
            * (1 - self.threshold) ** (_NUM_MIN_HASHES - shared_counts)
        )
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_extinct = np.zeros(_NUM_MIN_HASHES + 1)
        for _ in range(self.passes * self.splits_per_pass):
            p_branch_extinct = 1 - shared_counts / _NUM_MIN_HASHES * (1 - p_extinct)
            p_extinct = p_branch_extinct**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_extinct
            )
        for num_runs in range(1, 10_000):
            if pmf @ p_extinct**num_runs <= 1 - self.recall:
                return num_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
        )

    def cells(self, sets: DataFrame) -> DataFrame:
        """Return the comparison ``cells``, if any, for each ``key`` in a materialized table of ``tokens``.

        Duplicates collide in many runs, in nearly identical buckets each time. A cell merges the buckets that share
        a minimum key, so each set is compared in a few cells rather than once per run.
        """
        sets = sets.select("key", "tokens")
        split = partial(_split_buckets, 1 / self.threshold, self.splits_per_pass)
        pending = sets.withColumn(
            "paths", F.sequence(F.lit(1).cast("long"), F.lit(self.runs()))
        )
        assignments = []
        for passes_left in reversed(range(self.passes)):
            members = pending.mapInArrow(split, "key long, path long")
            buckets = members.groupBy("path").agg(
                F.count("*").alias("size"), F.min("key").alias("cell")
            )
            is_final = (F.col("size") <= self.bucket_size) | F.lit(passes_left == 0)
            cells = F.collect_set(F.when(is_final, F.col("cell"))).alias("cells")
            oversized_buckets = F.collect_set(F.when(~is_final, F.col("path"))).alias(
                "paths"
            )
            candidates = skew_aware_join(members, buckets.filter("size > 1"), ["path"])
            pass_result = materialize(
                candidates.groupBy("key").agg(cells, oversized_buckets), "paths"
            )
            assignments.append(
                pass_result.select("key", F.explode("cells").alias("cell"))
            )
            unresolved = pass_result.filter("size(paths) > 0").drop("cells")
            if unresolved.isEmpty():
                break
            if fits_broadcast(unresolved):
                sets = sets.join(
                    F.broadcast(unresolved.select("key")), "key", "left_semi"
                )
            pending = sets.join(unresolved, "key")
        return (
            reduce(DataFrame.union, assignments)
            .groupBy("key")
            .agg(F.collect_set("cell").alias("cells"))
        )


def _split_buckets(
    branching: float, splits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend each set's paths. Token sampling is seeded only by the path, so it is consistent within a bucket."""
    for batch in batches:
        tokens = from_binary(batch["tokens"], np.uint32).reshape(-1, _NUM_MIN_HASHES)
        set_ids = expand_groups(batch["paths"].value_lengths().to_numpy())[0]
        paths = batch["paths"].flatten().to_numpy()
        for _ in range(splits):
            path_hashes = mix64(paths)
            parents, child_indices = expand_groups(
                (branching + (path_hashes >> 11) / 2**53).astype(np.int64)
            )
            set_ids = set_ids[parents]
            branch_hashes = mix64(path_hashes[parents] + child_indices.view(np.uint64))
            paths = mix64(
                branch_hashes ^ tokens[set_ids, branch_hashes % _NUM_MIN_HASHES]
            )
        yield pa.record_batch(
            {"key": batch["key"].take(set_ids), "path": paths.view(np.int64)}
        )
