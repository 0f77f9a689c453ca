"""Exact pairwise comparison of the texts in each candidate cell, in bounded-size tiles without materializing pairs.

A cell that is too large for one task is partitioned into stripes, and each tile holds one or two stripes. A family is
a group of texts that don't need to be compared with each other, so no tile pairs stripes of a cell's largest family.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.cliques import find_cliques, count_clique_links
from tillhouse.llm.corpus import fits_broadcast
from tillhouse.llm.vectors import distinct, expand_groups, is_first_occurrence
from tillhouse.llm.words import compute_shingles
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

_STRIPE_BYTES = 2 * 2**20
_MAX_MATRIX_COLUMNS = 2048


class BruteForceMatcher:
    """Finds similarity links among materialized ``candidates``, looking up their texts in ``rows`` by ``digest``.

    Results have one row per ``node`` and tile in which it has links. ``root`` is the root of the node's connected
    component within the tile, and ``links`` is the number of rows it is linked to there.
    """

    def __init__(
        self,
        rows: DataFrame,
        candidates: DataFrame,
        threshold: float,
        width: int,
        stripe_texts: int,
    ):
        self._rows = rows
        self._texts = _lookup_texts(rows, candidates)
        load = F.expr(
            f"greatest({_STRIPE_BYTES // stripe_texts}, least(bytes, {_STRIPE_BYTES})) AS load"
        )
        self._members = candidates.select("*", load, F.explode("cells").alias("cell"))
        self._threshold, self._width = threshold, width

    def all_links(self) -> DataFrame:
        """Count each link exactly once: in the pair's clique if it has one, otherwise in its lowest-id shared cell."""
        cliques, clique = self._cliques(), F.col("clique")
        earlier_cells = F.filter("cells", lambda cell_id: cell_id < F.col("cell"))
        members = self._members.join(
            cliques.drop("copies"), "node", "left"
        ).withColumns(
            {
                "counted_in": F.array_compact(F.array_append(earlier_cells, clique)),
                "families": F.array_compact(
                    F.array(F.array_min(earlier_cells), clique)
                ),
            }
        )
        return self._links_in(_replicate_to_tiles(members)).union(
            count_clique_links(cliques)
        )

    def connecting_links(self) -> DataFrame:
        """Return a subset of links that yields the same connected components as the full set.

        The cost is linear in the size of a group of near duplicates. Each stripe is first compared only with itself and
        the cell's representative, and each resulting component is then treated as one family.
        """
        members = skew_aware_join(self._members, self._cell_sizes(), ["cell"])
        members = members.withColumn("counted_in", F.array().cast("array<long>"))
        stripe_expr = "explode(IF(key = cell, sequence(0, cut_into - 1), array(pmod(key, cut_into)))) AS stripe"
        links = self._links_in(
            members.selectExpr("*", stripe_expr).selectExpr(
                "*", "stripe AS low", "stripe AS high"
            )
        )
        large_cell_members = materialize(members.filter("cut_into > 1"), "crowded")
        if large_cell_members.isEmpty():
            return links
        with_components = large_cell_members.join(
            connected_components(links.select("node", "root")), "node", "left"
        )
        with_components = with_components.withColumn(
            "families", F.array(F.coalesce("root", "node"))
        )
        return links.union(self._links_in(_replicate_to_tiles(with_components)))

    def _cell_sizes(self) -> DataFrame:
        total_load = F.sum("load")
        return self._members.groupBy("cell").agg(
            total_load.alias("size"),
            F.ceil(total_load / _STRIPE_BYTES).alias("cut_into"),
        )

    def _cliques(self) -> DataFrame:
        """Find cliques in cells that are too large for one task. Each text is considered only in its largest cell."""
        large_cell_members = skew_aware_join(
            self._members, self._cell_sizes().filter("cut_into > 1"), ["cell"]
        )
        assignments = large_cell_members.groupBy("node", "key", "digest", "copies").agg(
            F.expr("max((size, cell, cut_into)) AS home")
        )
        assignments = assignments.selectExpr(
            "node", "digest", "copies", "home.*", "pmod(key, home.cut_into) AS stripe"
        )
        assignments = materialize(assignments, "crowded")
        if assignments.isEmpty():
            return assignments.selectExpr("node", "copies", "cell AS clique")
        cell_texts = materialize(
            _lookup_texts(self._rows, assignments)
            .join(assignments, "digest")
            .drop("digest"),
            "crowds",
        )
        return materialize(
            find_cliques(cell_texts, self._threshold, self._width), "cliques"
        )

    def _links_in(self, tiles: DataFrame) -> DataFrame:
        threshold, width = self._threshold, self._width

        def compare(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, threshold, width)

        assignments = tiles.select(
            "cell", "low", "high", "stripe", "node", "copies", "counted_in", "digest"
        )
        by_tile = (
            self._texts.join(assignments, "digest")
            .drop("digest")
            .groupBy("cell", "low", "high")
        )
        return materialize(
            by_tile.applyInArrow(compare, "node long, root long, links long"), "links"
        )


def _lookup_texts(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one ``text`` per ``digest``, covering at least those in the materialized table ``digests``."""
    if fits_broadcast(digests):
        rows = rows.join(F.broadcast(digests.select("digest")), "digest", "left_semi")
    return rows.select("digest", "text").dropDuplicates(["digest"])


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``stripe`` and replicate it to every tile (``low``, ``high``) that includes that stripe."""
    # Families may overlap. The null family represents the whole cell.
    member_loads = members.selectExpr(
        "cell", "load", "explode(array_append(families, CAST(NULL AS LONG))) AS family"
    )
    family_loads = member_loads.groupBy("cell", "family").agg(
        F.sum("load").alias("load")
    )
    largest_family = F.expr(
        "max(IF(family IS NULL, NULL, struct(load, family))) AS main"
    )
    cells = (
        family_loads.groupBy("cell")
        .agg(F.max("load").alias("total"), largest_family)
        .filter("NOT main.load <=> total")
    )
    cells = cells.withColumn(
        "main", F.when(F.col("total") > _STRIPE_BYTES, F.col("main"))
    ).selectExpr(
        "cell",
        "main.family AS main_family",
        f"ceil(coalesce(main.load, 0) / {_STRIPE_BYTES}) AS main_stripes",
        f"ceil((total - coalesce(main.load, 0)) / {_STRIPE_BYTES}) AS stripes",
    )
    assignments = skew_aware_join(members, cells, ["cell"]).withColumn(
        "in_main", F.expr("array_contains(families, main_family)")
    )
    assignments = assignments.selectExpr(
        "*",
        "IF(in_main, stripes + pmod(key, main_stripes), pmod(key, stripes)) AS stripe",
        "explode(sequence(0, stripes + IF(in_main, 0, main_stripes) - 1)) AS other",
    )
    return assignments.selectExpr(
        "*", "least(stripe, other) AS low", "greatest(stripe, other) AS high"
    )


def _compare_tile(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    """For each text with links in the tile, return its linked row count and the smallest node in its component.

    Pairs that share a clique or a lower-id cell, as listed in ``counted_in``, are counted there instead.
    """
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    intersection_sizes = _compute_intersection_sizes(
        *compute_shingles(tile["text"], width), tile.num_rows
    )
    set_sizes = intersection_sizes.diagonal()
    adjacency = (
        intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
        >= threshold
    )
    np.fill_diagonal(adjacency, False)
    if tile["low"][0] != tile["high"][0]:
        stripe = tile["stripe"].to_numpy()
        adjacency &= stripe[:, None] != stripe
    nodes = tile["node"].to_numpy()
    roots = nodes[_find_component_roots(adjacency)]
    counted_in = tile["counted_in"]
    if len(counted_in.flatten()) and adjacency.any():
        row_indices = expand_groups(counted_in.value_lengths().to_numpy())[0]
        adjacency &= (
            _compute_intersection_sizes(
                row_indices, counted_in.flatten().to_numpy(), tile.num_rows
            )
            == 0
        )
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _compute_intersection_sizes(
    set_ids: np.ndarray, values: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute the pairwise intersection sizes of ``n_sets`` sets by multiplying bounded-size incidence matrices."""
    column_ids = distinct(values)[1]
    is_first_seen = is_first_occurrence(distinct(column_ids * n_sets + set_ids)[1])
    set_ids = set_ids[is_first_seen]
    column_ids = column_ids[is_first_seen]
    set_sizes = np.bincount(set_ids, minlength=n_sets)
    is_shared = np.bincount(column_ids) > 1
    set_ids = set_ids[is_shared[column_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[column_ids[is_shared[column_ids]]]
    intersection_sizes = np.zeros((n_sets, n_sets))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _MAX_MATRIX_COLUMNS):
        in_chunk = (column_ids >= start) & (column_ids < start + _MAX_MATRIX_COLUMNS)
        incidence = np.zeros(
            (n_sets, min(_MAX_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], column_ids[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
