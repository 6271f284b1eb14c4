"""Candidate generation for a set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Every document starts at the root of several independent trees. A node samples one or two MinHash positions and routes
each member to a child keyed by its MinHash value there, so two documents share a child with a probability equal to
their Jaccard similarity. Small nodes are compared all-pairs by signature. Large nodes are split recursively, unless
their members are too similar for splitting to separate them; such a dense cluster is emitted whole. Candidates are
returned as a spanning forest rather than as all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    list_lengths,
    list_row_indices,
    iter_batch_slices,
    spans,
)
from matinee.llm.components import local_connected_components
from matinee.llm.shingles import N_MINHASHES, mixed
from matinee.operators.joins import join_lookup
from matinee.sources.scratch import materialize

LEVELS_PER_PASS = 3
MAX_TREES = 200
BLOCKS_PER_SLICE = 500
VISITED_SCHEMA = "node bigint, doc_id bigint, other_id bigint, centrality double, signature binary, children array<bigint>"


def _decode_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(
        -1, N_MINHASHES
    )


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest that finds a pair with Jaccard similarity ``threshold`` with a probability of at least ``recall``.

    The guarantee holds for pairs compared at a depth of up to ``sure_levels``. Trees grow deeper where necessary, and
    recall then degrades gradually.
    """

    threshold: float
    recall: float = 0.999
    small_node: int = 128
    seed: int = 0
    sure_levels: int = 12

    def __post_init__(self) -> None:
        if not (0.6 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 0.6 to 1, and the recall between 0 and 1"
            )

    @property
    def fork_chance(self) -> float:
        """The probability that a node samples two positions, set so that a similar pair's shared paths multiply."""
        return 1 / (self.threshold - 0.1) - 1

    def miss_chance(self, n_trees: int) -> float:
        """Return the false negative probability for a pair exactly at the threshold.

        A pair is missed if it shares no path of depth ``sure_levels`` or fails the signature comparison. Its shared
        paths form a branching process. All trees use the same signatures, so they are only conditionally independent
        given the number of matching MinHash values, which is binomially distributed.
        """
        n_matches = np.arange(N_MINHASHES + 1)
        binomial_coeffs = np.array(
            [math.comb(N_MINHASHES, count) for count in n_matches], float
        )
        pmf = (
            binomial_coeffs
            * self.threshold**n_matches
            * (1 - self.threshold) ** (N_MINHASHES - n_matches)
        )
        similarity = n_matches / N_MINHASHES
        extinction_prob = 0.0
        for _ in range(self.sure_levels):
            child_miss_prob = 1 - similarity * (1 - extinction_prob)
            extinction_prob = (
                1 - self.fork_chance
            ) * child_miss_prob + self.fork_chance * child_miss_prob**2
        return float(
            pmf
            @ np.where(similarity >= self.least_agreement, extinction_prob**n_trees, 1)
        )

    @property
    def n_trees(self) -> int:
        for count in range(1, MAX_TREES + 1):
            if self.miss_chance(count) <= 1 - self.recall:
                return count
        raise ValueError(
            f"signatures of {N_MINHASHES} tokens cannot give a recall of {self.recall}"
        )

    @property
    def least_agreement(self) -> float:
        """The minimum fraction of matching MinHash values for a candidate: four standard errors below the threshold."""
        return self.threshold - 4 * math.sqrt(
            self.threshold * (1 - self.threshold) / N_MINHASHES
        )

    @property
    def crowded(self) -> float:
        """The minimum mean similarity of a dense cluster: roughly that between two near-duplicates of one document."""
        return self.threshold**2 - 0.02

    def _descend(
        self, signatures: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow each row's paths ``LEVELS_PER_PASS`` levels down from its current node."""
        nodes = nodes.astype(np.uint64)
        for _ in range(LEVELS_PER_PASS):
            parents = np.repeat(
                np.arange(len(rows)), 1 + (mixed(nodes) / 2**64 < self.fork_chance)
            )
            is_second_branch = np.diff(parents, prepend=-1) == 0
            rows = rows[parents]
            branch_hashes = mixed(~nodes[parents] + is_second_branch)
            nodes = mixed(branch_hashes ^ signatures[rows, branch_hashes % N_MINHASHES])
        return rows, nodes.astype(np.int64)

    def leave_roots(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        roots = np.random.default_rng(self.seed).integers(2**63, size=self.n_trees)
        for batch in batches:
            root_rows = np.repeat(np.arange(batch.num_rows), len(roots))
            rows, nodes = self._descend(
                _decode_signatures(batch["signature"]),
                root_rows,
                np.tile(roots, batch.num_rows),
            )
            yield pa.record_batch({"node": nodes, "doc_id": batch["doc_id"].take(rows)})

    def visit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare all pairs within each block, which is either a small node or a hash bucket of a large one."""
        return (
            self._visit(blocks)
            for batch in batches
            for blocks in iter_batch_slices(batch, BLOCKS_PER_SLICE)
        )

    def _visit(self, blocks: pa.RecordBatch) -> pa.RecordBatch:
        members = pc.list_flatten(blocks["members"])
        block_indices = list_row_indices(blocks["members"])
        doc_ids = np.asarray(members.field("doc_id"))
        signatures = _decode_signatures(members.field("signature"))
        nodes, sizes, other_ids = (
            np.asarray(blocks[name])[block_indices]
            for name in ("node", "size", "first_id")
        )
        is_large = sizes > self.small_node
        centrality = np.zeros(len(doc_ids))
        for block in spans(list_lengths(blocks["members"])):
            similarity = (signatures[block, None] == signatures[block]).sum(
                axis=2, dtype=np.uint8
            ) / N_MINHASHES
            if is_large[block.start]:
                centrality[block] = (similarity.sum(axis=1) - 1) / max(
                    len(similarity) - 1, 1
                )
            else:
                other_ids[block] = doc_ids[block][
                    local_connected_components(similarity >= self.least_agreement)
                ]

        rows, children = self._descend(
            signatures, np.flatnonzero(is_large), nodes[is_large]
        )
        offsets = np.searchsorted(rows, np.arange(len(doc_ids) + 1)).astype(np.int32)
        columns = {
            "node": nodes,
            "doc_id": doc_ids,
            "other_id": other_ids,
            "centrality": pa.array(centrality, mask=~is_large),
            "signature": members.field("signature").take(
                pa.array(np.arange(len(doc_ids)), mask=~is_large)
            ),
            "children": pa.ListArray.from_arrays(offsets, children),
        }
        return pa.record_batch(columns).filter(is_large | (other_ids != doc_ids))


def _filter_shared_nodes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first_id")
    )
    return join_lookup(members, sizes.where("size > 1"), "node")


def find_candidate_edges(sketches: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return edges from ``doc_id`` to ``other_id`` that connect the candidate near-duplicates.

    ``sketches`` holds materialized rows of ``doc_id`` and ``signature``. Members of a dense cluster also get a
    ``centrality``, their mean similarity to the cluster.
    """
    initial_nodes = sketches.select("doc_id", "signature").mapInArrow(
        forest.leave_roots, "node bigint, doc_id bigint"
    )
    members = _filter_shared_nodes(materialize(initial_nodes)).join(sketches, "doc_id")
    # Linked documents differ in centrality by at most their distance, so both always satisfy a common condition below.
    should_descend = F.col("centrality") < forest.crowded - 0.1
    is_cluster_member = F.col("centrality") >= forest.crowded - 0.1 - (
        1 - forest.least_agreement
    )
    edge_dfs = []
    while True:
        block_id = F.pmod(
            F.xxhash64("doc_id", "signature"), F.ceil(F.col("size") / forest.small_node)
        ).alias("block")
        sorted_members = F.sort_array(
            F.collect_list(F.struct("doc_id", "signature"))
        ).alias("members")
        blocks = members.groupBy("node", "size", "first_id", block_id).agg(
            sorted_members
        )
        visited = materialize(blocks.mapInArrow(forest.visit, VISITED_SCHEMA))
        edge_dfs.append(visited.where("centrality IS NULL"))
        large_nodes = visited.where("centrality IS NOT NULL")
        if large_nodes.isEmpty():
            break
        large_nodes = join_lookup(
            large_nodes,
            large_nodes.groupBy("node").agg(
                (F.avg("centrality") >= forest.crowded).alias("crowd")
            ),
            "node",
        )
        edge_dfs.append(large_nodes.where(F.col("crowd") & is_cluster_member))
        frontier = large_nodes.where(~F.col("crowd") | should_descend)
        members = _filter_shared_nodes(
            frontier.select(F.explode("children").alias("node"), "doc_id", "signature")
        )
    all_edges = reduce(
        DataFrame.union,
        (df.select("doc_id", "other_id", "centrality") for df in edge_dfs),
    )
    return all_edges.groupBy("doc_id", "other_id").agg(
        F.max("centrality").alias("centrality")
    )
