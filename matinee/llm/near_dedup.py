"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Chosen Path trees over MinHash signatures group the remaining documents into candidate clusters.
3. Each cluster is verified exactly on the full shingle sets. Large clusters are split into blocks, and the most central
   document (the hub) is replicated to every block. Documents connected to the hub need no further comparison. The rest
   (outliers) are compared against all blocks, after pruning with an exact prefix filter on their rarest shingles.
4. The verified edges, one spanning forest per task, are merged into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.chosen_path import ChosenPathForest, find_candidate_edges
from matinee.llm.columns import apply_text_udf, utf8, working_name
from matinee.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from matinee.llm.shingles import (
    SHINGLE_WORDS,
    intersection_sizes,
    minhash_signature,
    shingle_set,
)
from matinee.llm.storage import materialize_result
from matinee.operators.joins import join_lookup
from matinee.operators.partitioning import index_sequence
from matinee.sources.scratch import materialize

THRESHOLD = 0.8
BLOCK_DOCUMENTS = 512
BLOCK_TEXT_BYTES = 4 << 20


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, shingle width, target recall and number of documents a task compares at a time."""

    threshold: float = THRESHOLD
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.999
    block_documents: int = BLOCK_DOCUMENTS

    def sketch(self, text: bytes) -> tuple[int, bytes, bytes]:
        shingles = shingle_set(text, self.shingle_words)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            minhash_signature(shingles).tobytes(),
        )

    def linked(self, texts: list[bytes]) -> np.ndarray:
        overlaps = intersection_sizes(
            [shingle_set(text, self.shingle_words) for text in texts]
        )
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        sizes = overlaps.diagonal()
        return (
            overlaps * threshold.denominator
            >= (sizes + sizes[:, None] - overlaps) * threshold.numerator
        )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit an edge from each member of a block to the first member of its connected component."""
        for batch in batches:
            doc_ids, other_ids = [], []
            for members in batch["members"]:
                doc_ids.append(ids := np.asarray(members.values.field("doc_id")))
                other_ids.append(
                    ids[
                        local_connected_components(
                            self.linked(members.values.field("text").to_pylist())
                        )
                    ]
                )
            yield pa.record_batch(
                {
                    "doc_id": np.concatenate(doc_ids),
                    "other_id": np.concatenate(other_ids),
                }
            )


def _required_block_count(rule: NearDuplicateConfig) -> Column:
    by_size = F.greatest(
        F.count("*") / rule.block_documents, F.sum(F.length("text")) / BLOCK_TEXT_BYTES
    )
    return F.least(F.ceil(by_size), F.count("*"))


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.col(n_blocks_col))


def _confirmed(placed: DataFrame, rule: NearDuplicateConfig, *block: str) -> DataFrame:
    hub_first = F.struct(F.col("doc_id") != F.col("hub"), "doc_id", "text")
    blocks = placed.groupBy("cluster", *block).agg(
        F.sort_array(F.collect_list(hub_first)).alias("members")
    )
    return materialize(blocks.select("members").mapInArrow(rule.confirm, EDGE_SCHEMA))


def _outlier_group_counts(outliers: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    return materialize(
        outliers.groupBy("cluster").agg(_required_block_count(rule).alias("n_groups"))
    )


def _prefix_filter_members(
    members: DataFrame, outliers: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return the members that may share an edge with an outlier, with ``visits`` marking the probe side.

    At least one endpoint of every such edge is marked. With shingles sorted rarest first, two similar sets share a
    shingle that is in both the indexing prefix (``is_head``) of the smaller set and the longer probing prefix of the
    other (Xiao et al., 2008). For each shingle it is therefore enough to mark either its outliers or the documents that
    have it in their indexing prefix, whichever are fewer.
    """
    shingles = apply_text_udf(
        lambda text: shingle_set(text, rule.shingle_words).view(np.int64),
        "text",
        "array<bigint>",
    )
    sets = members.select(
        "cluster",
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        shingles.alias("shingles"),
    )
    sets = materialize(
        sets.join(
            outliers.selectExpr("doc_id", "true AS is_stray").distinct(),
            "doc_id",
            "left",
        )
    )
    postings = (
        sets.withColumn("n", F.size("shingles"))
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    keys = ["cluster", "shingle"]
    with_counts = join_lookup(
        postings, postings.groupBy(keys).count().where("count > 1"), keys, "left"
    )
    rank = (
        F.row_number().over(
            Window.partitionBy("doc_id", "text_hash").orderBy("count", "shingle")
        )
        - 1
    )
    max_rank = F.col("n") * (1 - rule.threshold) + 1
    prefixes = with_counts.withColumn("n_rarer", rank).where(
        F.isnotnull("count") & (F.col("n_rarer") <= max_rank)
    )
    is_head = (F.col("n_rarer") <= max_rank / (1 + rule.threshold)).alias("is_head")
    prefixes = materialize(prefixes.select(*keys, "doc_id", "is_stray", is_head))
    counts = F.count_if("is_head").alias("n_heads"), F.count_if("is_stray").alias(
        "n_strays"
    )
    matches = (
        prefixes.groupBy(keys)
        .agg(F.count("*").alias("n"), *counts)
        .where("least(n - 1, n_heads, n_strays) > 0")
    )
    is_probe = F.expr("any(if(n_heads < n_strays, is_head, is_stray)) AS visits")
    return materialize(
        members.join(
            join_lookup(prefixes, matches, keys).groupBy("doc_id").agg(is_probe),
            "doc_id",
        )
    )


def _verify_cluster_edges(clustered: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return verified edges that give the same components as an all-pairs comparison within each cluster."""
    hub = F.min_by("doc_id", F.struct(-F.col("centrality"), "doc_id")).alias("hub")
    layouts = clustered.groupBy("cluster").agg(
        hub, _required_block_count(rule).alias("n_blocks")
    )
    members = join_lookup(clustered, layouts, "cluster")
    all_blocks = index_sequence(F.col("n_blocks"))
    block_ids = F.when(F.col("doc_id") == F.col("hub"), all_blocks).otherwise(
        F.array(_assign_block("n_blocks"))
    )
    edges = _confirmed(members.withColumn("block", F.explode(block_ids)), rule, "block")

    multi_block = members.where("n_blocks > 1")
    outliers = materialize(
        multi_block.join(
            edges.withColumnRenamed("other_id", "hub"), ["doc_id", "hub"], "left_anti"
        )
    )
    if outliers.isEmpty():
        return edges
    group_counts = _outlier_group_counts(outliers, rule)
    if not (oversized := group_counts.where("n_groups > 1")).isEmpty():
        filtered = _prefix_filter_members(
            multi_block.join(oversized, "cluster", "left_semi"), outliers, rule
        )
        outliers = outliers.join(oversized, "cluster", "left_anti").unionByName(
            filtered.where("visits").drop("visits")
        )
        multi_block = multi_block.join(oversized, "cluster", "left_anti").unionByName(
            filtered.drop("visits")
        )
        group_counts = _outlier_group_counts(outliers, rule)
    probe_keys = {"block": F.explode(all_blocks), "group": _assign_block("n_groups")}
    member_keys = {
        "block": _assign_block("n_blocks"),
        "group": F.explode(index_sequence(F.col("n_groups"))),
    }
    tiles = outliers.join(group_counts, "cluster").withColumns(probe_keys)
    tiles = tiles.unionByName(
        multi_block.join(group_counts, "cluster").withColumns(member_keys)
    )
    return edges.union(_confirmed(tiles, rule, "block", "group"))


def _join_cluster_texts(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    endpoints = candidates.selectExpr(
        "stack(2, doc_id, coalesce(centrality, 0), other_id, 0D) AS (doc_id, centrality)"
    )
    members = endpoints.groupBy("doc_id").agg(F.max("centrality").alias("centrality"))
    members = members.join(connected_components(candidates), "doc_id", "left")
    members = members.select(
        "doc_id", F.coalesce("component_id", "doc_id").alias("cluster"), "centrality"
    )
    return materialize(
        join_lookup(
            documents.select("doc_id", utf8("text").alias("text")), members, "doc_id"
        ).distinct()
    )


def _groups(documents: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    sketch = apply_text_udf(
        rule.sketch,
        "text",
        "struct<n_shingles: bigint, set_hash: binary, signature: binary>",
    )
    sketches = materialize(
        documents.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    aggregates = F.min("doc_id").alias("other_id"), F.count("*").alias("n_copies")
    distinct_sets = materialize(
        eligible.groupBy("set_hash", "signature").agg(*aggregates)
    )
    duplicates = join_lookup(
        eligible,
        distinct_sets.where("n_copies > 1").select("set_hash", "other_id"),
        "set_hash",
    )

    forest = ChosenPathForest(
        rule.threshold, rule.recall, small_node=max(rule.block_documents // 4, 2)
    )
    signatures = distinct_sets.selectExpr("other_id AS doc_id", "signature")
    candidates = materialize_result(
        documents.sparkSession, lambda: find_candidate_edges(signatures, forest)
    )
    edges = _verify_cluster_edges(
        _join_cluster_texts(documents, candidates), rule
    ).union(duplicates.select("doc_id", "other_id"))
    grouped = sketches.join(connected_components(edges), "doc_id", "left")
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return grouped.select(
        "doc_id", "n_shingles", component_id, F.isnull("component_id").alias("kept")
    )


def near_duplicate_groups(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for every row.

    The smallest id in each group is kept, and the similarity threshold is inclusive. Texts are never truncated, and a
    text that is null or has no words matches nothing. A row with a null id also matches nothing and is kept with a null
    component. Rows that share an id are treated as one document with the edges of all their texts. Other columns are
    ignored, and empty input gives empty output.
    """
    return materialize_result(documents.sparkSession, lambda: _groups(documents, rule))


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns, deduplicated by id and text.

    Only the texts of rows that share an id are shuffled to find those exact duplicates.
    """
    join_key = working_name("id")
    null_safe_id = F.struct("doc_id")
    id_counts = (
        near_duplicate_groups(documents, rule)
        .groupBy(null_safe_id.alias(join_key), "kept")
        .count()
    )
    flagged_ids = materialize(id_counts.where("NOT kept OR count > 1"))
    keyed = documents.withColumn(join_key, null_safe_id)
    deduped = keyed.join(flagged_ids.select(join_key), join_key, "left_anti")
    if not (duplicate_ids := flagged_ids.where("kept").select(join_key)).isEmpty():
        deduped = deduped.union(
            keyed.join(duplicate_ids, join_key, "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped.drop(join_key)
