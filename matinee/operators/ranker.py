"""Top-k ranking over the whole catalogue, for any weighted sum of model scores.

Scores are computed for small batches of subjects (users or sessions) and immediately reduced to the top k, so the
subject-by-movie score matrix is never materialized as rows. If the models are too large for one block of candidates,
each block produces a local top k and Spark merges the results.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    reindex_values,
    top_k_indices,
    find_list_indices,
    iter_batch_slices,
)
from matinee.functions.ordering import (
    DEFAULT_TOP_K,
    order_by_score_desc,
    top_k_per_group,
)
from matinee.limits import BLOCK_BYTES
from matinee.operators.blocks import Blocks
from matinee.operators.partitioning import bucket
from matinee.schemas import extend_schema

# Small enough for a few score matrices to fit in the CPU cache.
CELLS_PER_STEP = 1 << 17
BYTES_PER_CANDIDATE = 64
EXCLUDED_SCORE = -100.0
LIST_ENTRY_SCHEMA = "blend string, rank int, movie_id bigint, score double"


@dataclass(frozen=True)
class Scorer:
    """A model's parameters and the functions that score candidates with them.

    ``load`` takes the sorted ids of a block of candidates and converts their ``parameters`` to arrays. ``score`` takes
    those arrays and a batch of subjects with the ``reads`` columns, and returns a subject-by-candidate score matrix.
    """

    parameters: DataFrame
    bytes_per_movie: int
    load: Callable[[np.ndarray, pa.Table], Any]
    score: Callable[[Any, pa.RecordBatch], np.ndarray]
    reads: Sequence[str] = ()


@dataclass(frozen=True)
class Blend:
    """A ranking strategy defined as a weighted sum of scorers plus a constant.

    ``among`` names a boolean column that filters the candidates, and ``when`` is a SQL predicate selecting the subjects
    to rank. Output rows include each scorer's component score, which is null for the scorers in ``omits``.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    constant: float = 0.0
    among: str | None = None
    when: str = "true"
    omits: Sequence[str] = ()


def fixed_scorer(scores: DataFrame) -> Scorer:
    """Return a scorer that gives every subject the same precomputed ``score`` for each ``movie_id``."""
    return Scorer(
        scores.select("movie_id", "score"),
        bytes_per_movie=8,
        load=lambda movie_ids, table: reindex_values(
            movie_ids, table["movie_id"], np.asarray(table["score"])
        ),
        score=lambda values, subjects: np.broadcast_to(
            values, (subjects.num_rows, len(values))
        ),
    )


def build_candidate_blocks(
    candidates: DataFrame, n_candidates: int, scorers: Mapping[str, Scorer]
) -> Blocks:
    """Partition candidates into blocks holding sorted ``movie_ids``, their ``flags`` and the scorers' ``models``."""
    loaders = {name: scorer.load for name, scorer in scorers.items()}

    def load_block(tables: dict[str, pa.Table]) -> SimpleNamespace:
        sorted_candidates = tables["candidates"].sort_by("movie_id")
        flags = {
            name: np.asarray(sorted_candidates[name])
            for name in sorted_candidates.column_names
        }
        movie_ids = flags.pop("movie_id")
        models = {
            name: loader(movie_ids, tables[name]) for name, loader in loaders.items()
        }
        return SimpleNamespace(movie_ids=movie_ids, flags=flags, models=models)

    tables = {
        "candidates": candidates,
        **{name: scorer.parameters for name, scorer in scorers.items()},
    }
    bytes_per_movie = [scorer.bytes_per_movie for scorer in scorers.values()]
    n_blocks = BLOCK_BYTES.pieces(
        candidates.sparkSession,
        n_candidates * (BYTES_PER_CANDIDATE + sum(bytes_per_movie)),
    )
    return Blocks(
        tables, n_blocks, bucket(n_blocks, "movie_id"), load_block, may_broadcast=True
    )


def _blend_scores(
    component_scores: dict[str, np.ndarray], blend: Blend, shape: tuple[int, int]
) -> np.ndarray:
    terms = (
        weight * component_scores[name]
        for name, weight in blend.weights.items()
        if weight
    )
    scores = (
        np.full(shape, blend.constant)
        if blend.constant or not any(blend.weights.values())
        else next(terms)
    )
    for term in terms:
        scores += term
    return scores


def _group_by_requested_blends(
    subjects: pa.RecordBatch, blends: Sequence[Blend]
) -> Iterator[tuple[pa.RecordBatch, list[Blend]]]:
    """Group subjects by the set of blends they request, so that no other blends are computed for them."""
    if not blends:
        yield subjects, []
        return
    is_requested = np.asarray(subjects[f"k_{blends[0].name}"]) > 0
    for mask, head_blends in ((is_requested, [blends[0]]), (~is_requested, [])):
        if mask.any():
            groups = _group_by_requested_blends(
                subjects if mask.all() else subjects.filter(mask), blends[1:]
            )
            yield from (
                (group, head_blends + tail_blends) for group, tail_blends in groups
            )


def _rank_by_blend(
    block: SimpleNamespace,
    subjects: pa.RecordBatch,
    keys: list[str],
    component_scores: dict[str, np.ndarray | None],
    seen_indices: tuple[np.ndarray, ...],
    blend: Blend,
) -> pa.RecordBatch:
    """Return the top candidates for a batch of subjects under one blend of the per-scorer ``component_scores``."""
    list_lengths = np.asarray(subjects[f"k_{blend.name}"])
    scores = _blend_scores(
        component_scores, blend, (subjects.num_rows, len(block.movie_ids))
    )
    if blend.among:
        scores[:, ~block.flags[blend.among]] = EXCLUDED_SCORE
    scores[seen_indices] = EXCLUDED_SCORE

    top_indices = top_k_indices(scores, int(list_lengths.max()))
    is_within_k = np.arange(top_indices.shape[1]) < list_lengths[:, None]
    rows, positions = np.nonzero(
        is_within_k & (np.take_along_axis(scores, top_indices, axis=1) > EXCLUDED_SCORE)
    )
    columns = top_indices[rows, positions]
    nulls = pa.nulls(len(rows), pa.float64())
    return pa.record_batch(
        {
            **{key: subjects[key].take(rows) for key in keys},
            "blend": pa.repeat(blend.name, len(rows)),
            "rank": (positions + 1).astype(np.int32),
            "movie_id": block.movie_ids[columns],
            "score": scores[rows, columns],
            **{
                name: nulls if name in blend.omits else matrix[rows, columns]
                for name, matrix in component_scores.items()
            },
        }
    )


class Ranker:
    """Ranks ``candidates``, a DataFrame of ``movie_id`` and boolean flags. Models are loaded only once."""

    def __init__(
        self,
        candidates: DataFrame,
        scorers: Mapping[str, Scorer],
        n_candidates: int | None = None,
    ):
        self.scorers = scorers
        n_candidates = candidates.count() if n_candidates is None else n_candidates
        self.blocks = build_candidate_blocks(candidates, n_candidates, scorers)

    def top(
        self,
        subjects: DataFrame,
        keys: list[str],
        blends: Sequence[Blend],
        k: int | Column = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Return the top ``k`` candidates per subject and blend, excluding the subject's ``seen_ids``.

        The result contains the ``keys`` that identify a subject, ``blend``, ``rank``, ``movie_id``, ``score`` and
        one column per scorer.
        """
        score_functions = {name: scorer.score for name, scorer in self.scorers.items()}
        passthrough_columns = [*keys, "list_length"]

        def rank_batch(
            block: SimpleNamespace, batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            for group, requested_blends in _group_by_requested_blends(batch, blends):
                required_scorers = [
                    name
                    for name in score_functions
                    if any(name not in blend.omits for blend in requested_blends)
                ]
                for chunk in (
                    iter_batch_slices(
                        group, CELLS_PER_STEP // (len(block.movie_ids) + 1) + 1
                    )
                    if requested_blends
                    else ()
                ):
                    component_scores = dict.fromkeys(score_functions)
                    component_scores |= {
                        name: score_functions[name](block.models[name], chunk)
                        for name in required_scorers
                    }
                    seen_indices = find_list_indices(
                        block.movie_ids, chunk["seen_ids"]
                    )[:2]
                    yield pa.concat_batches(
                        [
                            _rank_by_blend(
                                block,
                                chunk,
                                passthrough_columns,
                                component_scores,
                                seen_indices,
                                blend,
                            )
                            for blend in requested_blends
                        ]
                    )

        feature_columns = dict.fromkeys(
            column for scorer in self.scorers.values() for column in scorer.reads
        )
        length_exprs = [
            f"if({blend.when}, list_length, 0) AS `k_{blend.name}`" for blend in blends
        ]
        queries = subjects.withColumn("list_length", F.lit(k)).where("list_length > 0")
        output_fields = [
            LIST_ENTRY_SCHEMA,
            *(f"{name} double" for name in self.scorers),
        ]
        schema = extend_schema(
            queries.select(*passthrough_columns), ", ".join(output_fields)
        )
        ranked_df = self.blocks.apply(
            queries.selectExpr(
                *passthrough_columns, "seen_ids", *feature_columns, *length_exprs
            ),
            keys,
            rank_batch,
            schema,
        )
        if self.blocks.count > 1:
            ranked_df = top_k_per_group(
                ranked_df, [*keys, "blend"], order_by_score_desc(), F.col("list_length")
            )
        return ranked_df.drop("list_length")

    def top_by(
        self,
        scorer_name: str,
        subjects: DataFrame,
        keys: list[str],
        k: int | Column = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Return the top ``k`` candidates under a single scorer, as ``keys``, ``rank``, ``movie_id`` and ``score``."""
        return self.top(
            subjects, keys, [Blend(scorer_name, {scorer_name: 1})], k
        ).select(*keys, "rank", "movie_id", "score")
