"""Tests for incremental refresh: successive feeds update the stored ratings, models and recommendations."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from matinee.plans import ingest
from matinee.plans.ingest_sql import MERGED_RATINGS_CTE
from matinee.plans.inputs import open_rating_store
from matinee.schemas import INPUT_TABLES
from matinee.sources import layers
from matinee.sources.tables import create_small_table
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import build_edge_case_rows

MERGED_RATINGS = f"WITH {MERGED_RATINGS_CTE} FROM merged"


def _count_written_rows(output, table):
    return pq.read_table(output.current().location(table)).num_rows


def test_second_feed_does_not_rewrite_or_shuffle_history(
    spark, odd_dir, feeds, workspace
):
    _, outcomes = (
        ingest.merge_rating_feed(spark, feed, workspace.path) for feed in feeds
    )
    output = workspace.output(ingest.CURRENT_RATINGS)
    stored = open_rating_store(workspace, odd_dir).read()
    assert (
        _count_written_rows(output, "rows")
        == outcomes.where("outcome <> 'unchanged'").count()
    )
    assert_same_rows(stored, run_sql(odd_dir, MERGED_RATINGS))
    plan_above_history_scan = (
        stored._jdf.queryExecution().executedPlan().toString().split("FileScan")[0]
    )
    assert (
        "BroadcastHashJoin" in plan_above_history_scan
        and "Exchange" not in plan_above_history_scan
    )


def test_layers_are_compacted_when_max_layers_is_exceeded(
    spark, odd_dir, workspace, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    store = open_rating_store(workspace, odd_dir)
    depths = []
    for part in range(4):
        store.merge(
            create_small_table(
                spark,
                build_edge_case_rows()["rating_feed"][part::4],
                INPUT_TABLES["rating_feed"],
            )
        )
        depths.append(len(store.version.facts.get(layers.BELOW, [])))
    assert depths == [1, 2, 0, 1]
    assert_same_rows(store.read(), run_sql(odd_dir, MERGED_RATINGS))
