import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from matinee.llm import jobs
from matinee.llm.numbering import with_row_numbers
from matinee.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_texts_table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("without_python")


def _get_permuted_positions(ids_df, permutation):
    permuted = ids_df.withColumn("position", permutation.position_of(F.col("id")))
    round_trip = permuted.withColumn(
        "back", permutation.number_at(F.col("position"))
    ).toArrow()
    assert round_trip["back"].equals(round_trip["id"])
    return np.asarray(round_trip["position"])


@pytest.mark.parametrize("size", [1, 2, 3, 17, 100, 101, 5000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    assert sorted(
        _get_permuted_positions(spark.range(size), FeistelPermutation(size))
    ) == list(range(size))


def test_positions_are_uncorrelated_across_seeds_and_with_input_order(spark):
    first, second = (
        _get_permuted_positions(spark.range(5000), FeistelPermutation(5000, seed))
        for seed in (0, 1)
    )
    correlations = np.corrcoef([first, second, np.roll(first, 1), np.arange(5000)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_permutation_supports_row_numbers_beyond_32_bits(spark):
    size = 3 * 10**11 + 7
    positions = _get_permuted_positions(
        spark.range(size - 1000, size), FeistelPermutation(size)
    )
    assert 0 <= positions.min() < size / 10 and size * 0.9 < positions.max() < size


def test_shard_assignment_is_independent_of_partitioning_ties_and_conflicting_columns(
    spark, cramped_spark
):
    rows = [*EDGE_CASE_ROWS, *((i % 5, f"text {i}") for i in range(60))]
    assignments = []
    for session, input_rows in [(spark, rows), (cramped_spark, rows[::-1])]:
        documents = with_conflicting_columns(
            create_texts_table(session, input_rows),
            "shard",
            "slot",
            "range",
            "n_rows",
            "first",
        )
        sharded = assign_shards(documents.repartition(3), n_shards=7)
        assert sharded.columns == [*documents.columns, "row_number"]
        assignments.append(
            {
                row.slot * 7 + row.shard: (row.doc_id, row.text)
                for row in sharded.collect()
            }
        )
    assert assignments[0] == assignments[1] and sorted(assignments[0]) == list(
        range(len(rows))
    )
    assert Counter(assignments[0].values()) == Counter(rows)


def test_row_numbering_spreads_skewed_key_across_tasks(cramped_spark):
    skewed_df = cramped_spark.range(0, 9000, 1, 12).selectExpr(
        "if(id % 10 = 0, id, 4321) AS key"
    )
    numbered = with_row_numbers(skewed_df, "number", "key")
    keys, row_numbers = zip(*sorted(numbered.collect(), key=lambda row: row.number))
    assert list(row_numbers) == list(range(9000)) and list(keys) == sorted(
        row.key for row in skewed_df.collect()
    )
    rows_per_task = [
        pq.read_table(part_file).num_rows for part_file in numbered.inputFiles()
    ]
    assert sum(rows_per_task) == 9000 and max(rows_per_task) < 9000 / 2


def test_written_shards_are_sorted_by_slot(cramped_spark, tmp_path):
    write_shards(
        assign_shards(cramped_spark.range(101), 2, keys=["id"]),
        str(tmp_path / "shards"),
    )
    for shard, n_rows in enumerate([51, 50]):
        part_files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("part-*"))
        assert [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_manifest_lists_every_document_in_balanced_shards(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    manifest = jobs.shard_manifest(spark, small_dir).collect()
    assert sorted(row.slot * 24 + row.shard for row in manifest) == list(
        range(len(texts))
    )
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row[1:4] for row in manifest} == expected


def test_shard_assignment_matches_python_feistel_reference(spark):
    size, height, width, seed = 101, 11, 10, 7

    def round_function(round_number, half):
        """Reproduce Spark's xxhash64 modulo `height`: chain XXH64 over the arguments from seed 42 and read the result as signed."""
        state = 42
        for value, n_bytes in ((seed, 8), (round_number, 4), (half, 8)):
            state = xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), state)
        return (state - (state >> 63 << 64)) % height

    def permute(index):
        for round_number in range(1, 9):
            left, right = divmod(index, width)
            index = (
                right * height + (left + round_function(round_number, right)) % height
            )
        return index if index < size else permute(index)

    sharded_rows = (
        assign_shards(spark.range(size * 3, 0, -3), 4, keys=["id"], seed=seed)
        .orderBy("id")
        .collect()
    )
    assert [(row.slot, row.shard) for row in sharded_rows] == [
        divmod(permute(row_number), 4) for row_number in range(size)
    ]


def test_empty_input_returns_no_rows_and_writes_no_shards(spark, tmp_path):
    write_shards(
        sharded := assign_shards(create_texts_table(spark, []), 24),
        str(tmp_path / "shards"),
    )
    assert sharded.collect() == [] and not list((tmp_path / "shards").glob("shard=*"))
