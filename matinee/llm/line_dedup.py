"""Remove boilerplate lines that appear in many documents, using only built-in Spark functions.

Documents are indexed in batches, and a ``LineIndex`` tracks the document frequency of each line. Document text is
shuffled at most once, when it is joined with the positions of the lines to drop.
"""

import string
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import null_to_empty, working_name
from matinee.operators.joins import join_lookup
from matinee.operators.partitioning import bucket
from matinee.sources.outputs import Workspace
from matinee.sources.scratch import materialize, new_scratch_path
from matinee.sources.tables import create_small_table

MIN_DOCUMENTS = 10
WHITESPACE = " \t\n\x0b\x0c\r"
RUN_SCHEMA = "line_hash binary, n_documents bigint"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_hashes(text: str | Column) -> Column:
    """Return a 128-bit hash of each line after trimming it and lowercasing A-Z. Blank lines map to null."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    keys = F.transform(
        _lines(lowercased), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.transform(keys, lambda key: F.when(key != "", F.md5(key)))


def _merge_runs(left: DataFrame, right: DataFrame) -> DataFrame:
    # union + groupBy would give wrong results: Spark 4.1 skips the shuffle without aligning the buckets.
    joined = left.join(
        right.withColumnRenamed("n_documents", "n_more").hint("merge"),
        "line_hash",
        "full",
    )
    return joined.selectExpr(
        "line_hash", "zeroifnull(n_documents) + zeroifnull(n_more) AS n_documents"
    )


@dataclass(frozen=True)
class SortedRun:
    name: str
    level: int


class LineIndex:
    """Document frequencies of line hashes, stored in a workspace as LSM-style levels of sorted runs.

    Each run is a Parquet table bucketed and sorted by hash, so a sort-merge join can read it without a shuffle. A new
    batch is anti-joined against hashes that are already frequent in an existing run, since they need no further
    counting, and the remainder is written as a level-0 run. Once a level has ``fan_in`` runs, they are compacted into
    one run at the next level, so each count is rewritten a logarithmic number of times.

    The list of active runs is published last, so an interrupted ``add`` leaves the index unchanged. An existing index
    retains the ``min_documents`` and bucket count it was created with.
    """

    def __init__(
        self, workspace: Workspace, min_documents: int = MIN_DOCUMENTS, fan_in: int = 3
    ):
        if fan_in < 2:
            raise ValueError("compaction needs at least two runs")
        self._spark = workspace.spark
        self._fan_in = fan_in
        self._output = workspace.output("line_index")
        latest = self._output.latest()
        metadata = latest.facts if latest else {}
        self.min_documents = metadata.get("min_documents", min_documents)
        self.n_buckets = metadata.get(
            "n_buckets", int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.runs = [SortedRun(**run) for run in metadata.get("runs", [])]
        self.batches = metadata.get("batches", [])

    def add(self, batch_name: str, documents: DataFrame) -> None:
        """Index the lines of a batch. Does nothing if ``batch_name`` has already been indexed."""
        self.add_hashes(
            batch_name, documents.select(line_hashes("text").alias("hashes"))
        )

    def add_hashes(self, batch_name: str, hashed: DataFrame) -> None:
        """Like ``add``, but for documents with precomputed ``line_hashes`` in the ``hashes`` column."""
        if batch_name in self.batches:
            return
        doc_hashes = hashed.select(
            F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash")
        )
        counts = doc_hashes.groupBy(F.unhex("hash").alias("line_hash")).agg(
            F.count("*").alias("n_documents")
        )
        for run in self.runs:
            already_frequent = self._read(run).where(
                F.col("n_documents") >= self.min_documents
            )
            counts = counts.join(
                already_frequent.hint("merge"), "line_hash", "left_anti"
            )
        runs = self._compacted([*self.runs, self._write(counts, level=0)])
        batches = [*self.batches, batch_name]
        with self._output.publish(
            min_documents=self.min_documents, n_buckets=self.n_buckets
        ) as version:
            version.facts |= {"runs": list(map(asdict, runs)), "batches": batches}
        self.runs, self.batches = runs, batches

    def frequent_lines(self) -> DataFrame:
        """Return the ``line_hash`` of each line found in at least ``min_documents`` documents across all batches."""
        return (
            self._merged(self.runs)
            .where(F.col("n_documents") >= self.min_documents)
            .select("line_hash")
        )

    def _compacted(self, runs: list[SortedRun]) -> list[SortedRun]:
        level = 0
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self._fan_in
        ):
            level += 1
            runs = [
                *(run for run in runs if run not in level_runs),
                self._write(self._merged(level_runs), level),
            ]
        return runs

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        """Merge the newest, smallest runs first, since only the intermediate result is shuffled between joins."""
        return (
            reduce(_merge_runs, map(self._read, runs[::-1]))
            if runs
            else create_small_table(self._spark, [], RUN_SCHEMA)
        )

    def _location(self, run: SortedRun) -> str:
        return f"{self._output.path}/runs/{run.name}"

    def _write(self, counts: DataFrame, level: int) -> SortedRun:
        run = SortedRun(f"line_run_{uuid.uuid4().hex}", level)
        writer = counts.repartition(self.n_buckets, "line_hash").write
        writer.bucketBy(self.n_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(run.name, "parquet", path=self._location(run))
        self._spark.sql(f"DROP TABLE {run.name}")
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run through a short-lived external table, since Spark only gets bucket metadata from the catalog."""
        table_name = working_name("line_run")
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION ?",
            [self._location(run)],
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _document_key() -> Column:
    """Build a join key that distinguishes rows with the same id and spreads duplicate texts across tasks."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _hash_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        _document_key().alias("document"), line_hashes("text").alias("hashes")
    )


def _remove_frequent_lines(
    documents: DataFrame, hashed: DataFrame, index: LineIndex
) -> DataFrame:
    key_col, dropped_col, lines_col = map(
        working_name, ("document", "dropped", "lines")
    )
    positions = hashed.select(
        F.col("document").alias(key_col),
        F.posexplode("hashes").alias("position", "hash"),
    )
    positions = positions.where("hash IS NOT NULL").select(
        key_col, "position", F.unhex("hash").alias("line_hash")
    )
    frequent = join_lookup(positions, index.frequent_lines(), "line_hash", "left_semi")
    dropped_positions = frequent.groupBy(key_col).agg(
        F.collect_set("position").alias(dropped_col)
    )

    # Force a sort-merge join: dropped_positions grows with the corpus, so it must not be broadcast.
    joined = documents.withColumn(key_col, _document_key()).join(
        materialize(dropped_positions).hint("merge"), key_col, "left"
    )
    with_lines = joined.withColumns(
        {
            lines_col: _lines(null_to_empty("text")),
            dropped_col: F.coalesce(dropped_col, F.array()),
        }
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    output_columns = {
        "text": F.array_join(
            F.transform(kept_positions, lambda position: F.col(lines_col)[position]),
            "\n",
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.size(dropped_col).cast("bigint"),
    }
    return with_lines.withColumns(output_columns).drop(key_col, dropped_col, lines_col)


def drop_frequent_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Remove the index's frequent lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Returns one row per input row, regardless of ``doc_id``. Null or empty text counts as one blank line and is returned
    as an empty string. Blank lines are always kept, and long texts are not truncated. Other columns are preserved;
    existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    return _remove_frequent_lines(
        documents, materialize(_hash_documents(documents)), index
    )


def dedup_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    n_batches: int = 4,
    count_copies: bool = True,
) -> DataFrame:
    """Index the corpus in batches, then remove frequent lines from every document as in ``drop_frequent_lines``.

    Each row counts as one document, including duplicates. If ``count_copies`` is false, identical texts count once, so
    a heavily duplicated text is not mistaken for boilerplate. A line counts once per document, and the
    ``min_documents`` threshold is inclusive. Batching does not affect the result, and empty input gives empty output.
    """
    spark = documents.sparkSession
    batch_key = "document" if count_copies else "document.text_hash"
    batched = _hash_documents(documents).withColumn(
        "batch", bucket(n_batches, batch_key)
    )
    batched.write.partitionBy("batch").parquet(path := new_scratch_path(spark))
    hashed = spark.read.schema(batched.schema).parquet(path)
    index = LineIndex(Workspace(spark), min_documents)
    for batch_id in range(n_batches):
        batch_df = hashed.where(F.col("batch") == batch_id)
        index.add_hashes(
            str(batch_id),
            (
                batch_df
                if count_copies
                else batch_df.select(batch_key, "hashes").distinct()
            ),
        )
    return _remove_frequent_lines(documents, hashed, index)
