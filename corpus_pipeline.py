"""Pipeline that turns raw documents into a cleaned, tokenized training corpus.

Each stage consumes the full output of the previous one. All but the last return the five columns of ``documents``;
extra input columns are dropped. Nulls in columns other than ``text`` are preserved, texts are never truncated,
and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.decontamination import drop_contaminated
from matinee.llm.jobs import QUALITY_FOLD, benchmark_items, training_examples
from matinee.llm.line_dedup import dedup_lines
from matinee.llm.near_dedup import drop_near_duplicates
from matinee.llm.quality import fit_quality_model
from matinee.llm.sentence_pieces import PieceModel, tokenize
from matinee.llm.tables import CORPUS_TABLES, read_corpus_table
from matinee.schemas import conform_to_schema
from matinee.sources.outputs import Workspace
from matinee.sources.scratch import temporary_scratch

DOCUMENTS = CORPUS_TABLES["documents"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts are always rejected. Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(training_examples(spark, sf_dir, "quality", QUALITY_FOLD))
    return model.accepted(conform_to_schema(docs, DOCUMENTS))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten distinct texts, and drop documents left blank as a result.

    Duplicate texts count once and are all kept for the next stage to deduplicate. Null texts become empty strings.
    """
    cleaned = dedup_lines(conform_to_schema(docs, DOCUMENTS), count_copies=False)
    cleaned = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return conform_to_schema(
        cleaned.withColumn("n_chars", F.length("text").cast("bigint")), DOCUMENTS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts without words are all kept."""
    return drop_near_duplicates(conform_to_schema(docs, DOCUMENTS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        conform_to_schema(docs, DOCUMENTS), benchmark_items(spark, sf_dir)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus checksums of the ids and of the decoded text.

    Null texts are treated as empty, and duplicate rows are encoded identically.
    """
    tokenized = tokenize(conform_to_schema(docs, DOCUMENTS), PieceModel.load())
    decoded_sha256 = F.sha2("decoded_text", 256).alias("decoded_sha256")
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "ids_sha256",
        decoded_sha256,
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode_tokens),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> list[int]:
    """Return a fingerprint of the input tables based on file paths, sizes and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = files.load(
        [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")]
    )
    return list(
        files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, publishing each result as Parquet for the next stage.

    Stage outputs already in ``output_dir`` are reused if their input is unchanged, so an interrupted run can resume.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    source = output_dir and _input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        version = workspace.output(name).latest()
        if version is None or version.facts.get("source") != source:
            with temporary_scratch(spark), workspace.output(name).publish(
                source=source
            ) as version:
                output_df = version.write(stage(spark, docs, sf_dir))
                version.facts["columns"] = output_df.schema.toDDL()
        docs = version.read(version.facts["columns"])
        source = version.name
    return docs
