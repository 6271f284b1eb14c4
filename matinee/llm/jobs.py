"""Jobs that run each corpus operator on its full input table, as functions of ``(spark, tables_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.chat_windows import WindowBudget, format_windows
from matinee.llm.columns import utf8
from matinee.llm.decontamination import find_contamination, split_questions_and_answers
from matinee.llm.examples import MAX_EXAMPLES, HeldOutFold, sample_labelled_texts
from matinee.llm.fingerprints import with_fingerprints
from matinee.llm.language_id import identify_languages
from matinee.llm.language_model import fit_language_model
from matinee.llm.line_dedup import dedup_lines
from matinee.llm.near_dedup import NearDuplicateConfig, near_duplicate_groups
from matinee.llm.quality import fit_quality_model
from matinee.llm.sentence_pieces import PieceModel, tokenize
from matinee.llm.sharding import assign_shards
from matinee.llm.source_divergence import audit_sources
from matinee.llm.spelling_variants import count_words, group_variants
from matinee.llm.substring_dedup import remove_repeated_spans
from matinee.llm.tables import read_corpus_table
from matinee.llm.toxicity import fit_toxicity_model
from matinee.sources.scratch import materialize

N_SHARDS = 24
ID_BYTES = 8
QUALITY_FOLD = HeldOutFold(n_folds=4, remainder=2)
TOXICITY_FOLD = HeldOutFold(n_folds=5, remainder=0)


def training_examples(
    spark: SparkSession,
    tables_dir: str,
    label: str,
    fold: HeldOutFold,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, excluding the held-out fold."""
    labels = read_corpus_table(spark, tables_dir, "labels").where(~fold.contains())
    return sample_labelled_texts(
        read_corpus_table(spark, tables_dir, "documents"), labels, label, max_examples
    )


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the benchmark items and split each into question and answer."""
    return split_questions_and_answers(
        read_corpus_table(spark, tables_dir, "benchmark")
    )


def training_windows(
    spark: SparkSession, tables_dir: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format each conversation as training windows with loss masks."""
    return format_windows(read_corpus_table(spark, tables_dir, "conversations"), budget)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the similarity digest of each document."""
    return with_fingerprints(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, if any, and the extent of the overlap."""
    documents = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "text"
    )
    return find_contamination(documents, benchmark_items(spark, tables_dir)).drop(
        "text"
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the number of boilerplate lines removed from each document and a checksum of the remaining text."""
    cleaned = dedup_lines(read_corpus_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def shard_manifest(
    spark: SparkSession, tables_dir: str, n_shards: int = N_SHARDS, seed: int = 0
) -> DataFrame:
    """List each document's shard, slot, stored size and checksum.

    ``law`` names the balancing criterion, which is row count. Changing the number of shards reassigns all rows, so
    ``grown_shard`` is always null.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    size = F.length(utf8("text")).cast("bigint") + ID_BYTES
    entries = materialize(
        documents.select(
            "doc_id", size.alias("size"), F.crc32(utf8("text")).alias("text_crc32")
        )
    )
    sharded = assign_shards(entries, n_shards, seed=seed)
    return sharded.selectExpr(
        *entries.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard"
    )


def toxicity_scores(
    spark: SparkSession, tables_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document for toxicity, using a lexicon trained without the held-out fold."""
    model = fit_toxicity_model(
        training_examples(spark, tables_dir, "toxic", TOXICITY_FOLD, max_examples)
    )
    scored = model.classify(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return scored.select(
        "doc_id",
        TOXICITY_FOLD.contains().alias("held_out"),
        "score",
        "predicted",
        "n_matches",
    )


def near_duplicate_report(
    spark: SparkSession, tables_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicate_groups(
        read_corpus_table(spark, tables_dir, "documents"),
        NearDuplicateConfig(threshold),
    )


def token_report(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's token count, with checksums of its token ids and decoded text."""
    documents = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "text"
    )
    tokenized = tokenize(documents, PieceModel.load(model_path))
    return tokenized.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_scores(
    spark: SparkSession, tables_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document for quality, using a model trained without the held-out fold."""
    model = fit_quality_model(
        training_examples(spark, tables_dir, "quality", QUALITY_FOLD, max_examples)
    )
    scored = model.classify(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return scored.select(
        "doc_id", QUALITY_FOLD.contains().alias("held_out"), "score", "predicted"
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on all documents."""
    model = fit_language_model(read_corpus_table(spark, tables_dir, "documents"))
    return identify_languages(read_corpus_table(spark, tables_dir, "pages"), model)


def source_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each source's divergence from other sources in its language, and its most overrepresented terms."""
    return audit_sources(read_corpus_table(spark, tables_dir, "documents"))


def repeated_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per document the number of words removed as repeats of earlier documents and a checksum of the rest."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def spelling_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each sufficiently long word in the documents to the more frequent spelling it is a variant of."""
    return group_variants(
        count_words(read_corpus_table(spark, tables_dir, "documents"))
    )
