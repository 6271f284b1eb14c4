"""Sample labelled texts for classifier training and define the held-out fold."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import null_to_empty

MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class HeldOutFold:
    """The documents whose id, as a string, has a CRC-32 of ``remainder`` modulo ``n_folds``. Null ids are in no fold."""

    n_folds: int
    remainder: int

    def contains(self, id_col: str = "doc_id") -> Column:
        return (F.crc32(F.col(id_col).cast("string")) % self.n_folds).eqNullSafe(
            self.remainder
        )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` labelled documents, sampled by a hash of the id.

    The limit allows the labels to be broadcast, which avoids shuffling the corpus. Labels other than 0 and 1 are
    ignored, as are documents with conflicting labels. Examples are deduplicated so that one frequently repeated
    document cannot dominate the model.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.select(
        null_to_empty("text").alias("text"), F.col("label").cast("int")
    ).distinct()
