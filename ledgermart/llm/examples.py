"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ledgermart.llm.batches import sanitize_text

MAX_EXAMPLES = 20_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return up to `max_examples` rows of (doc_id, positive, text), sampled by a hash of doc_id.

    Labels with a null id or value are dropped. Rows are deduplicated by id: a document is positive
    if any of its labels is nonzero, and the lexicographically greatest text is kept.
    """
    sampled_labels_df = (
        labels.select("doc_id", (col(label_col).cast("int") != 0).alias("positive"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("positive").alias("positive"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "positive")
        .agg(sanitize_text(F.max("text")).alias("text"))
    )
