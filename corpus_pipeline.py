"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the `labels` and
`benchmark` tables. The four filter stages preserve the input schema regardless of column names,
and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.llm.decontamination import drop_contaminated
from ledgermart.llm.encoding import get_tokenizer_path
from ledgermart.llm.languages import filter_by_language_share
from ledgermart.llm.near_duplicates import drop_duplicates
from ledgermart.llm.packing import encode_pieces, pack_pieces
from ledgermart.llm.queries import (
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    train_language_model,
    read_documents,
    read_table,
    train_toxicity_model,
)
from ledgermart.llm.toxicity import drop_toxic
from ledgermart.sinks.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty texts and duplicate rows are retained."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or with less than half of their text in known languages.

    The model is trained on rows with a `lang` label and applied to all rows, labelled or not.
    If there is no training data, the input is returned unchanged.
    """
    model = train_language_model(docs)
    return filter_by_language_share(docs, model) if model.is_trained else docs


def remove_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest doc_id in each group."""
    return drop_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, sequence and offset within it."""
    return pack_pieces(encode_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
