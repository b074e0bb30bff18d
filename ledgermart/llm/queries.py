"""Queries that run the corpus operators on a folder of Parquet tables with production settings.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url) and `embeddings` (vec_id, embedding). Documents marked
`held_out` are excluded from training, so they can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledgermart.llm.decontamination import find_leaks
from ledgermart.llm.encoding import get_tokenizer_path
from ledgermart.llm.languages import LanguageModel, fit_language_model
from ledgermart.llm.lattice import load_vocabulary
from ledgermart.llm.likelihood import score_documents
from ledgermart.llm.near_duplicates import find_duplicate_classes
from ledgermart.llm.neighbours import find_nearest_neighbours
from ledgermart.llm.packing import encode_pieces, pack_pieces
from ledgermart.llm.quality import fit_quality
from ledgermart.llm.token_counts import length_histogram
from ledgermart.llm.toxicity import ToxicityModel, fit_toxicity
from ledgermart.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

# Vocabulary files in the directory specified by TOKENIZER_DIR.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STRIDE = 100

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning inputs of a few MB (often one row group) across cores."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if 1 < docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def held_out(num_folds: int = 5) -> Column:
    """Flag documents in the first of `num_folds` folds, assigned by CRC-32 of the id string."""
    fold = crc32(col("doc_id").cast("string")) % num_folds
    return fold.eqNullSafe(0).alias("held_out")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model, excluding held-out documents."""
    return fit_language_model(docs.filter(~held_out()))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    return fit_toxicity(docs, labels.filter(~held_out()))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return find_duplicate_classes(read_documents(spark, folder))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and truncation cost per limit."""
    docs = read_documents(spark, folder)
    return length_histogram(docs, get_tokenizer_path(COUNTING_TOKENIZER))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and its per-language spans."""
    docs = read_documents(spark, folder)
    predictions = docs.select(
        "doc_id", train_language_model(docs).identify("text").alias("found")
    )
    language = col("found.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out(), language, "found.score", "found.spans"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items that occur in documents, with the match position and edit distance."""
    docs = read_documents(spark, folder)
    return find_leaks(docs, read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_documents(spark, folder)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return _classify_documents(docs, model.score("text"), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into training sequences, returning their positions and checksums."""
    docs = read_documents(spark, folder)
    pieces = encode_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_documents(spark, folder)
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return _classify_documents(docs, model.score("text"), TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by the rules or a model trained on them."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each query vector among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under the subword and word-count models."""
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_VOCABULARY))
    scores = score_documents(read_documents(spark, folder), ~held_out(10), vocabulary)
    return scores.select("doc_id", held_out(10), *scores.columns[1:])


QUERIES = (
    near_duplicate_classes,
    token_length_histogram,
    document_languages,
    benchmark_leaks,
    quality_scores,
    packed_pieces,
    toxicity_scores,
    url_verdicts,
    embedding_neighbours,
    document_likelihoods,
)


def _classify_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_docs = docs.select("doc_id", held_out(), score.alias("score"))
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))
