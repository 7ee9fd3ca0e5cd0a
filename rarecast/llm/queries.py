"""Queries that run each corpus operator with production settings on a full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.boilerplate import drop_boilerplate
from rarecast.llm.language_id import fit_language_id_model, identify_language
from rarecast.llm.language_model import score_documents
from rarecast.llm.mixing import TargetMarginal, classify_topic, assign_mixture_sample
from rarecast.llm.near_duplicates import find_duplicate_classes
from rarecast.llm.piece_models import load_vocabulary
from rarecast.llm.pieces import encode_and_verify
from rarecast.llm.quality import BASE_RULES, assess_quality
from rarecast.llm.text import in_fold, split_words
from rarecast.llm.token_counts import count_tokens
from rarecast.llm.vector_search import nearest_by_inner_product
from rarecast.session import broadcast_bytes, checkpoint_to_parquet
from rarecast.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) == 1:
        size_row = docs.select(docs.metadataColumn("_metadata")["file_size"]).first()
        if size_row and size_row[0] <= broadcast_bytes(spark):
            return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def corpus_marginals(topic: Column) -> list[TargetMarginal]:
    """Return the training mixture targets, rebalancing source most, then language, then topic."""
    return [
        TargetMarginal(F.col("source"), exponent=0.5),
        TargetMarginal(F.col("lang"), exponent=0.7),
        TargetMarginal(topic, exponent=0.9),
    ]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and sample documents to match the source, language and topic targets."""
    features = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        classify_topic(F.col("text")).alias("topic"),
        F.size(split_words(F.col("text"))).cast("long").alias("n_tokens"),
    )
    features = checkpoint_to_parquet(features, "document-topics")
    mixture = assign_mixture_sample(
        features, corpus_marginals(F.col("topic")), F.col("n_tokens")
    )
    return mixture.select(*features.columns, "mixture.*")


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and failed rules for each document."""
    metrics = assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality.*"
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    )
    summary_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    detail_cols = metrics.drop(*summary_cols, "kept").columns
    return metrics.select(
        *summary_cols, base_failed.alias("base_failed"), "kept", *detail_cols
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur across a host's documents, using ``source`` as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    cleaned = drop_boilerplate(docs, F.col("source"))
    return cleaned.select("doc_id", "source", "line_counts.*", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, and flag the document to keep in each."""
    return find_duplicate_classes(read_documents(spark, data_dir)).drop("n_rows")


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    with_counts = count_tokens(
        read_documents(spark, data_dir), load_vocabulary(model_path)
    )
    return with_counts.select("doc_id", "n_tokens")


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document into SentencePiece ids and check that they decode back to its text."""
    encoded = encode_and_verify(
        read_documents(spark, data_dir), load_vocabulary(model_path)
    )
    return encoded.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent language model on six of seven folds and score all documents."""
    return score_documents(
        read_documents(spark, data_dir), in_fold(F.col("doc_id"), 2, 7)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language ID model on two of three folds and predict each document's language."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(F.col("doc_id"), 1, 3)
    predictions = identify_language(
        docs, fit_language_id_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(embeddings, F.col("vec_id") % 20 == 0, count=20)
