"""From raw documents to a tokenised training mixture, in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Its result is checkpointed to Parquet on shared storage, so losing an executor reruns no stage.

    python corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.boilerplate import drop_boilerplate
from rarecast.llm.frames import unique_column_names
from rarecast.llm.mixing import classify_topic, assign_mixture_sample
from rarecast.llm.near_duplicates import drop_near_duplicates
from rarecast.llm.piece_models import load_vocabulary
from rarecast.llm.pieces import encode_and_verify
from rarecast.llm.quality import filter_by_quality
from rarecast.llm.queries import corpus_marginals, read_documents
from rarecast.llm.text import has_word, split_words
from rarecast.session import build_session, checkpoint_to_parquet
from rarecast.sources.outputs import publish


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    A document is dropped only if this removes all its words. Null and empty texts pass through.
    """
    (report_col,) = unique_column_names(docs, "line_counts")
    cleaned_df = drop_boilerplate(docs, F.col("source"), report=report_col)
    filtered_df = cleaned_df.filter(
        (F.col(report_col)["n_dropped"] == 0) | has_word(F.col("text"))
    )
    return filtered_df.drop(report_col).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    All null texts are kept. Empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def sample_source_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents so that word counts meet the source, language and topic targets.

    Null and empty texts are never sampled. A null source or language is its own category.
    """
    (report_col,) = unique_column_names(docs, "mixture")
    marginals = corpus_marginals(classify_topic(F.col("text")))
    mixture_df = assign_mixture_sample(
        docs, marginals, F.size(split_words(F.col("text"))), report=report_col
    )
    return mixture_df.filter(F.col(report_col)["sampled"]).drop(report_col)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece token ids and flag whether they round-trip.

    Null text yields null ids, and empty text yields an empty array.
    """
    return encode_and_verify(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", sample_source_mixture),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, sample and tokenise the ``documents`` table in a data directory.

    Every stage accepts an empty table and passes through the columns it does not use.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the table documents")
    parser.add_argument("out_dir", help="the folder to write the encoded corpus to")
    given = parser.parse_args()
    publish(run(build_session(), given.data_dir), f"{given.out_dir}/encoded_corpus")
