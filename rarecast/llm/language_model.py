"""Score documents with a GRU language model trained on the same corpus.

Texts are tokenised into words, with A-Z lower-cased, followed by an end token. The most frequent
tokens each get a network symbol. All other tokens share one symbol per suffix bucket and receive
(count + 1) / (bucket total) of its probability, so every word has a nonzero probability.

1. Count every training token.
2. Checkpoint each text as symbols, so the raw texts are scanned only twice.
3. Train for one epoch, split into a few phases. In each phase, tasks train local replicas of the
   weights on equal shards of the texts, and Spark averages the replicas.
4. Score every text. Rare token counts are joined in because they would not fit in a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.frames import MAX_TASKS, use_small_batches
from rarecast.llm.kernels.recurrent import GruNetwork, TrainingConfig
from rarecast.llm.kernels.tokens import (
    END_TOKEN,
    NUM_SUFFIX_BUCKETS,
    FrequentTokens,
    count_batches,
    encode_texts,
    unpack_symbols,
)
from rarecast.session import checkpoint_to_parquet

# Longer tokens are joined like rare ones, which bounds the size of the lookup sent to every task.
MAX_FREQUENT_TOKEN_BYTES = 48
# Tokens below this count have too few examples for the network to learn a dedicated symbol.
MIN_SYMBOL_COUNT = 8
# Maximum number of model replicas averaged by a single task.
AVERAGING_FAN_IN = 32


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and distributed training settings."""

    training: TrainingConfig = TrainingConfig()
    token_symbols: int = 4096
    classes: int = 48
    frequent_tokens: int = 200_000
    phases: int = 4
    tokens_per_task: int = 2_000_000

    def __post_init__(self):
        if not 0 < self.token_symbols < (1 << 16) - NUM_SUFFIX_BUCKETS:
            raise ValueError("Symbols are stored in 16 bits")


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
    text_col: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Returns ``key``, held_out, n_tokens, n_known (tokens seen in training), train_tokens, and two
    log10 probabilities of the full text: base_score, from an add-one smoothed unigram model, and
    score, from the network. The model depends on the rows and ``config``, not on partitioning.

    A null or empty text contains only the end token, and long texts are not truncated. A null
    ``held_out`` is treated as false. Rows with null or duplicate keys are all counted and scored.
    With no training rows, the base score is 0 and all symbols are equally likely. Empty input
    gives empty output, and other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    texts_df = docs.select(
        quoted_col(key).alias("key"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        quoted_col(text_col).cast("string").alias("text"),
    )
    counts_df = checkpoint_to_parquet(
        _count_tokens(texts_df.filter(~F.col("held_out"))), "token-counts"
    )
    total_tokens, vocab_size, frequent_tokens, symbol_counts = _summarise_token_counts(
        counts_df, config
    )
    encoded_df = checkpoint_to_parquet(
        _encoded(texts_df, frequent_tokens, config), "symbols", "phase"
    )

    network = GruNetwork.initial(
        _class_bounds(symbol_counts, config.classes), symbol_counts, config.training
    )
    for phase in range(config.phases):
        network = _train_phase(
            network,
            encoded_df.filter(F.col("phase") == phase),
            phase,
            total_tokens,
            config,
        )

    scored_df = _score_symbols(encoded_df, network).join(
        _aggregate_rare_tokens(encoded_df, counts_df), "row", "left"
    )
    rare_log_counts = F.coalesce("rare_logs", F.lit(0.0))
    log_denominator = F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
    # The end token is always in the frequent token lookup, even with no training data.
    n_known = (
        F.col("n_tokens") - F.coalesce("n_unknown", F.lit(0))
        if total_tokens
        else F.lit(0)
    )
    return scored_df.select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        n_known.cast("long").alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_log_counts - log_denominator).alias("base_score"),
        (F.col("log_symbols") + F.col("log_shares") + rare_log_counts).alias("score"),
    )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    partial_counts_df = texts_df.select("text").mapInArrow(
        count_batches, "token string, ending int, count long"
    )
    return partial_counts_df.groupBy("token", "ending").agg(
        F.sum("count").alias("count")
    )


def _summarise_token_counts(
    counts_df: DataFrame, config: LanguageModelConfig
) -> tuple[int, int, FrequentTokens, np.ndarray]:
    """Return the token total, vocabulary size, frequent tokens and add-one symbol counts."""
    # The histogram has at most 8 * 64 bins per suffix bucket, regardless of corpus size.
    count_bin = F.floor(8 * F.log2("count")).alias("level")
    histogram = (
        counts_df.groupBy(count_bin, "ending")
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    bins, bin_suffixes, distinct_counts, token_counts = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    distinct_at_or_above = np.bincount(bins, distinct_counts)[::-1].cumsum()[::-1]
    min_bin = int(np.count_nonzero(distinct_at_or_above > config.frequent_tokens))
    is_short = F.octet_length("token") <= MAX_FREQUENT_TOKEN_BYTES
    top_tokens = counts_df.filter(
        (count_bin >= min_bin) & is_short | (F.col("token") == END_TOKEN)
    ).toArrow()
    if not top_tokens.num_rows:
        top_tokens = pa.table({"token": [END_TOKEN], "ending": [0], "count": [0]})
        bin_suffixes, distinct_counts, token_counts = np.array([[0], [1], [0]])
    top_tokens = top_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()

    smoothed_counts = top_tokens["count"].to_numpy() + 1.0
    top_suffixes = top_tokens["ending"].to_numpy()
    num_dedicated = min(
        config.token_symbols, int(np.count_nonzero(smoothed_counts > MIN_SYMBOL_COUNT))
    )
    # Each suffix bucket reserves one pseudocount for tokens not seen in training.
    suffix_counts = 1.0 + np.bincount(
        bin_suffixes, token_counts + distinct_counts, NUM_SUFFIX_BUCKETS
    )
    suffix_counts -= np.bincount(
        top_suffixes[:num_dedicated],
        smoothed_counts[:num_dedicated],
        NUM_SUFFIX_BUCKETS,
    )
    symbol_counts = np.concatenate([smoothed_counts[:num_dedicated], suffix_counts])
    order = np.argsort(-symbol_counts, kind="stable")
    symbols = order.argsort()
    symbol_indices = np.concatenate(
        [np.arange(num_dedicated), num_dedicated + top_suffixes[num_dedicated:]]
    )
    frequent_tokens = FrequentTokens(
        top_tokens["token"].chunk(0).cast(pa.string()),
        symbols[symbol_indices],
        np.log10(smoothed_counts),
        np.log10(smoothed_counts / symbol_counts[symbol_indices]),
        symbols[num_dedicated:],
        np.log10(suffix_counts),
    )
    total_tokens = int(token_counts.sum())
    return (
        total_tokens,
        int(distinct_counts.sum()) if total_tokens else 0,
        frequent_tokens,
        symbol_counts[order],
    )


def _class_bounds(symbol_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Return boundaries that split the symbols into classes of equal total square-root frequency.

    This puts frequent symbols in small classes, which are cheaper to evaluate.
    """
    cumulative = np.sqrt(symbol_counts).cumsum()
    splits = cumulative.searchsorted(
        np.linspace(0, cumulative[-1], num_classes, endpoint=False), "right"
    )
    return np.unique([0, *splits, len(symbol_counts)])


def _encoded(
    texts_df: DataFrame, frequent_tokens: FrequentTokens, config: LanguageModelConfig
) -> DataFrame:
    def encode(batch: pa.Array) -> pa.Array:
        return encode_texts(frequent_tokens, batch)

    schema = "symbols binary, log_counts double, log_shares double, rare array<string>"
    row_hash = F.xxhash64(F.lit(config.training.seed), "key", "text")
    encoded_df = texts_df.withColumns(
        {"draw": row_hash, "coded": F.arrow_udf(encode, schema)("text")}
    )
    phase = F.when(F.col("held_out"), -1).otherwise(
        F.pmod("draw", F.lit(config.phases))
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return encoded_df.select(
        row_id, "key", "held_out", "draw", "coded.*", phase.cast("int").alias("phase")
    )


def _train_phase(
    network: GruNetwork,
    phase_df: DataFrame,
    phase: int,
    total_tokens: int,
    config: LanguageModelConfig,
) -> GruNetwork:
    """Run one phase of local training followed by parameter averaging.

    The learning rate decays to a tenth of its initial value over all phases.
    """
    bounds = network.bounds
    initial_weights = network.flat
    train_config = config.training
    learning_rates = train_config.learning_rate * (
        1 - 0.9 * np.array([phase, phase + 1]) / config.phases
    )

    def serialise_replica(
        table: pa.Table, weights: np.ndarray, num_tokens: int
    ) -> pa.Table:
        group_id = table["task"][0].as_py() // AVERAGING_FAN_IN
        return pa.table(
            {"task": [group_id], "tokens": [num_tokens], "weights": [weights.tobytes()]}
        )

    def train_replica(table: pa.Table) -> pa.Table:
        symbols, lengths = unpack_symbols(table.sort_by("draw")["symbols"])
        replica = GruNetwork(bounds, train_config.hidden, initial_weights.copy())
        replica.train(symbols, lengths, train_config, tuple(learning_rates))
        return serialise_replica(table, replica.flat, len(symbols))

    def average_replicas(table: pa.Table) -> pa.Table:
        table = table.sort_by("weights")
        replicas = [
            np.frombuffer(raw, np.float32) for raw in table["weights"].to_pylist()
        ]
        token_counts = table["tokens"].to_pylist()
        mean = sum(
            weights * np.float64(count / sum(token_counts))
            for weights, count in zip(replicas, token_counts)
        )
        return serialise_replica(table, mean.astype(np.float32), sum(token_counts))

    num_tasks = max(math.ceil(total_tokens / config.phases / config.tokens_per_task), 1)
    schema = "task long, tokens long, weights binary"
    task_id = F.pmod(F.xxhash64("draw"), F.lit(num_tasks)).cast("int").alias("task")
    # Training is compute-heavy relative to its input size, so give each shard its own partition.
    sharded_df = phase_df.select(task_id, "draw", "symbols").repartitionById(
        min(num_tasks, MAX_TASKS), "task"
    )
    replicas_df = sharded_df.groupBy("task").applyInArrow(train_replica, schema)
    while num_tasks > 1:
        replicas_df = replicas_df.groupBy("task").applyInArrow(average_replicas, schema)
        num_tasks = math.ceil(num_tasks / AVERAGING_FAN_IN)
    for row in replicas_df.collect():
        return GruNetwork(
            bounds, train_config.hidden, np.frombuffer(row["weights"], np.float32)
        )
    return network


def _score_symbols(encoded_df: DataFrame, network: GruNetwork) -> DataFrame:
    network_args = network.bounds, network.hidden, network.flat

    def score_batch(packed: pa.Array) -> pa.Array:
        return pa.array(
            GruNetwork(*network_args).log_likelihoods(*unpack_symbols(packed))
            / math.log(10)
        )

    return encoded_df.withColumns(
        {
            "n_tokens": (F.octet_length("symbols") / 2).cast("long"),
            "log_symbols": F.arrow_udf(score_batch, "double")("symbols"),
        }
    )


def _aggregate_rare_tokens(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """For each row with rare tokens, sum their log10(count + 1) and count the unknown ones.

    Tokens that are frequent in training never reach this join. Spark's skew join optimisation
    handles any remaining hot keys.
    """
    rare_df = encoded_df.select("row", F.explode("rare").alias("token"))
    return (
        rare_df.join(counts_df.select("token", "count"), "token", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            F.count_if(F.col("count").isNull()).alias("n_unknown"),
        )
    )
