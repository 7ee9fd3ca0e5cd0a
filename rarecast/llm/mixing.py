"""Sample a corpus to match target token shares using iterative proportional fitting (raking)."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.frames import left_join_lookup, fits_broadcast, unique_column_names
from rarecast.llm.text import let, seeded_uniform
from rarecast.session import checkpoint_to_parquet

log = logging.getLogger(__name__)

# Keywords used to infer topics for corpora that have no topic labels.
TOPIC_KEYWORDS = {
    "commerce": ("buy", "card", "order", "payment", "price", "sale", "shipping"),
    "computing": (
        "api",
        "code",
        "key",
        "password",
        "secret",
        "server",
        "software",
        "token",
    ),
    "contact": ("address", "call", "contact", "email", "mail", "phone"),
    "law": ("contract", "copyright", "court", "law", "license", "licensed", "rights"),
    "science": ("data", "experiment", "hypothesis", "research", "study", "theorem"),
}
# Search grid for the sampling scale: steps of 2% from 1 down to 1e-6.
SCALE_STEP, SCALE_STEPS = 0.98, 685


@dataclass(frozen=True)
class TargetMarginal:
    """Target distribution of tokens over the values of one column.

    ``weights`` gives each value's relative share; omitted values get zero. If it is not set, a
    value's share is proportional to its token count raised to ``exponent``: 1 preserves the
    corpus distribution, and 0 makes it uniform.
    """

    value: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def wanted(self, level: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("Target weights must be finite and not negative")
        weight_expr = F.when(F.lit(False), 0.0)
        for value, weight in self.weights.items():
            weight_expr = weight_expr.when(
                level.eqNullSafe(F.lit(value).cast("string")), float(weight)
            )
        return weight_expr.otherwise(0.0)


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most distinct keyword matches, or ``general`` if none match.

    Ties go to the first topic.
    """

    def select_topic(matched_words: Column) -> Column:
        match_counts = [
            F.size(F.array_intersect(matched_words, F.lit(list(words))))
            for words in keywords.values()
        ]
        scores = F.array(F.lit(0), *match_counts)
        best_position = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.element_at(F.lit(["general", *keywords]), best_position)

    all_keywords = F.lit(
        sorted({word for words in keywords.values() for word in words})
    )
    terms = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return let(F.array_intersect(terms, all_keywords), select_topic)


def assign_mixture_sample(
    docs: DataFrame,
    marginals: Sequence[TargetMarginal],
    tokens: Column,
    token_budget: int | None = None,
    max_shortfall: float = 0.005,
    tolerance: float = 1e-4,
    max_sweeps: int = 25,
    seed: int = 42,
    key: str = "doc_id",
    report: str = "mixture",
) -> DataFrame:
    """Add a ``report`` struct column with each row's raked weight, probability and sampled flag.

    Token counts are summed per cell (combination of marginal values), and only that aggregate is
    raked. The weight is the cell's fitted share divided by its observed share. The probability is
    the weight times a global scale, capped at 1. The scale is the largest at which the shortfall
    from exhausted cells is at most ``max_shortfall`` of the requested tokens and the expected
    sample fits ``token_budget``. Sampling uses a hash of ``key`` and ``seed``.

    Null is treated as a regular value. Weights of values absent from the corpus are redistributed
    among the rest. If the targets are incompatible, a warning is logged after ``max_sweeps`` and
    the first marginal takes priority. Rows with a null or zero token count, such as empty texts,
    have weight 0; long texts count in full. Rows with the same key, including null, are all
    counted and share one random draw. Empty input gives empty output. Other columns pass through,
    but an existing ``report`` column is replaced.
    """
    cell_col, weight_col = unique_column_names(docs, "_cell", "_weight")
    values = [
        marginal.value.cast("string").alias(f"value_{n}")
        for n, marginal in enumerate(marginals)
    ]
    keyed_df = docs.withColumn(cell_col, F.struct(*values))
    cells_df = (
        keyed_df.groupBy(F.col(cell_col).alias("cell"))
        .agg(F.sum(F.greatest(tokens, F.lit(0))).cast("double").alias("tokens"))
        .filter(F.col("tokens") > 0)
    )
    cells_df = checkpoint_to_parquet(cells_df, "mixture-cells")
    total_tokens = cells_df.agg(F.sum("tokens")).first()[0] or 1.0
    can_broadcast = fits_broadcast(cells_df, F.octet_length(F.to_json("cell")) + 64)
    weights_df = _rake(
        cells_df, marginals, can_broadcast, tolerance, max_sweeps
    ).withColumn("weight", F.col("share") * total_tokens / F.col("tokens"))
    scale = _max_sampling_scale(weights_df, max_shortfall)
    if token_budget is not None:
        scale = min(scale, token_budget / total_tokens)

    lookup_df = weights_df.select("cell", "weight").toDF(cell_col, weight_col)
    row_weight = F.coalesce(F.when(tokens > 0, F.col(weight_col)), F.lit(0.0))

    def build_report(weight: Column) -> Column:
        probability = F.least(weight * scale, F.lit(1.0))
        sampled = seeded_uniform(quoted_col(key), seed) < probability
        return F.struct(
            weight.alias("weight"),
            probability.alias("probability"),
            sampled.alias("sampled"),
        )

    passthrough_cols = [quoted_col(name) for name in docs.drop(report).columns]
    joined_df = left_join_lookup(
        keyed_df, lookup_df, cell_col, quoted_col(key), can_broadcast
    )
    return joined_df.select(
        *passthrough_cols, let(row_weight, build_report).alias(report)
    )


def _rake(
    cells_df: DataFrame,
    marginals: Sequence[TargetMarginal],
    can_broadcast: bool,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit each cell's ``share`` by rescaling to each marginal in turn until convergence."""

    def get_level(idx: int) -> Column:
        return F.struct(F.col("cell")[f"value_{idx}"].alias("value"))

    def join_totals(df: DataFrame, idx: int, totals_df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("level", get_level(idx))
        return left_join_lookup(
            keyed_df, totals_df, "level", F.col("cell"), can_broadcast
        )

    for idx, marginal in enumerate(marginals):
        cells_df = cells_df.filter(
            marginal.wanted(get_level(idx)["value"], F.col("tokens")) > 0
        )
    # Coalesce to one partition to avoid shuffles when the table is small enough to broadcast.
    maybe_coalesce = (lambda df: df.coalesce(1)) if can_broadcast else (lambda df: df)
    cells_df = maybe_coalesce(cells_df)

    fitted_df = cells_df.withColumn("share", F.col("tokens"))
    for idx, marginal in enumerate(marginals):
        observed_df = cells_df.groupBy(get_level(idx).alias("level")).agg(
            F.sum("tokens").alias("tokens")
        )
        target_weight = marginal.wanted(F.col("level.value"), F.col("tokens"))
        target_share = target_weight / (
            observed_df.agg(F.sum(target_weight)).first()[0] or 1.0
        )
        targets_df = observed_df.select("level", target_share.alias(f"target_{idx}"))
        fitted_df = join_totals(fitted_df, idx, targets_df).drop("level")

    for _ in range(max_sweeps):
        fitted_df = fitted_df.withColumn("gap", F.lit(0.0))
        for idx in reversed(range(len(marginals))):
            totals_df = fitted_df.groupBy(get_level(idx).alias("level")).agg(
                F.sum("share").alias("now")
            )
            factor = F.col(f"target_{idx}") / F.col("now")
            updates = {
                "share": F.col("share") * factor,
                "gap": F.greatest("gap", F.abs(factor - 1)),
            }
            fitted_df = (
                join_totals(fitted_df, idx, totals_df)
                .withColumns(updates)
                .drop("level", "now")
            )
        fitted_df = maybe_coalesce(checkpoint_to_parquet(fitted_df, "mixture-sweep"))
        max_gap = fitted_df.agg(F.max("gap")).first()[0] or 0.0
        if max_gap <= tolerance:
            return fitted_df
    log.warning("The mixture's marginals were not all met after %d sweeps", max_sweeps)
    return fitted_df


def _max_sampling_scale(weights_df: DataFrame, max_shortfall: float) -> float:
    """Return the largest scale where capping probabilities at 1 loses at most ``max_shortfall``."""
    scales = F.transform(
        F.sequence(F.lit(0), F.lit(SCALE_STEPS)), lambda n: F.pow(SCALE_STEP, n)
    )
    cell_shortfall = F.col("share") * (
        1 - 1 / F.greatest(F.col("scale") * F.col("weight"), F.lit(1.0))
    )
    shortfalls_df = (
        weights_df.withColumn("scale", F.explode(scales))
        .groupBy("scale")
        .agg(
            F.sum(cell_shortfall).alias("shortfall"), F.max("weight").alias("heaviest")
        )
    )
    max_feasible_scale = F.max(
        F.when(F.col("shortfall") <= max_shortfall, F.col("scale"))
    )
    return (
        shortfalls_df.agg(
            F.greatest(max_feasible_scale, 1 / F.max("heaviest"))
        ).first()[0]
        or 0.0
    )
