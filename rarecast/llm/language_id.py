"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear SVMs on character n-grams. Each second-stage SVM is
trained on only two related languages, so it learns the features that distinguish them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.functions.frames import bounded_collect, create_local_df, quoted_col
from rarecast.llm.frames import use_small_batches
from rarecast.llm.kernels.svm import (
    NUM_FEATURES,
    OneVsOneClassifier,
    features,
    fit_svm,
    predict,
)
from rarecast.llm.text import seeded_uniform
from rarecast.session import checkpoint_to_parquet

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
MAX_LANGUAGES, MAX_MACHINES = 1000, 4000


@dataclass(frozen=True)
class LanguageIdModel:
    families: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]


def fit_language_id_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 4.0,
    seed: int = 42,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdModel:
    """Fit a language classifier on at most ``rows_per_language`` labelled texts per language.

    Sampling uses a hash of the text, so duplicates count once and the result is independent of
    partitioning. Each SVM is fitted in its own task, on up to roughly ``rows_per_language`` rows
    per class. Rows with a null label or no letters are ignored.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    labelled_df = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        quoted_col(text_col).cast("string").alias("text"),
    ).filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    sample_df = checkpoint_to_parquet(
        _sample_per_language(labelled_df, rows_per_language, seed), "language-sample"
    )

    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family: dict[str, list[str]] = {}
    for (code,) in sorted(sample_df.select("lang").distinct().collect()):
        langs_by_family.setdefault(family_by_lang.get(code, f"only {code}"), []).append(
            code
        )
    class_maps = [
        langs_by_family,
        *({code: [code] for code in codes} for codes in langs_by_family.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > MAX_MACHINES:
        raise ValueError(
            f"These languages need {len(class_pairs)} machines; group them into families"
        )
    weights = iter(_fit_pairwise_svms(sample_df, class_pairs, rows_per_language, cost))

    def build_classifier(class_map: dict[str, list[str]]) -> OneVsOneClassifier:
        pairs = list(combinations(range(len(class_map)), 2))
        pair_weights = np.array([next(weights) for _ in pairs]).reshape(
            -1, NUM_FEATURES
        )
        return OneVsOneClassifier(list(class_map), np.array(pairs), pair_weights)

    family_classifier, *lang_classifiers = map(build_classifier, class_maps)
    return LanguageIdModel(
        family_classifier, dict(zip(langs_by_family, lang_classifiers))
    )


def identify_language(
    docs: DataFrame, model: LanguageIdModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``language`` struct column (lang, score), predicted from the full text alone.

    The score is in [0, 1] and increases with the margins of both stages; it is not a calibrated
    probability. A null text, a text with no letters, or a model with no languages gives ``und``
    with score 0. Ties go to the first code. Rows are classified independently, without a shuffle,
    so duplicates are preserved and empty input gives empty output. Other columns pass through,
    but an existing ``language`` column is replaced.
    """
    family_classifier = model.families
    lang_classifiers = model.within

    def predict_batch(texts: pa.Array) -> pa.Array:
        return predict(family_classifier, lang_classifiers, texts)

    use_small_batches(docs.sparkSession)
    text = quoted_col(text_col).cast("string")
    language = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if lang_classifiers:
        prediction = F.arrow_udf(predict_batch, "lang string, score double")(text)
        language = F.when(_has_letter(text), prediction).otherwise(language)
    return docs.withColumn("language", language)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(labelled_df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return features and ranks for each language's ``max_rows`` lowest-hashing distinct texts."""

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in features(texts).astype(np.float16)], pa.binary()
        )

    # Count first so the scan can filter each language down to slightly more than max_rows.
    hashed_df = labelled_df.withColumn("draw", seeded_uniform(F.col("text"), seed))
    lang_counts = hashed_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    lang_counts = bounded_collect(lang_counts, MAX_LANGUAGES, "languages")
    rates = [
        (code, (1.3 * max_rows + 30) / max(count, 1)) for code, count in lang_counts
    ]
    rates = create_local_df(labelled_df.sparkSession, rates, "lang string, rate double")
    candidates_df = (
        hashed_df.join(F.broadcast(rates), "lang")
        .filter(F.col("draw") < F.col("rate"))
        .distinct()
    )
    packed = F.arrow_udf(pack_features, "binary")("text")
    features_df = candidates_df.select("lang", "draw", packed.alias("features"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return features_df.withColumn("rank", rank).filter(F.col("rank") <= max_rows)


def _fit_pairwise_svms(
    sample_df: DataFrame, class_pairs: list[tuple], rows_per_class: int, cost: float
) -> list[np.ndarray]:
    """Fit one SVM per class pair and return the weights. Each class is a list of languages."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
        packed = np.frombuffer(b"".join(table["features"].to_pylist()), np.float16)
        matrix = packed.reshape(-1, NUM_FEATURES).astype(np.float32)
        weights = fit_svm(matrix, table["sign"].to_numpy(), cost)
        return pa.table({"duel": table["duel"][:1], "weights": [weights.tobytes()]})

    quotas = [
        (pair_id, code, sign, math.ceil(rows_per_class / len(class_langs)))
        for pair_id, pair in enumerate(class_pairs)
        for class_langs, sign in zip(pair, (1, -1))
        for code in class_langs
    ]
    quotas = create_local_df(
        sample_df.sparkSession, quotas, "duel int, lang string, sign int, seats int"
    )
    train_df = sample_df.join(F.broadcast(quotas), "lang").filter(
        F.col("rank") <= F.col("seats")
    )
    models_df = train_df.groupBy("duel").applyInArrow(fit, "duel int, weights binary")
    return [
        np.frombuffer(weights, np.float32) for _, weights in sorted(models_df.collect())
    ]
