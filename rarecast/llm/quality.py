"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.text import has_word, let, split_lines, split_words

WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"
# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple(
    (
        "a and are as at be by for from have in is it of on or that the this to was with "
        "au dans de des du en est et il la le les pas pour que qui sur un une "
        "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
        "al con del el es las los no para por se su una y"
    ).split()
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that a text fails if the metric ``measure`` is outside [least, most].

    Texts with fewer than ``from_words`` words are exempt, because their ratios are too noisy.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# Require a minimum word count and limit n-gram repetition.
BASE_RULES = (
    QualityRule("n_words", least=10),
    QualityRule("repeat_word_ratio", most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=2, most=15),
    QualityRule("symbol_ratio", most=0.2),
    QualityRule("exclamation_ratio", most=0.4),
    QualityRule("echo_word_ratio", most=0.4),
    QualityRule("stop_word_ratio", least=0.02, from_words=50),
    QualityRule("duplicate_line_ratio", most=0.5, from_words=50),
    QualityRule("bullet_line_ratio", most=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", most=0.3, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``quality`` struct with all counts and ratios, ``failed_rules`` and ``kept``.

    ``failed_rules`` lists the metrics that are out of bounds, in the order of ``rules``. Bounds are
    inclusive. The query plan is a single projection with no shuffle or UDF.

    Null text is treated as empty, and a ratio with a zero denominator is 0. Texts are never
    truncated. Rows are evaluated independently, so duplicate rows are preserved and empty input
    returns no rows. Other columns pass through unchanged, including nulls, but an existing
    ``quality`` column is overwritten.
    """
    return docs.withColumn(
        "quality", _build_quality_struct(quoted_col(text_col), rules, stop_words)
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    return docs.filter(
        _build_quality_struct(quoted_col(text_col), rules, stop_words)["kept"]
    )


def _build_quality_struct(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    text = F.coalesce(text.cast("string"), F.lit(""))

    def evaluate(parts: Column) -> Column:
        counts = _compute_text_counts(text, parts["words"], parts["lines"], stop_words)
        return let(
            _named_struct(counts),
            lambda row: _evaluate_rules({name: row[name] for name in counts}, rules),
        )

    return let(
        _named_struct(
            {"words": split_words(text), "lines": F.filter(split_lines(text), has_word)}
        ),
        evaluate,
    )


def _compute_text_counts(
    text: Column, words: Column, non_blank_lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(non_blank_lines, lambda line: line.rlike(pattern)))

    def repeats_previous_word(word: Column, i: Column) -> Column:
        return word == F.get(words, i - 1)

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_echo_words": F.size(F.filter(words, repeats_previous_word)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(non_blank_lines),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": F.size(F.filter(non_blank_lines, _ends_with_ellipsis)),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line, F.lit(" \r")).endswith("...") | F.rtrim(
        line, F.lit(" \r")
    ).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting the n-grams."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def matches_adjacent(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                *[F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_ngrams, matches_adjacent)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: _named_struct({"window": ngram, "start": i})
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(
                let(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    has_multiple_ngrams = F.size(words) > WINDOW_WORDS
    return F.when(
        has_multiple_ngrams, let(F.transform(starts, build_ngram), count_from_ngrams)
    ).otherwise(0)


def _evaluate_rules(counts: dict[str, Column], rules: Sequence[QualityRule]) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )

    metrics = counts | {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "exclamation_ratio": ratio("n_exclamations", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "echo_word_ratio": ratio("n_echo_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }

    def check_rule(rule: QualityRule) -> Column:
        if rule.measure not in metrics:
            raise ValueError(
                f"Unknown measure {rule.measure!r}; choose from {', '.join(metrics)}"
            )
        value = metrics[rule.measure]
        out_of_bounds = (value < F.lit(rule.least)) | (value > F.lit(rule.most))
        return F.when(
            out_of_bounds & (counts["n_words"] >= rule.from_words), rule.measure
        )

    failed_rules = F.array_compact(
        F.array(*map(check_rule, rules)).cast("array<string>")
    )
    return _named_struct(
        metrics | {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
