"""Heuristic quality filtering with configurable thresholds, compiled into a single projection."""

from collections.abc import Collection, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.expressions import let, text_or_empty
from barcast.llm.rows import with_struct_fields
from barcast.llm.text_statistics import MEASURES, STOP_WORDS, text_statistics


class Threshold(NamedTuple):
    """Inclusive bounds that a text's ``measure`` must satisfy to pass."""

    measure: str
    at_least: float = -inf
    at_most: float = inf


# Default thresholds for prose, adapted from Rae et al. (2021), appendix A.
PROSE_THRESHOLDS = (
    Threshold("n_words", at_least=50),
    Threshold("mean_word_length", at_least=3, at_most=10),
    Threshold("symbol_ratio", at_most=0.1),
    Threshold("letter_ratio", at_least=0.7),
    Threshold("stop_word_ratio", at_least=0.04),
    Threshold("repeat_ratio", at_most=0.5),
    Threshold("dup_line_ratio", at_most=0.5),
    Threshold("bullet_line_ratio", at_most=0.9),
    Threshold("ellipsis_line_ratio", at_most=0.3),
)


def apply_thresholds(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_statistics`` fields, a ``failed`` list of measures, and a ``kept`` flag.

    Rows are evaluated independently, without a shuffle or UDF, so duplicate rows get the same
    result. All measures are 0 for null or empty text, and long texts are not truncated. Bounds are
    inclusive. Existing columns with the output names are replaced; empty input gives empty output.
    """
    if unknown := {threshold.measure for threshold in thresholds} - set(MEASURES):
        raise ValueError(f"unknown measures {sorted(unknown)}; choose from {MEASURES}")

    def check_thresholds(stats: Column) -> Column:
        violations = [
            F.when(~stats[measure].between(at_least, at_most), measure)
            for measure, at_least, at_most in thresholds
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return stats.withField("failed", failed).withField("kept", F.size(failed) == 0)

    return with_struct_fields(
        docs, let(text_statistics(text_or_empty(), stop_words), check_thresholds)
    )
