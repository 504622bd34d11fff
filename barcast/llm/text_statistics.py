"""Counts and ratios that describe a text, as one expression of built-in functions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    safe_divide,
    sliding_reduce,
    words,
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it was for on with as by be this are at from have
    der die und den von das zu mit des sich für auf nicht dem im ist ein eine als
    de la le et les en du un que une pour est qui dans par sur au pas avec
    el y las los del se no por con su para una es al lo
    """.split())

MEASURES = (
    "n_words",
    "mean_word_length",
    "symbol_ratio",
    "letter_ratio",
    "stop_word_ratio",
    "repeat_ratio",
    "dup_line_ratio",
    "bullet_line_ratio",
    "ellipsis_line_ratio",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_LETTERS_AND_SPACES_PATTERN = r"[\p{IsAlphabetic}\s]+"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
_ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*+$"
_REPEAT_WINDOW = 3


def text_statistics(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of ``MEASURES`` and the main counts behind them; all are 0 for an empty text.

    Words are runs of anything but ASCII white space, and only lines with a word count as lines.

    - ``word_chars``: code points in words. ``letter_ratio`` is the share of letters among them.
    - ``n_symbols``: characters of ``#*$%&|<>``. ``symbol_ratio`` is their number per word.
    - ``n_dup_lines``: lines that equal an earlier line.
    - ``n_repeat_words``: words in any three-word window that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(words(text).alias("words"), lines.alias("lines"))
    return let(
        let(parts, lambda p: _compute_counts(text, p.words, p.lines, stop_words)),
        _with_ratios,
    )


def _compute_counts(
    text: Column, tokens: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": count_matches(text, _SYMBOL_PATTERN),
        "n_non_letters": F.length(
            F.regexp_replace(text, _LETTERS_AND_SPACES_PATTERN, "")
        ),
        "n_stop_words": F.size(F.filter(tokens, lambda word: word.isin(spellings))),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_ratios(counts: Column) -> Column:
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return F.struct(
        *(counts[name].alias(name) for name in reported),
        safe_divide(counts.word_chars, counts.n_words).alias("mean_word_length"),
        safe_divide(counts.n_symbols, counts.n_words).alias("symbol_ratio"),
        safe_divide(counts.word_chars - counts.n_non_letters, counts.word_chars).alias(
            "letter_ratio"
        ),
        safe_divide(counts.n_stop_words, counts.n_words).alias("stop_word_ratio"),
        safe_divide(counts.n_repeat_words, counts.n_words).alias("repeat_ratio"),
        safe_divide(counts.n_dup_lines, counts.n_lines).alias("dup_line_ratio"),
        safe_divide(counts.n_bullet_lines, counts.n_lines).alias("bullet_line_ratio"),
        safe_divide(counts.n_ellipsis_lines, counts.n_lines).alias(
            "ellipsis_line_ratio"
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Sorting the windows puts equal ones side by side, so a long text costs n log n.

    They are first sorted as numbers, half hash and half start. Only those with a twin there are
    spelled out and sorted again.
    """

    def with_twin(windows: Column, key: Callable[[Column], Column]) -> Column:
        return let(
            F.sort_array(windows),
            lambda ordered: F.filter(
                ordered,
                lambda own, place: (key(own) == key(F.get(ordered, place - 1)))
                | (key(own) == key(F.get(ordered, place + 1))),
            ),
        )

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(2**31 - 1).cast("int")
        phrase = F.concat_ws(
            " ", *(tokens[start + step] for step in range(_REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    hashes = sliding_reduce(tokens, _REPEAT_WINDOW, F.xxhash64)
    numbers = F.transform(
        hashes, lambda own, start: F.shiftleft(own, 31).bitwiseOR(start)
    )
    suspects = with_twin(numbers, lambda number: F.shiftright(number, 31))
    repeated = with_twin(F.transform(suspects, spelled), lambda window: window.phrase)
    covered = F.transform(
        repeated, lambda w: F.sequence(w.start, w.start + (_REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))
