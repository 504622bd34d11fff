"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names the operators use for output or temporary columns, plus some that need escaping.
CONFLICTING_COLUMNS = """doc row_key text_key row size count score predicted spans label draw copy copies
    position n_rows _piece _row shard slot origin place numbers new n_words kept language x_1 _
    a.b Node""".split() + [
    "odd `name`"
]


def vocabulary(syllables: str, size: int = 400, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(size)
    ]


WORDS = (
    vocabulary("ka lo mi ren tus va ber no shi ul") + "the of and to in".split() * 25
)


def generate_text(rng: random.Random, n_words: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choices(words, k=n_words))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return split_words((text or "").translate(_LOWER), pattern)


def make_edge_case_rows(first_id: int = 9000, long_words: int = 60_000) -> list[tuple]:
    """Build edge-case rows.

    Covers null, empty, blank, non-ASCII and very long texts, null and duplicate IDs, and duplicate
    rows.
    """
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "12 345 ?!",
        "ÉCOLE İstanbul naïve 😀😀 \x00 é 漢字\x85end",
        "\n\nsame line\nsame line\r\n\nsame line",
        generate_text(rng, long_words),
    ]
    rows = list(enumerate(texts, first_id))
    rows += [
        (None, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, None),
    ]
    rows += [
        (first_id + 20, generate_text(rng, 60)),
        (first_id + 20, generate_text(rng, 65)),
    ]
    return rows + [(first_id + 21, duplicate_text)] * 3 + [(first_id + 22, "")] * 2


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = [F.lit("own").alias(name) for name in CONFLICTING_COLUMNS]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("tags")
    )


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(repr(tuple(row)) for row in rows)


def assert_only_adds_columns(operator, docs: DataFrame, *added_columns: str) -> None:
    """Assert that extra input columns don't affect ``added_columns`` and otherwise pass through.

    Also checks that empty input produces empty output with the same schema.
    """
    baseline_df = operator(docs)
    wide_df = operator(with_conflicting_columns(docs))
    assert sorted(wide_df.columns) == sorted(
        {*baseline_df.columns, *CONFLICTING_COLUMNS, "tags"}
    )
    rows = wide_df.collect()
    assert to_multiset(
        [row[name] for name in added_columns] for row in rows
    ) == to_multiset(baseline_df, *added_columns)
    assert all(
        row[name] == "own"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(baseline_df.columns)
    )
    empty_df = operator(docs.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.count() == 0


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
