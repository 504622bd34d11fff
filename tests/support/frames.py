"""Small DataFrames and files for tests."""

import datetime as dt
import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barcast.schema import HISTORY_COLUMNS, MEASURES
from barcast.sources.tables import SCHEMAS
from barcast.sources.versions import COMMIT_MARKER
from tests.support import wire
from tests.support.awkward_tables import HEADER, to_arrow_table

START = dt.datetime(2015, 11, 23)


def make_bar(
    bar_id: int, symbol: str | None, day: float, close: float | None, **overrides
) -> dict:
    """Build a feed message with a distinct value per measure, so tests catch swapped columns."""
    ts = START + dt.timedelta(days=day)
    measures = {
        name: math.sin(day * index) + 10 * index
        for index, name in enumerate(MEASURES, 1)
    }
    keys = {"bar_id": bar_id, "symbol": symbol, "ts": ts, "received_at": ts}
    return {**keys, **measures, "close": close, **overrides}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows), SCHEMAS[name])


def write_price_csv(
    path: Path, days: int, first_day: int = 0, extra: tuple[str, ...] = ()
) -> str:
    """Write a CSV of sine-wave prices followed by the ``extra`` lines, and return its path."""
    lines = [HEADER]
    for day in range(first_day, first_day + days):
        values = [
            100 + 10 * math.sin(day / 5 + index / 10) for index in range(len(MEASURES))
        ]
        lines.append(
            ",".join(map(str, [START.date() + dt.timedelta(days=day), *values]))
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([*lines, *extra]) + "\n")
    return str(path)


def make_sine_samples(spark: SparkSession, count: int, length: int = 4) -> DataFrame:
    """Build sine-wave samples with an 80/10/10 train/val/test split."""
    rows = [
        {
            "file_id": index // 50,
            "record_no": index,
            "subset": {8: "val", 9: "test"}.get(index % 10, "train"),
            **dict.fromkeys(
                HISTORY_COLUMNS,
                [math.sin((index + step) / 3) for step in range(length)],
            ),
            "open": math.sin((index + length - 0.5) / 3),
            "close": math.sin((index + length) / 3),
        }
        for index in range(count)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def read_examples(folder: str | Path) -> list[dict]:
    """Read the Examples from a folder's shards, in file name order, as dicts of feature values."""
    examples = []
    for path in sorted(
        path for path in Path(folder).iterdir() if COMMIT_MARKER not in path.name
    ):
        payloads, status, _ = wire.decode_tfrecords(path.read_bytes())
        assert status == "ok"
        examples += [
            {n: v for n, (_, v) in wire.parse_example(p).items()} for p in payloads
        ]
    return examples


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_exchange_and_sort_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that the physical plan shuffles, broadcasts or sorts."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(
        r"^\(\d+\) (?:\w*Exchange|Sort)\b.*\n(.*)", plan.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))
