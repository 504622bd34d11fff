"""In-memory source tables and row-by-row reference implementations of the derived datasets."""

import json
import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import duckdb
import numpy as np
import pyarrow.parquet as pq

from barcast.plans.inputs_sql import DAILY_SERIES
from barcast.schema import HISTORY_COLUMNS, MEASURES
from barcast.sources.tables import SCHEMAS
from tests.support import wire

SAMPLE_LENGTHS = {**dict.fromkeys(HISTORY_COLUMNS, 30), "open": 1, "close": 1}


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def assign_subset(rank: int, count: int) -> str:
    if 10 * rank <= 8 * (count - 1):
        return "train"
    return "val" if 10 * rank <= 9 * (count - 1) else "test"


def group_by(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def compute_merged_activations(model: dict, samples: list[dict]) -> np.ndarray:
    """Run the forward pass up to the output layer, using the standard LSTM equations."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-np.clip(x, -700, 700)))

    histories = np.array(
        [[sample[name] for name in HISTORY_COLUMNS] for sample in samples]
    )
    timesteps = histories.transpose(2, 0, 1)
    for layer, units in (("past_1", 32), ("past_2", 16)):
        kernel = np.reshape(model[f"{layer}_kernel"], (-1, 4 * units))
        recurrent = np.reshape(model[f"{layer}_recurrent"], (units, 4 * units))
        h = c = np.zeros((len(samples), units))
        outputs = []
        for x in timesteps:
            i, f, g, o = np.split(
                x @ kernel + h @ recurrent + model[f"{layer}_bias"], 4, axis=1
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        timesteps = outputs
    opens = [sample["open"] for sample in samples]
    current = np.maximum(
        0, np.outer(opens, model["current_kernel"]) + model["current_bias"]
    )
    return np.hstack([h, current])


def predict(model: dict, samples: list[dict]) -> np.ndarray:
    if not samples:
        return np.empty(0)
    return (
        compute_merged_activations(model, samples) @ model["output_kernel"]
        + model["output_bias"][0]
    )


def errors(model: dict, samples: list[dict]) -> np.ndarray:
    return predict(model, samples) - [sample["close"] for sample in samples]


def mse(model: dict, samples: list[dict]) -> float | None:
    return float(np.mean(errors(model, samples) ** 2)) if samples else None


def to_measure_matrix(bars: list[dict]) -> np.ndarray:
    return np.array([[bar[measure] for measure in MEASURES] for bar in bars])


def fit_scaler(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values.mean(axis=0), np.where(
        np.ptp(values, axis=0) == 0, 1, values.std(axis=0)
    )


def build_sample(scaled: np.ndarray, rank: int) -> dict:
    histories = dict(zip(HISTORY_COLUMNS, scaled[rank - 30 : rank].T))
    return {
        **histories,
        "open": float(scaled[rank, 2]),
        "close": float(scaled[rank, 3]),
    }


def record_status(features: dict | None) -> str:
    if features is None:
        return "not_example"
    if any(name not in features for name in SAMPLE_LENGTHS):
        return "missing_feature"
    shapes = {
        name: (features[name][0], len(features[name][1])) for name in SAMPLE_LENGTHS
    }
    if shapes != {name: ("float", length) for name, length in SAMPLE_LENGTHS.items()}:
        return "wrong_shape"
    all_finite = all(
        math.isfinite(value) for name in SAMPLE_LENGTHS for value in features[name][1]
    )
    return "samples" if all_finite else "not_finite"


def parse_request_body(body: str | None) -> dict | None:
    def reject_constant(token):
        raise ValueError(token)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
        inputs = {name: parsed[name] for name in (*HISTORY_COLUMNS, "open")}
        for name, values in inputs.items():
            all_finite = all(
                type(value) in (int, float) and math.isfinite(value) for value in values
            )
            if (
                type(values) is not list
                or len(values) != SAMPLE_LENGTHS[name]
                or not all_finite
            ):
                return None
    except (ValueError, TypeError, KeyError, OverflowError):
        return None
    return {**inputs, "open": inputs["open"][0]}


@dataclass(frozen=True)
class ReferenceTables:
    folder: str

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    @staticmethod
    def series(messages: list[dict]) -> dict[str, list[dict]]:
        """Deduplicate on (symbol, ts), keeping the highest ``bar_id``; group by symbol in time order."""
        keyed_rows = [
            row
            for row in messages
            if row["symbol"] is not None and row["ts"] is not None
        ]
        sorted_rows = sorted(keyed_rows, key=lambda row: (row["ts"], row["bar_id"]))
        return group_by(
            {(row["symbol"], row["ts"]): row for row in sorted_rows}.values(), "symbol"
        )

    def samples_of(self, *subsets: str) -> list[dict]:
        return [sample for sample in self.samples if sample["subset"] in subsets]

    @cached_property
    def current_bars(self) -> dict[str, list[dict]]:
        return self.series(self.rows("price_bars"))

    @cached_property
    def clean_bars(self) -> dict[str, list[dict]]:
        bars = [bar for series in self.current_bars.values() for bar in series]
        return group_by(
            [bar for bar in bars if all(is_finite(bar[m]) for m in MEASURES)], "symbol"
        )

    @cached_property
    def daily_series(self) -> dict[str, list[dict]]:
        return group_by(
            self.sql(f"SELECT * FROM {DAILY_SERIES} ORDER BY date"), "symbol"
        )

    @cached_property
    def models(self) -> list[dict]:
        return sorted(self.rows("saved_models"), key=lambda model: model["model_id"])

    @cached_property
    def files(self) -> list[dict]:
        files = sorted(self.rows("record_files"), key=lambda file: file["file_id"])
        for file in files:
            file["payloads"], file["status"], file["unread_bytes"] = (
                wire.decode_tfrecords(file["content"])
            )
            file["records"] = [
                wire.parse_example(payload) for payload in file["payloads"]
            ]
        return files

    @cached_property
    def samples(self) -> list[dict]:
        return [
            {
                "file_id": file["file_id"],
                "record_no": record_no,
                "subset": file["subset"],
                **{name: features[name][1] for name in HISTORY_COLUMNS},
                **{name: features[name][1][0] for name in ("open", "close")},
            }
            for file in self.files
            for record_no, features in enumerate(file["records"], 1)
            if record_status(features) == "samples"
        ]

    @cached_property
    def requests(self) -> list[dict]:
        """Deduplicated requests with a ``valid`` flag, parsed inputs if valid, and realized ``close``."""
        reports = sorted(
            self.rows("realized_closes"), key=lambda report: report["report_id"]
        )
        latest_closes = {report["request_id"]: report["close"] for report in reports}
        requests = []
        for request in {
            row["request_id"]: row for row in self.rows("serving_requests")
        }.values():
            inputs = parse_request_body(request["body"])
            close = latest_closes.get(request["request_id"])
            derived_fields = {
                "valid": bool(inputs),
                "close": close if is_finite(close) else None,
            }
            requests.append({**request, **(inputs or {}), **derived_fields})
        return requests
