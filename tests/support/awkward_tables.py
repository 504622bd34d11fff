"""Small source tables covering edge cases. All data is synthetic, including the corrupt records."""

import datetime as dt
import itertools
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barcast.model.network import SHAPES
from barcast.schema import CSV_HEADER_NAMES, HISTORY_COLUMNS, MEASURES
from barcast.sources.tables import SCHEMAS
from tests.support import wire
from tests.support.brute_force import parse_request_body

NAN, INF = math.nan, math.inf
LONG_SYMBOL = "Ø+~/" * 60
HEADER = ",".join(CSV_HEADER_NAMES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(rows, schema)


def write_edge_case_tables(
    folder: Path, large: bool = False, empty: bool = False
) -> None:
    """Write every source table to ``folder`` as Parquet.

    ``large`` adds enough valid rows to train on. With ``empty``, only ``saved_models`` has rows.
    """
    rng = random.Random(7)
    requests = serving_requests(rng, large)
    tables = {
        "price_bars": price_bars(rng),
        "csv_lines": csv_lines(rng, large),
        "record_files": record_files(rng, large),
        "saved_models": saved_models(rng),
        "serving_requests": requests,
        "realized_closes": realized_closes(rng, requests),
        "epoch_logs": epoch_logs(rng),
        "events": events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        output_rows = [] if empty and name != "saved_models" else rows
        pq.write_table(to_arrow_table(name, output_rows), folder / f"{name}.parquet")


def _walk(rng: random.Random):
    price = rng.uniform(20, 200)
    while True:
        close = round(price * rng.uniform(0.97, 1.03), 2)
        high = max(price, close) + rng.random()
        low = min(price, close) - rng.random()
        yield [high, low, price, close, float(rng.randrange(10**8)), close * 0.93]
        price = close * rng.uniform(0.995, 1.005)


def _timestamp_range(start: dt.datetime | dt.date, count: int, **step: float) -> list:
    return [start + index * dt.timedelta(**step) for index in range(count)]


def _random_timestamp(rng: random.Random) -> dt.datetime:
    return dt.datetime(2019, 12, 29) + dt.timedelta(hours=rng.randrange(24 * 6))


def price_bars(rng: random.Random) -> list[dict]:
    # These minute bars span the daylight saving time gap in the tests' time zone.
    minute_timestamps = _timestamp_range(
        dt.datetime(2019, 3, 10), 300, minutes=1, microseconds=1
    )
    timestamps_by_symbol = {
        "HOT": minute_timestamps
        + _timestamp_range(dt.datetime(2019, 11, 1), 190, days=2),
        "hot ": _timestamp_range(dt.datetime(2020, 8, 1), 90, days=1),
        "": _timestamp_range(dt.datetime(2019, 12, 1), 45, days=1),
        LONG_SYMBOL: _timestamp_range(dt.datetime(2019, 12, 30), 70, hours=1),
        "a/b=c^@1.csv": _timestamp_range(dt.datetime(2016, 1, 1), 58, days=30),
        "FLAT": _timestamp_range(dt.datetime(2019, 12, 1), 60, days=1),
        "SHRINKS": _timestamp_range(dt.datetime(2019, 1, 1), 33, days=9),
        "GONE": _timestamp_range(dt.datetime(2019, 5, 1), 3, days=1),
        **{
            f"_N{n}": _timestamp_range(dt.datetime(2019, 6, 1), n, days=1)
            for n in (1, 2, 7, 11, 30, 31)
        },
    }
    rows, bar_ids = [], itertools.count(1)

    def add_bar(bar: dict, **overrides) -> None:
        rows.append({**bar, "bar_id": next(bar_ids), **overrides})

    for symbol, timestamps in timestamps_by_symbol.items():
        for ts, values in zip(timestamps, _walk(rng)):
            bar = {
                "symbol": symbol,
                "ts": ts,
                "received_at": ts,
                **dict(zip(MEASURES, values)),
            }
            add_bar(bar, **({"volume": 0.1, "close": 33.3} if symbol == "FLAT" else {}))

    late_ts = dt.datetime(2021, 2, 1)
    early_ts = dt.datetime(2015, 1, 1)
    original_bars = list(rows)
    candidate_bars = [
        bar for bar in original_bars if bar["symbol"] in list(timestamps_by_symbol)[:5]
    ]
    for bar in rng.sample(candidate_bars, 8):
        bar["received_at"] = late_ts
    for bar, invalid_value in zip(
        rng.sample(candidate_bars, 18), itertools.cycle([None, NAN, INF, -INF])
    ):
        bar[rng.choice(MEASURES)] = invalid_value
    for received_at in (late_ts, early_ts):
        for overrides in ({"close": 1e4}, {"low": None}, {"volume": -5.0}, {}):
            add_bar(rng.choice(candidate_bars), received_at=received_at, **overrides)
    bars_to_nullify = [bar for bar in original_bars if bar["symbol"] == "GONE"]
    bars_to_nullify += [bar for bar in original_bars if bar["symbol"] == "SHRINKS"][:2]
    for bar in bars_to_nullify:
        add_bar(bar, received_at=late_ts, **dict.fromkeys(MEASURES))
    add_bar(
        candidate_bars[0],
        ts=dt.datetime(2020, 11, 19),
        received_at=late_ts,
        open=50.0,
        close=None,
    )
    add_bar(
        candidate_bars[0], ts=dt.datetime(2020, 11, 20), received_at=late_ts, open=NAN
    )
    for null_keys in (
        {"symbol": None},
        {"symbol": None},
        {"ts": None},
        {"symbol": None, "ts": None},
    ):
        add_bar(original_bars[0], **null_keys)
    return rows + rng.sample(rows, 40) + [rows[5]] * 100 + [rows[-1]]


def csv_lines(rng: random.Random, large: bool) -> list[dict]:
    rows, file_ids = [], itertools.count(-1)

    def make_lines(start: dt.date, count: int, days: int = 1) -> list[str]:
        dated_values = zip(_timestamp_range(start, count, days=days), _walk(rng))
        return [",".join(map(str, [date, *values])) for date, values in dated_values]

    def add_file(symbol: str, role: str, lines: list[str]) -> list[dict]:
        file = {"file_id": next(file_ids), "symbol": symbol, "file_role": role}
        file["delivered_at"] = _random_timestamp(rng)
        file_rows = [
            {**file, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]
        rows.extend(file_rows)
        return file_rows

    valid_numbers = ["1.", ".5", "+3", " 4 ", "5E1", "-6e-1"]
    invalid_dates = [
        "2020-02-30",
        "0000-01-01",
        " 2020-01-01",
        "2020-01-01 00:00",
        "20-1-1",
        "",
    ]
    invalid_numbers = ["", "NaN", "inf", "1d", "1e38", "1e999", '"1"']
    invalid_numbers += ["\t1", "1\u2028", "\u0663", "N/A"]
    edge_case_lines = [
        *(
            "",
            "   ",
            "\t",
            HEADER,
            "x" * 5000,
            "2020-01-01,1,2,3,4,5",
            "2020-01-01,1,2,3,4,5,6,",
        ),
        *(
            ",".join([date, *valid_numbers])
            for date in ["2019-3-4", "2019-03-04", *invalid_dates]
        ),
        *(
            ",".join(["2019-03-05", "1", "2", text, "4", "5", "x"])
            for text in invalid_numbers
        ),
    ]
    add_file(
        "HOT",
        "train",
        [HEADER, *make_lines(dt.date(2017, 3, 1), 260, 5), *edge_case_lines, ""],
    )
    add_file(
        "HOT", "val", [f"\ufeff{HEADER}", *make_lines(dt.date(2020, 8, 1), 30, 5)[::-1]]
    )
    for _ in range(3):
        add_file("HOT", "train", [HEADER, *make_lines(dt.date(2017, 3, 1), 8, 5)])
    reversed_column_lines = [
        ",".join(line.split(",")[::-1])
        for line in make_lines(dt.date(2018, 10, 1), 70, 2)
    ]
    add_file(
        LONG_SYMBOL, "test", [",".join(CSV_HEADER_NAMES[::-1]), *reversed_column_lines]
    )
    add_file(LONG_SYMBOL, "Train/2", [HEADER, *make_lines(dt.date(2020, 1, 1), 4)])
    add_file("", "train", [HEADER, *make_lines(dt.date(2019, 11, 20), 50)])
    constant_column_lines = [
        f"{line.rpartition(',')[0]},0.1"
        for line in make_lines(dt.date(2019, 11, 1), 70)
    ]
    add_file("a b%20@7~1.csv", "train", [HEADER, *constant_column_lines])
    add_file(
        "a b%20@7~1.csv", "", [HEADER.lower(), *make_lines(dt.date(2020, 6, 1), 3)]
    )
    add_file(
        "_ENDS", "train", [HEADER, "0001-01-01,1,2,3,4,5,6", "9999-12-31,2,3,4,5,6,7"]
    )
    add_file(
        "_ENDS",
        "val",
        [HEADER, "1582-10-10,1,null,3,4,5,6", "1582-10-10,1,2,3,4,5,6.5"],
    )
    add_file("ONE", "val", [HEADER, *make_lines(dt.date(2020, 1, 1), 1) * 2])
    add_file("ONE", "train", [HEADER])
    add_file("ONE", "test", [f"{HEADER},Note", "2020-01-01,1,2,3,4,5,6,"])
    add_file("BARE", "train", make_lines(dt.date(2020, 1, 1), 5))
    rows.remove(
        add_file("BARE", "train", [HEADER, *make_lines(dt.date(2020, 2, 1), 5)])[0]
    )
    inconsistent_rows = add_file(
        "PATCHY", "train", [HEADER, *make_lines(dt.date(2020, 1, 1), 12)]
    )
    rows.remove(inconsistent_rows[4])
    inconsistent_rows[7]["symbol"], inconsistent_rows[8]["file_role"] = "ONE", "test"
    inconsistent_rows[9]["delivered_at"] = dt.datetime(2015, 1, 1)
    inconsistent_rows[10]["delivered_at"] = dt.datetime(2022, 1, 1)
    if large:
        add_file("LONG", "train", [HEADER, *make_lines(dt.date(2016, 1, 1), 1600)])
    return rows


def random_sample_values(rng: random.Random) -> dict[str, list[float]]:
    mean = rng.gauss(0, 1)
    lengths = {**dict.fromkeys(HISTORY_COLUMNS, 30), "open": 1, "close": 1}
    return {
        name: [rng.gauss(mean, 0.1) for _ in range(n)] for name, n in lengths.items()
    }


def record_files(rng: random.Random, large: bool) -> list[dict]:
    def make_features(**overrides: bytes | None) -> list[tuple[str, bytes]]:
        defaults = {
            name: wire.encode_float_list(*values)
            for name, values in random_sample_values(rng).items()
        }
        return [
            item for item in {**defaults, **overrides}.items() if item[1] is not None
        ]

    def make_records(count: int) -> bytes:
        return wire.encode_tfrecords(
            *(wire.encode_example(*make_features()) for _ in range(count))
        )

    def flip_bit(content: bytes, offset: int) -> bytes:
        return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]

    record_size = len(make_records(1))
    extra_features = [
        ("id", wire.encode_int64_list(-1, 0, 2**62)),
        ("näme", wire.encode_bytes_list(b"\xff", b"")),
        ("", b""),
    ]
    edge_case_payloads = [
        wire.encode_example(*extra_features, *make_features()[::-1]),
        wire.encode_example(("open", wire.encode_int64_list(1)), *make_features()),
        wire.encode_example(*make_features(), ("open", wire.encode_int64_list(1))),
        wire.encode_example(*make_features(open=wire.encode_unpacked_float_list(0.25)))
        + wire.encode_field(9, b"unknown"),
        wire.encode_example(*make_features(close=None)),
        wire.encode_example(*make_features(close=b"")),
        wire.encode_example(*make_features(close=wire.encode_float_list())),
        wire.encode_example(
            *make_features(past_low=wire.encode_float_list(*[NAN] * 29))
        ),
        wire.encode_example(
            *make_features(past_low=wire.encode_float_list(*[1.0] * 29, INF))
        ),
        wire.encode_example(*make_features(close=wire.encode_float_list(NAN))),
        b"",
        b"\x0a\x7fnot an example",
    ]
    duplicate_content = make_records(9)
    contents = [
        ("train", make_records(1000 if large else 120)),
        ("train", duplicate_content),
        ("train", duplicate_content),
        ("train", wire.encode_tfrecords(*edge_case_payloads) + make_records(3)),
        ("train", make_records(5)[:-3]),
        ("train", b""),
        ("val", make_records(25)),
        ("val", make_records(4) + b"\x01\x02"),
        ("val", flip_bit(make_records(6), 2 * record_size + 3)),
        ("test", make_records(20)),
        ("test", flip_bit(make_records(6), 3 * record_size + 40)[:-1]),
        ("test", flip_bit(make_records(2), record_size - 1)),
        (
            "test",
            wire.encode_tfrecords(
                b"\xff", wire.encode_example(("gone", wire.encode_float_list(NAN)))
            ),
        ),
        ("Train/x y", make_records(2)),
        (
            "all",
            wire.encode_tfrecords(
                wire.encode_example(("open", wire.encode_float_list(NAN, -INF, 1.5)))
            ),
        ),
        ("nothing", b""),
    ]
    return [
        {
            "file_id": 1000 - index * 99,
            "path": f"exports/{index % 3}.tfrecord",
            "subset": subset,
            "written_at": dt.datetime(2020, 1, 1 + index * 7 % 16),
            "content": content,
        }
        for index, (subset, content) in enumerate(contents)
    ]


def saved_models(rng: random.Random) -> list[dict]:
    """Return two pairs of identical models, so model selection always has to break a tie."""

    def make_weights() -> dict:
        sizes = {name: math.prod(shape) for name, shape in SHAPES.items()}
        return {
            name: [rng.gauss(0, 0.2) for _ in range(size)]
            for name, size in sizes.items()
        }

    weights_a = make_weights()
    weights_b = make_weights()
    return [
        {"model_id": n, **w}
        for n, w in ((3, weights_a), (5, weights_b), (8, weights_a), (13, weights_b))
    ]


def serving_requests(rng: random.Random, large: bool) -> list[dict]:
    def make_body(indent: int | None = None, **overrides) -> str:
        instance = {**random_sample_values(rng), **overrides}
        return json.dumps(
            {k: v for k, v in instance.items() if v is not ...}, indent=indent
        )

    edge_case_bodies = [
        *(
            None,
            "",
            "null",
            "[]",
            f"[{make_body()}]",
            make_body()[:-1],
            make_body() + " x",
            make_body() + make_body(),
        ),
        make_body().replace('"', "'"),
        make_body().upper(),
        make_body(past_low=...),
        make_body(past_low=[0.0] * 29),
        *(
            make_body(open=value)
            for value in (0.5, [None], ["1"], [True], [NAN], [10**400], [[1]])
        ),
        make_body(note=NAN),
        make_body()[:-1] + ', "open": "later and wrong"}',
        '{"open": "earlier and wrong", ' + make_body()[1:],
        f" \n{make_body(indent=2, open=[1], note={'open': []})}\t",
    ]
    requests = [(13, body) for body in edge_case_bodies] + [
        (None, make_body()),
        (4, make_body()),
        (4, None),
    ]
    requests += [
        (rng.choice([3, 5, 13, 13]), make_body()) for _ in range(400 if large else 40)
    ]
    rows = [
        {
            "request_id": request_id,
            "model_id": model_id,
            "requested_at": _random_timestamp(rng),
            "body": body,
        }
        for request_id, (model_id, body) in enumerate(requests)
    ]
    return rows + rng.sample(rows, 10) + [rows[-1]] * 20


def realized_closes(rng: random.Random, requests: list[dict]) -> list[dict]:
    """Generate closes near each request's open, so the labels have a learnable signal."""
    opens = {
        row["request_id"]: (parse_request_body(row["body"]) or {}).get("open")
        for row in requests
    }
    request_ids = sorted(opens)
    reports = [
        (n, rng.gauss(opens.get(n) or 0, 0.1))
        for n in [*request_ids[:-4], request_ids[-1], 999]
    ]
    reports += zip(rng.sample(request_ids, 24), itertools.cycle([None, NAN, 0.5]))
    rows = [
        {
            "report_id": n,
            "request_id": request_id,
            "reported_at": _random_timestamp(rng),
            "close": close,
        }
        for n, (request_id, close) in enumerate(reports)
    ]
    return rows + rng.sample(rows, 8)


def epoch_logs(rng: random.Random) -> list[dict]:
    val_loss_curves = [
        [5, 4, 3] + [3] * 10 + [1, 1],
        [5] + [6] * 9 + [4] + [6] * 9,
        [None, NAN, INF, -INF] * 3,
        [NAN] * 9 + [2.0],
        [1.0],
        *(
            [rng.choice([None, *[rng.random()] * 9]) for _ in range(60)]
            for _ in range(6)
        ),
    ]
    log_entries = [
        (run_id, epoch, val_loss)
        for run_id, curve in enumerate(val_loss_curves)
        for epoch, val_loss in enumerate(curve, 1)
        if run_id < 5 or rng.random() < 0.9
    ]
    log_entries += [
        (run_id, epoch, rng.random())
        for run_id, epoch, _ in rng.sample(log_entries[58:], 20)
    ]
    rows = [
        {
            "log_id": log_id,
            "run_id": run_id,
            "epoch": epoch,
            "batch_size": 32 << run_id % 2,
            "history_length": rng.choice([30] * 9 + [5]),
            "loss": rng.choice([NAN, *[rng.random()] * 9]),
            "val_loss": val_loss,
            "logged_at": _random_timestamp(rng),
        }
        for log_id, (run_id, epoch, val_loss) in enumerate(log_entries)
    ]
    return rows + rng.sample(rows, 15)


def events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "event_id": rng.randrange(40),
            "ts": rng.choice(
                [None, *[dt.datetime(2024, 1, 1 + rng.randrange(5))] * 20]
            ),
            "value": rng.choice([None, NAN, INF, *[rng.random()] * 30]),
        }
        for _ in range(1500)
    ]
    return rows + rng.sample(rows, 50)
