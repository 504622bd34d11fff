"""Test replayed forecasts against a brute-force point-in-time rebuild for each target bar."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barcast.cli import main
from barcast.model.registry import Forecaster
from barcast.operators import joins, replay
from barcast.plans.forecasts import point_in_time_replay
from barcast.schema import MEASURES
from barcast.sources.versions import read_table
from tests.support.brute_force import (
    group_by,
    is_finite,
    fit_scaler,
    select_columns,
    predict,
    build_sample,
    to_measure_matrix,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import START, make_bar, table

CLOSE = MEASURES.index("close")
REPLAY_START = START + dt.timedelta(days=40)


def _get_bars_as_of(messages: list[dict], as_of: dt.datetime) -> list[dict]:
    latest_by_ts = {row["ts"]: row for row in messages if row["received_at"] <= as_of}
    return [row for row in latest_by_ts.values() if row["clean"]]


def _expected_forecast(
    model: dict, bars: list[dict], target: dict, scaler: tuple
) -> float | None:
    history = [row for row in bars if row["ts"] < target["ts"]][-30:]
    if len(history) < 30:
        return None
    mean, divisor = scaler
    values = to_measure_matrix([*history, dict.fromkeys(MEASURES, target["open"])])
    scaled_prediction = predict(model, [build_sample((values - mean) / divisor, 30)])[0]
    return float(scaled_prediction * divisor[CLOSE] + mean[CLOSE])


def _expected_replay_rows(
    feed: list[dict], model: dict, start: dt.datetime
) -> list[dict]:
    keyed_messages = [
        {**row, "clean": all(is_finite(row[measure]) for measure in MEASURES)}
        for row in feed
        if row["symbol"] is not None and row["ts"] is not None
    ]
    keyed_messages.sort(key=lambda row: (row["ts"], row["bar_id"]))
    rows = []
    for messages in group_by(keyed_messages, "symbol").values():
        if not (fit_bars := _get_bars_as_of(messages, start)):
            continue
        scaler, final_bars = fit_scaler(to_measure_matrix(fit_bars)), _get_bars_as_of(
            messages, dt.datetime.max
        )
        close_by_ts = {row["ts"]: row["close"] for row in final_bars}
        for versions in group_by(messages, "ts").values():
            target = min(versions, key=lambda row: (row["received_at"], row["bar_id"]))
            if target["received_at"] > start and is_finite(target["open"]):
                as_of_bars = _get_bars_as_of(messages, target["received_at"])
                rows.append(
                    {
                        **select_columns(target, "symbol", "ts", "received_at"),
                        "predicted_close": _expected_forecast(
                            model, as_of_bars, target, scaler
                        ),
                        "hindsight_close": _expected_forecast(
                            model, final_bars, target, scaler
                        ),
                        "close": close_by_ts.get(target["ts"]),
                    }
                )
    return [row for row in rows if row["predicted_close"] is not None]


def _make_noisy_feed() -> list[dict]:
    rng, feed = random.Random(3), []

    def add_bars(symbol: str, days, arrival_day_fn, null_rate: float = 0) -> None:
        for day in days:
            close = None if rng.random() < null_rate else rng.uniform(35, 45)
            received_at = START + dt.timedelta(days=arrival_day_fn(day))
            feed.append(
                make_bar(len(feed), symbol, day, close, received_at=received_at)
            )

    add_bars("backwards", range(250), lambda day: day if day < 35 else 900 - day)
    add_bars("outage", range(250), lambda day: 500 if 50 <= day < 200 else day)
    add_bars("outage", range(50), lambda _: 210)
    add_bars("withdrawn", range(200), lambda day: day)
    add_bars("withdrawn", range(10, 150), lambda _: 160, null_rate=1)
    add_bars("withdrawn", range(20, 30), lambda _: 170)
    add_bars("too new", range(50, 100), lambda day: day)
    for _ in range(3):
        add_bars("random", range(200), lambda _: rng.randrange(38, 80), null_rate=0.3)
    add_bars("revised", range(80), lambda day: day)
    add_bars("revised", [45] * 150, lambda _: rng.randrange(45, 90), null_rate=0.2)
    return feed + rng.sample(feed, 100)


def _run_replay(spark, feed: list[dict], model: dict):
    start = F.lit(REPLAY_START.isoformat()).cast("timestamp_ntz")
    feed_df = table(spark, "price_bars", feed)
    return replay.replay_forecasts(feed_df, Forecaster.from_row(model), start)


def test_point_in_time_replay(spark, tables):
    expected = _expected_replay_rows(
        tables.rows("price_bars"), tables.models[-1], dt.datetime(2020, 1, 1)
    )
    assert expected
    assert_same_rows(point_in_time_replay(spark, tables.folder), expected)


@pytest.mark.parametrize(
    "fan_out, broadcast_bytes", [(4, joins.BROADCAST_BYTES), (32, 0)]
)
def test_replay_handles_backfills_outages_and_retractions(
    spark, awkward, monkeypatch, fan_out, broadcast_bytes
):
    monkeypatch.setattr(replay, "FAN_OUT", fan_out)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    feed = _make_noisy_feed()
    model = awkward.models[-1]
    expected = _expected_replay_rows(feed, model, REPLAY_START)
    assert len(group_by(expected, "symbol")) == 5
    assert any(row["hindsight_close"] is None for row in expected)
    assert_same_rows(_run_replay(spark, feed, model), expected)


def test_empty_feed_produces_no_forecasts(spark, awkward):
    assert _run_replay(spark, [], awkward.models[-1]).isEmpty()


def test_forecasts_match_hindsight_without_late_data(spark, awkward, tmp_path):
    feed_dir, model_dir, output_dir = (
        str(tmp_path / name) for name in ("feed", "model", "replay")
    )
    bars = [make_bar(day, "A", day, 40.0 + day % 7) for day in range(100)]
    table(spark, "price_bars", bars).write.parquet(feed_dir)
    Forecaster.from_row(awkward.models[-1]).save(spark, model_dir)
    path_args = ["--feed", feed_dir, "--model-dir", model_dir, "--output", output_dir]
    main(["replay", *path_args, "--start", REPLAY_START.isoformat()])
    rows = read_table(spark, output_dir).collect()
    assert len(rows) == 59
    assert all(
        row.predicted_close == pytest.approx(row.hindsight_close) for row in rows
    )
