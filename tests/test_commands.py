"""Test the CLI jobs by checking their output files. Malformed lines are synthetic."""

import json
from pathlib import Path

import numpy as np
import pytest

from barcast.cli import main
from barcast.jobs.fit_transform import Route, fit_and_transform
from barcast.jobs.record_files import export_instances
from barcast.operators.scaling import Scaler
from barcast.schema import MEASURES
from barcast.sources import files
from barcast.sources.versions import get_published_path, read_table
from tests.support.frames import read_examples, make_sine_samples, write_price_csv


def _run_cli(command: str) -> None:
    main(command.split())


def _read_json_lines(folder: str | Path) -> list[dict]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def _read_close_prices(csv_path: str) -> np.ndarray:
    return np.genfromtxt(
        csv_path, delimiter=",", skip_header=1, usecols=4, comments="#"
    )


def _snapshot_mtimes(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """Return paths to a 201-day price CSV with one malformed line and its two-bar-history export."""
    root = tmp_path_factory.mktemp("export")
    csv_path = write_price_csv(root / "prices.csv", 201, extra=["# not a price"])
    _run_cli(
        f"export-samples --input {csv_path} --output {root}/out --history-length 2"
    )
    return csv_path, f"{root}/out"


def test_held_out_files_are_scaled_with_training_statistics(spark, tmp_path):
    train_csv = write_price_csv(tmp_path / "a.csv", 40)
    held_out_csv = write_price_csv(tmp_path / "b.csv", 9, 40)
    _run_cli(
        f"fit-transform --train {train_csv} {tmp_path}/train --held-out {held_out_csv} {tmp_path}/val"
        f" --held-out {held_out_csv} {tmp_path}/test --one-series"
        f" --transform-dir {tmp_path}/transform --quarantine {tmp_path}/quarantine"
    )
    train_closes = _read_close_prices(train_csv)
    held_out_closes = _read_close_prices(held_out_csv)
    for subset in ("val", "test"):
        records = read_examples(get_published_path(spark, f"{tmp_path}/{subset}"))
        assert {tuple(record) for record in records} == {(*MEASURES, "raw_close")}
        assert [record["raw_close"][0] for record in records] == pytest.approx(
            held_out_closes
        )
        z_scores = (held_out_closes - train_closes.mean()) / train_closes.std()
        assert [record["close"][0] for record in records] == pytest.approx(
            z_scores, abs=1e-5
        )
    assert (
        Scaler.load(spark, f"{tmp_path}/transform").statistics.first().close_stats.n
        == 40
    )


@pytest.mark.parametrize("held_out", [[], [Route("later.csv", "target")]])
def test_fit_and_transform_requires_distinct_held_out_target(spark, held_out):
    with pytest.raises(ValueError, match="target"):
        fit_and_transform(
            spark, Route("train.csv", "target"), held_out, "transform", "quarantine"
        )


def test_export_dated_writes_json_lines_and_named_shards(spark, tmp_path):
    _run_cli(
        f"export-dated --input {write_price_csv(tmp_path / 'a.csv', 4)} --json-output {tmp_path}/json"
        f" --record-output {tmp_path}/records --quarantine {tmp_path}/quarantine"
        " --first-date 2015-11-24 --last-date 2015-11-26 --shards 6 --prefix all"
    )
    lines = _read_json_lines(get_published_path(spark, f"{tmp_path}/json"))
    assert {tuple(line) for line in lines} == {("date", *MEASURES, "date_range")}
    assert [(line["date"], line["date_range"]) for line in lines][::3] == [
        ("2015-11-23", -0.5),
        ("2015-11-26", 1),
    ]
    folder = Path(get_published_path(spark, f"{tmp_path}/records"))
    assert len(list(folder.glob("all-0000?-of-00006.tfrecord"))) == 6
    fractions = [record["date_range"][0] for record in read_examples(folder)]
    assert sorted(fractions) == [-0.5, 0, 0.5, 1]


def test_export_instances_preserves_sample_order(spark, tmp_path):
    samples = make_sine_samples(spark, 200)
    export_instances(samples.repartition(5), str(tmp_path))
    lines = _read_json_lines(f"{get_published_path(spark, str(tmp_path))}/subset=train")
    assert [line["open"][0] for line in lines] == [
        row.open for row in samples.filter("subset = 'train'").collect()
    ]


def test_every_message_is_either_clean_or_quarantined(spark, awkward, tmp_path):
    _run_cli(
        f"validate-feed --feed {awkward.folder}/price_bars.parquet --output {tmp_path}"
    )
    clean_ids, quarantined_ids = (
        [
            row.bar_id
            for row in read_table(spark, f"{tmp_path}/{name}")
            .select("bar_id")
            .collect()
        ]
        for name in ("clean", "quarantine")
    )
    assert set(clean_ids) == {
        bar["bar_id"] for bars in awkward.clean_bars.values() for bar in bars
    }
    assert sorted(clean_ids + quarantined_ids) == sorted(
        {row["bar_id"] for row in awkward.rows("price_bars")}
    )
