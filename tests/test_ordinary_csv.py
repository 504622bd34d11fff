"""Test loading CSV files with quoted fields, extra columns and arbitrary column order."""

import datetime as dt
import gzip

import pytest

from barcast.cli import main
from barcast.sources.versions import VersionStore, read_table
from tests.support.awkward_tables import HEADER

VALUES = "2020-01-02,1,2,3,4,5,6"
LONG = '"' * 50_000

# Synthetic cases: (line, expected status, extra fields or None if the line is invalid).
CSV_LINE_CASES = [
    (f"a,{VALUES},", "ok", ["a", ""]),
    ('"a, ""b""","2020-1-2"," 1",2,3,4,5,"6", c ', "ok", ['a, "b"', " c "]),
    (f'"",{VALUES},"{LONG}{LONG}"', "ok", ["", LONG]),
    (f'a"b,{VALUES},c', "bad_quoting", None),
    (f' "a",{VALUES},c', "bad_quoting", None),
    (f'"a"b,{VALUES},c', "bad_quoting", None),
    (f'a,{VALUES},"c""', "bad_quoting", None),
    ('"', "bad_quoting", None),
    ("", "field_count", None),
    ("," * 50_000, "field_count", None),
    (f'"a,{VALUES}",c', "field_count", None),
    ("a,2020-02-30,1,2,3,4,5,6,c", "bad_value", None),
    ('a,2020-01-02,"1,000",2,3,4,5,6,c', "bad_value", None),
]


def test_strict_load_fails_on_malformed_line_without_publishing_bars(spark, tmp_path):
    (tmp_path / "x.csv").write_text(f'{HEADER},Note\n{VALUES},a\n{VALUES},"b\n')
    with pytest.raises(SystemExit, match="line 3 .* bad_quoting"):
        main(
            [
                "load-csv",
                "--input",
                f"{tmp_path}/x.csv",
                "--output",
                f"{tmp_path}/o",
                "--strict",
            ]
        )
    assert VersionStore(spark, f"{tmp_path}/o/bars").latest() is None
