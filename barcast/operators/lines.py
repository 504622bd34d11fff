"""Parse the lines of price CSV files into typed bars."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.csv_fields import (
    get_header_positions,
    parse_header,
    has_valid_quoting,
    parse_date,
    parse_number,
    split_quoted_fields,
)
from barcast.functions.timeline import DATE_SPAN, date_fraction
from barcast.operators.joins import attach
from barcast.schema import MEASURES

LINE_KEY = ("file_id", "line_no")
DAY_KEY = ("symbol", "date")
FIELDS = ("date", *MEASURES)

_EXTRA_FIELDS_SQL = (
    "filter(_fields, (field, place) -> NOT array_contains(layout, place + 1))"
)


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return all lines except each file's header line."""
    return lines.filter("line_no > 1")


def get_data_lines_with_headers(lines: DataFrame) -> DataFrame:
    """Return the data lines joined with their file's ``header`` and column ``layout``."""
    layout = get_header_positions(parse_header("line")).alias("layout")
    headers = lines.filter("line_no = 1").select(
        "file_id", F.col("line").alias("header"), layout
    )
    return attach(get_data_lines(lines), headers, ["file_id"], "left")


def parse_lines(
    lines: DataFrame,
    by_header: bool = False,
    quoted: bool = False,
    extras: bool = False,
) -> DataFrame:
    """Split data lines on commas and parse them into a date and six numbers.

    Fields are read in the default order, or by the file's ``layout`` if ``by_header`` is set. An
    invalid line keeps its raw text and gets a ``reason``: bad_header, blank, field_count, bad_date
    or bad_number. For the last two, ``bad_field`` is the 1-based position of the invalid field.

    ``quoted`` parses the output of ``read_csv_lines`` as standard CSV, by header: fields may be
    quoted, and a stray or unclosed quote is reported as bad_quoting. Additional columns are
    ignored, or collected in an ``extras`` column if ``extras`` is set. Whitespace is not trimmed,
    and multiline fields are not supported.
    """
    fields = F.split("line", ",")
    expected_count = F.lit(len(FIELDS))
    if quoted:
        lines = lines.withColumn("layout", F.col("quoted_layout"))
        by_header, fields, expected_count = (
            True,
            split_quoted_fields("line"),
            F.col("width"),
        )
    positions = [
        f"layout[{index}]" if by_header else f"{index + 1}"
        for index in range(len(FIELDS))
    ]
    raw_date, *raw_numbers = (
        F.expr(f"try_element_at(_fields, {pos})") for pos in positions
    )
    parsed_fields = F.struct(
        parse_date(raw_date).alias("date"),
        *(
            parse_number(text).alias(measure)
            for text, measure in zip(raw_numbers, MEASURES)
        ),
        (F.size("_fields") != expected_count).alias("_miscounted"),
        (~has_valid_quoting("line") if quoted else F.lit(False)).alias("_misquoted"),
        *([F.expr(_EXTRA_FIELDS_SQL).alias("extras")] if extras else []),
    )
    bad_field_sql = " ".join(
        f"WHEN {name} IS NULL THEN {pos}" for name, pos in zip(FIELDS, positions)
    )
    reason_sql = f"""CASE WHEN {"layout IS NULL" if by_header else "false"} THEN 'bad_header'
                      WHEN trim(line) = '' THEN 'blank'
                      WHEN _misquoted THEN 'bad_quoting'
                      WHEN _miscounted THEN 'field_count'
                      WHEN date IS NULL THEN 'bad_date'
                      WHEN {" + ".join(MEASURES)} IS NULL THEN 'bad_number' END"""
    return (
        lines.withColumn("_fields", fields)
        # The generator blocks pushdown of later filters, so each field is parsed only once.
        .select("*", F.inline(F.array(parsed_fields)))
        .withColumn("reason", F.expr(reason_sql))
        .withColumns(
            {
                "bad_field": F.expr(
                    f"if(reason IN ('bad_date', 'bad_number'), CASE {bad_field_sql} END, NULL)"
                ),
                "line": F.expr("if(reason IS NULL, NULL, line)"),
            }
        )
        .drop(
            "_fields",
            "_miscounted",
            "_misquoted",
            "header",
            "layout",
            "quoted_layout",
            "width",
        )
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter("reason IS NULL").drop("reason", "bad_field", "line")


def filter_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    invalid_lines = parsed_lines.filter("reason IS NOT NULL")
    return invalid_lines.select(*LINE_KEY, "symbol", "reason", "bad_field", "line")


def daily_series(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate to one bar per symbol and date, keeping the latest by file, then line number."""
    latest = valid_lines.groupBy(*DAY_KEY).agg(
        F.max(F.struct(*LINE_KEY, *MEASURES)).alias("line")
    )
    return latest.select(*DAY_KEY, "line.*").drop(*LINE_KEY)


def dated_bars(
    valid_lines: DataFrame, span: tuple[datetime.date, datetime.date] = DATE_SPAN
) -> DataFrame:
    """Return each valid line with ``date_range``, its date's fractional position in ``span``."""
    date_range = date_fraction("date", span).alias("date_range")
    return valid_lines.select(*LINE_KEY, "symbol", *FIELDS, date_range)
