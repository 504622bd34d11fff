"""Data quality checks for incoming CSV files, represented as a DataFrame of raw lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.csv_fields import (
    NULL_MARKERS,
    parse_header,
    parse_date,
    parse_number,
)
from barcast.operators.lines import get_data_lines, parse_lines
from barcast.runtime import materialize

CHUNK_LINES = 65_536


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column names and the narrowest type that fits each column's values.

    Only lines with the same field count as their header are considered. Fields are aggregated by
    line width first, so the header is joined to the aggregates rather than to every line.
    """
    text = F.col("text")
    field_type = (
        F.when(text.isin(*NULL_MARKERS), "missing")
        .when(parse_date(text).isNotNull(), "date")
        .when(parse_number(text).isNull(), "string")
        .when(text.rlike("[.eE]"), "double")
        .otherwise("integer")
    )
    column_key = ["file_id", "width", "index"]
    column_stats = (
        _fields(get_data_lines(lines).withColumn("fields", F.split("line", ",")))
        .groupBy(*column_key, field_type.alias("kind"))
        .count()
        .groupBy(*column_key)
        .agg(
            F.expr("collect_set(nullif(kind, 'missing')) AS kinds"),
            F.expr("sum(count) FILTER (WHERE kind != 'missing') AS n_values"),
            F.expr("sum(count) FILTER (WHERE kind = 'missing') AS n_missing"),
        )
    )
    header_fields = _fields(
        lines.filter("line_no = 1").withColumn("fields", parse_header("line"))
    )
    return header_fields.join(column_stats, column_key, "left").selectExpr(
        "file_id",
        "index + 1 AS position",
        "text AS name",
        """CASE WHEN n_values IS NULL THEN 'empty'
                WHEN size(kinds) = 1 THEN kinds[0]
                WHEN sort_array(kinds) = array('double', 'integer') THEN 'double'
                ELSE 'string' END AS inferred_type""",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_missing, 0) AS n_missing",
    )


def _fields(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "file_id", "size(fields) AS width", "posexplode(fields) AS (index, text)"
    )


def audit_date_order(lines: DataFrame) -> DataFrame:
    """Check that each file's valid lines have strictly increasing dates, and count violations.

    Consecutive dates are compared within chunks of lines, and then across chunk boundaries.
    """
    dates = materialize(
        parse_lines(lines).selectExpr(
            "file_id",
            "line_no",
            f"line_no div {CHUNK_LINES} AS chunk",
            "if(line_no > 1 AND reason IS NULL, date, NULL) AS date",
        )
    )
    chunk_window = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    file_window = Window.partitionBy("file_id").orderBy("chunk")
    preceding_rows = (Window.unboundedPreceding, -1)
    counts = (
        dates.withColumn(
            "previous",
            F.last("date", True).over(chunk_window.rowsBetween(*preceding_rows)),
        )
        .groupBy("file_id", "chunk")
        .agg(
            F.expr("count_if(line_no > 1) AS n_data_lines"),
            F.expr("count(date) AS n_valid"),
            F.expr("count_if(date < previous) AS n_backward"),
            F.expr(
                "min_by(date, line_no) FILTER (WHERE date IS NOT NULL) AS first_date"
            ),
            F.expr(
                "max_by(date, line_no) FILTER (WHERE date IS NOT NULL) AS last_date"
            ),
        )
        .withColumn(
            "previous",
            F.last("last_date", True).over(file_window.rowsBetween(*preceding_rows)),
        )
        .groupBy("file_id")
        .agg(
            F.expr("sum(n_data_lines) AS n_data_lines"),
            F.expr("sum(n_valid) AS n_valid"),
            F.expr("sum(n_backward) + count_if(first_date < previous) AS n_backward"),
        )
    )
    date_stats = dates.groupBy("file_id").agg(
        F.expr("min(date) AS min_date"),
        F.expr("max(date) AS max_date"),
        F.expr("count(DISTINCT date) AS n_dates"),
    )
    return counts.join(date_stats, "file_id").selectExpr(
        "file_id",
        "n_data_lines",
        "n_valid",
        "min_date",
        "max_date",
        "n_backward",
        "n_valid - n_dates AS n_repeated",
        "n_backward = 0 AND n_valid = n_dates AS in_order",
    )
