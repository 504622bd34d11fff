"""Shared pieces of the DuckDB SQL that states what the queries return.

Each ``*_sql`` module restates its neighbour's queries in the plainest way, with no regard for
scale, over views named like the source tables. The tests compare the two.
"""

from barcast.schema import CSV_HEADER_NAMES, MEASURES


def format_per_measure(template: str, separator: str = ", ") -> str:
    """The template once per measure, with the measure's name put for ``{m}``."""
    return separator.join(template.replace("{m}", measure) for measure in MEASURES)


def is_number(text: str) -> str:
    spelling = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    small = f"abs(try_cast({text} AS DOUBLE)) < 1e38"
    return f"coalesce(regexp_full_match({text}, '{spelling}') AND {small}, false)"


def is_date(text: str) -> str:
    spelling = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    real = f"try_cast({text} AS DATE) >= DATE '0001-01-01'"
    return f"coalesce(regexp_full_match({text}, '{spelling}') AND {real}, false)"


def _valid_lines_sql(split_lines: str) -> str:
    places = {measure: f"f[{place}]" for place, measure in enumerate(MEASURES, 2)}
    numbers = ", ".join(
        f"try_cast({text} AS DOUBLE) AS {name}" for name, text in places.items()
    )
    return f"""(
        SELECT file_id, line_no, symbol, file_role, try_cast(f[1] AS DATE) AS date, {numbers}
        FROM ({split_lines})
        WHERE line_no > 1 AND len(string_split(line, ',')) = 7 AND {is_date("f[1]")}
          AND {" AND ".join(map(is_number, places.values()))})"""


def ranked_sql(bars: str, time: str) -> str:
    """Bars with their zero-based rank ``r``, their symbol's count ``n``, and their ``subset``."""
    return f"""(
        SELECT *, CASE WHEN 10 * r <= 8 * (n - 1) THEN 'train'
                       WHEN 10 * r <= 9 * (n - 1) THEN 'val' ELSE 'test' END AS subset
        FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {time}) - 1 AS r,
                     count(*) OVER (PARTITION BY symbol) AS n FROM {bars}))"""


def scaled_sql(bars: str, fitted_on: str, constant: str = "1") -> str:
    """Bars as z-scores; ``constant`` is the divisor of a measure that was constant in the fit."""
    finite = format_per_measure("CASE WHEN isfinite({m}) THEN {m}::DOUBLE END AS {m}")
    statistics = format_per_measure(
        "CASE WHEN min({m}) = max({m}) THEN min({m}) ELSE avg({m}) END AS mean_{m}, "
        f"CASE WHEN min({{m}}) = max({{m}}) THEN {constant} ELSE stddev_pop({{m}}) END AS by_{{m}}"
    )
    return f"""(
        SELECT bars.* REPLACE ({format_per_measure("({m} - mean_{m}) / by_{m} AS {m}")})
        FROM (SELECT * REPLACE ({finite}) FROM {bars}) bars
        LEFT JOIN (SELECT symbol, {statistics}
                   FROM (SELECT symbol, {finite} FROM {fitted_on}) GROUP BY symbol)
        USING (symbol))"""


def windowed_sql(bars: str, time: str, length: int = 30) -> str:
    """The bars that have ``length`` earlier ones, with those in ``past_*``."""
    return f"""(
        SELECT *, {format_per_measure("list({m}) OVER earlier AS past_{m}")} FROM {bars}
        WINDOW earlier AS (PARTITION BY symbol ORDER BY {time}
                           ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {time}) > {length})"""


def unpivot_measures_sql(bars: str) -> str:
    """One row per bar and ``measure``, with its ``value``."""
    names = format_per_measure("'{m}'")
    return f"(SELECT *, unnest([{names}]) AS measure, unnest([{MEASURE_COLUMNS}]) AS value FROM {bars})"


MEASURE_COLUMNS = format_per_measure("{m}")
HISTORY_COLUMNS = format_per_measure("past_{m}")
ALL_FINITE = format_per_measure("isfinite({m})", " AND ")
NAN = "'NaN'::DOUBLE"
STATISTICS = """count(*) AS n, avg(value) AS mean,
    CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std,
    min(value) AS min_value, max(value) AS max_value"""

_CURRENT_BARS_TEMPLATE = """(
    SELECT * FROM price_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL AND {}
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1)"""
_INITIAL_LOAD_FILTER = "received_at < TIMESTAMP '2020-10-01'"
CURRENT_BARS = _CURRENT_BARS_TEMPLATE.format("true")
CLEAN_BARS = f"(SELECT * FROM {CURRENT_BARS} WHERE {ALL_FINITE})"
INITIAL_CLEAN_BARS = f"(SELECT * FROM {_CURRENT_BARS_TEMPLATE.format(_INITIAL_LOAD_FILTER)} WHERE {ALL_FINITE})"
SPLIT_CLEAN_BARS = ranked_sql(CLEAN_BARS, "ts")
TRAIN_BARS = f"(SELECT * FROM {SPLIT_CLEAN_BARS} WHERE subset = 'train')"

HEADERS = """(
    SELECT file_id, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS names
    FROM csv_lines WHERE line_no = 1)"""
_FIELDS_BY_NAME = ", ".join(
    f"string_split(line, ',')[list_position(names, '{name}')]"
    for name in CSV_HEADER_NAMES
)
LINES_BY_POSITION = _valid_lines_sql(
    "SELECT *, string_split(line, ',') AS f FROM csv_lines"
)
LINES_BY_HEADER = _valid_lines_sql(
    f"""SELECT *, [{_FIELDS_BY_NAME}] AS f FROM csv_lines JOIN {HEADERS} USING (file_id)
        WHERE list_sort(names) = {sorted(CSV_HEADER_NAMES)}"""
)
DAILY_SERIES = f"""(
    SELECT * FROM {LINES_BY_HEADER}
    QUALIFY row_number() OVER (PARTITION BY symbol, date
                               ORDER BY file_id DESC, line_no DESC) = 1)"""
