"""DuckDB reference SQL for the queries over delivered CSV files."""

from barcast.plans.inputs_sql import (
    MEASURE_COLUMNS,
    HEADERS,
    LINES_BY_HEADER,
    LINES_BY_POSITION,
    format_per_measure,
    is_date,
    is_number,
    scaled_sql,
)

TEXT_SCAN = (
    "SELECT file_id, line_no, symbol, file_role, line FROM csv_lines WHERE line_no > 1"
)

CSV_SCHEMA_INFERENCE = f"""
WITH named AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS name
    FROM {HEADERS}),
fields AS (
    SELECT file_id, generate_subscripts(f, 1) AS position, unnest(f) AS text
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines) JOIN {HEADERS} USING (file_id)
    WHERE line_no > 1 AND len(f) = len(names)),
marked AS (SELECT *, text IN ('', 'null', 'NaN', 'N/A') AS missing FROM fields)
SELECT file_id, position, name,
       CASE WHEN count(*) FILTER (NOT missing) = 0 THEN 'empty'
            WHEN bool_and(missing OR {is_date("text")}) THEN 'date'
            WHEN bool_and(missing OR {is_number("text")} AND NOT regexp_matches(text, '[.eE]'))
                 THEN 'integer'
            WHEN bool_and(missing OR {is_number("text")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (NOT missing) AS n_values,
       count(*) FILTER (missing) AS n_missing
FROM named LEFT JOIN marked USING (file_id, position) GROUP BY file_id, position, name"""

_FIRST_INVALID_NUMBER = " ".join(
    f"WHEN NOT {is_number(f'f[{field_no}]')} THEN {field_no}"
    for field_no in range(2, 8)
)
CSV_LINE_QUARANTINE = f"""
WITH checked AS (
    SELECT *, CASE WHEN len(f) != 7 THEN NULL WHEN NOT {is_date("f[1]")} THEN 1
                   {_FIRST_INVALID_NUMBER} END AS bad_field
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines WHERE line_no > 1))
SELECT file_id, line_no, symbol,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank' WHEN len(f) != 7 THEN 'field_count'
            WHEN bad_field = 1 THEN 'bad_date' ELSE 'bad_number' END AS reason,
       bad_field, line
FROM checked WHERE len(f) != 7 OR bad_field IS NOT NULL"""

CSV_ORDER_AUDIT = f"""
WITH valid AS (
    SELECT file_id, line_no, date,
           lag(date) OVER (PARTITION BY file_id ORDER BY line_no) AS previous
    FROM {LINES_BY_POSITION})
SELECT file_id, count(*) FILTER (line_no > 1) AS n_data_lines, count(date) AS n_valid,
       min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (date < previous) AS n_backward,
       count(date) - count(DISTINCT date) AS n_repeated,
       n_backward = 0 AND n_repeated = 0 AS in_order
FROM csv_lines LEFT JOIN valid USING (file_id, line_no) GROUP BY file_id"""

ELAPSED_TIME_SPLIT = f"""
WITH timed AS (
    SELECT *, (date - DATE '1970-01-01') * 86400::BIGINT AS t FROM {LINES_BY_POSITION}),
bounded AS (
    SELECT *, min(t) OVER (PARTITION BY symbol) AS lo, max(t) OVER (PARTITION BY symbol) AS hi
    FROM timed)
SELECT file_id, line_no, symbol, t AS epoch_seconds, (t - lo) / nullif(hi - lo, 0) AS scaled_time,
       CASE WHEN hi = lo THEN NULL WHEN 10 * (t - lo) < 8 * (hi - lo) THEN 'train'
            WHEN 10 * (t - lo) < 9 * (hi - lo) THEN 'val' ELSE 'test' END AS subset
FROM bounded"""

DAILY_SERIES_UPSERT = f"""
SELECT symbol, date, {MEASURE_COLUMNS}, file_id, line_no,
       min(file_id) OVER (PARTITION BY symbol, date) AS first_file_id
FROM {LINES_BY_HEADER}
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY file_id DESC, line_no DESC) = 1"""

DATED_BARS_EXPORT = f"""
SELECT file_id, line_no, symbol, date, {MEASURE_COLUMNS}, (date - DATE '2015-11-23') / 1824 AS date_range
FROM {LINES_BY_POSITION}"""

JSONL_SINK = f"SELECT date, {MEASURE_COLUMNS}, date_range FROM ({DATED_BARS_EXPORT})"

TFRECORD_SINK_SHARDED = f"""
SELECT open::FLOAT AS open, close::FLOAT AS close, date_range::FLOAT AS date_range
FROM ({DATED_BARS_EXPORT})"""

_AS_FLOAT = format_per_measure("{m}::FLOAT AS {m}")
FIT_TRANSFORM_EXPORT = f"""
WITH narrowed AS (
    SELECT * REPLACE ({_AS_FLOAT}), close::FLOAT AS raw_close FROM {LINES_BY_POSITION}),
train AS (SELECT * FROM narrowed WHERE file_role = 'train')
SELECT file_id, line_no, symbol, file_role, {_AS_FLOAT}, raw_close
FROM {scaled_sql("narrowed", "train")}"""

TFRECORD_SINK = f"""
SELECT {MEASURE_COLUMNS}, raw_close FROM ({FIT_TRANSFORM_EXPORT}) WHERE file_role = 'train'"""
