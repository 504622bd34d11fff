"""Test the ranking, join, scaling, split and window operators."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.functions.timeline import date_fraction, subset_by_rank
from barcast.operators import joins, ranking
from barcast.operators.bars import current_bars
from barcast.operators.joins import attach
from barcast.operators.ranking import top_n_per_key, with_positions
from barcast.operators.samples import (
    SplitSeries,
    build_sequential_batches,
    shuffle_epochs,
)
from barcast.operators.scaling import Scaler
from barcast.operators.splits import split_by_elapsed_time, split_by_rank
from barcast.operators.windows import collect_last_bars, with_histories
from barcast.plans.deliveries_sql import CSV_ORDER_AUDIT
from barcast.plans.training_sql import EARLY_STOPPING_REPLAY
from barcast.reports import csv_audit
from barcast.reports.training_logs import replay_early_stopping
from barcast.runtime import materialize
from barcast.sources.tables import load_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.frames import make_bar, get_physical_plan, table, make_sine_samples


@pytest.fixture
def ramp(spark):
    """Return 11 consecutive daily bars with closes increasing from 10 to 20."""
    bars = [make_bar(day, "R", day, 10.0 + day, volume=0.1) for day in range(11)]
    return current_bars(table(spark, "price_bars", bars))


@pytest.fixture
def skewed(spark):
    """Return rows with a sequential ``id``, 90% under one hot key and some with a null key."""
    key_expr = "CASE WHEN id % 10 > 0 THEN 'hot' WHEN id % 70 > 0 THEN string(id % 70) END AS key"
    return spark.range(4000).selectExpr("id", key_expr).repartition(3)


def _max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_positions_match_row_number_without_partition_skew(skewed, keys):
    numbered_df = with_positions(skewed, keys, [F.desc("id")])
    partition_clause = f"PARTITION BY {keys[0] if keys else 'id < 0'}"
    expected = skewed.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY id DESC) - 1 AS position",
        f"count(*) OVER ({partition_clause}) AS n_rows",
    )
    assert_same_rows(numbered_df, rows_of(expected))
    assert _max_partition_fraction(numbered_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(
    spark, skewed, monkeypatch, how
):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), (NULL, 2), ('10', 3), ('absent', 4) AS t(key, value)"
    )
    broadcast_df = attach(skewed, lookup_df, ["key"], how)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 200)
    salted_df = attach(skewed, lookup_df, ["key"], how)

    value_by_key = dict(lookup_df.collect())
    expected = [
        {**row, "value": value_by_key.get(row["key"])} for row in rows_of(skewed)
    ]
    expected = [row for row in expected if how == "left" or row["value"]]
    assert_same_rows(broadcast_df, expected)
    assert_same_rows(salted_df, expected)
    assert "SortMergeJoin" in get_physical_plan(
        salted_df
    ) and "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert _max_partition_fraction(salted_df) < 0.4


def test_salting_distributes_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    duplicates_df = spark.range(0, 6400, 1, 256).selectExpr(
        "'hot' AS key", "'same' AS text"
    )
    salted_df = attach(
        duplicates_df, spark.sql("SELECT 'hot' AS key, 1 AS value"), ["key"]
    )
    assert salted_df.groupBy("value").count().collect() == [(1, 6400)]
    assert _max_partition_fraction(salted_df) < 0.4


def test_salting_preserves_unhashable_columns(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = skewed.selectExpr(
        "*",
        "map('id', id) AS tags",
        "array(struct(map(id, 1))) AS nested",
        "parse_json(string(id)) AS loose",
        "id AS `odd ``a.b```",
    )
    salted_df = attach(
        df, spark.sql("SELECT 'hot' AS key, 1 AS value"), ["key"], "left"
    )
    assert salted_df.dtypes == [*df.dtypes, ("value", "int")]
    intact_counts = (
        salted_df.filter("tags.id = id AND int(loose) = id").groupBy("value").count()
    )
    assert dict(intact_counts.collect()) == {1: 3600, None: 400}


def test_date_join_pushes_down_range_filter(spark):
    dates_df = spark.range(90).selectExpr("date_add('2020-01-01', int(id)) AS date")
    joined_df = attach(
        materialize(dates_df), dates_df.filter("month(date) = 2"), ["date"]
    )
    assert "GreaterThanOrEqual(date,2020-02-01)" in get_physical_plan(joined_df)
    assert joined_df.count() == 29


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_key(skewed, limit):
    ranked_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) AS rank"
    )
    expected = rows_of(ranked_df.filter(f"rank <= {limit}"))
    assert_same_rows(top_n_per_key(skewed, ["key"], ["id"], limit), expected)


def test_hot_keys_are_reduced_map_side_before_shuffle(spark, awkward):
    feed = load_table(spark, awkward.folder, "price_bars")
    assert "partial_max_by" in get_physical_plan(current_bars(feed))
    assert "row_number(), 30, Partial" in get_physical_plan(
        collect_last_bars(current_bars(feed), 30)
    )


def test_deduplication_allows_predicate_pushdown_and_column_pruning(spark, awkward):
    bars = current_bars(load_table(spark, awkward.folder, "price_bars"))
    plan = get_physical_plan(bars.filter("symbol = 'HOT'").select("close"))
    assert "EqualTo(symbol,HOT)" in plan
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,ts:timestamp_ntz,close:double>"
        in plan
    )


@pytest.mark.parametrize(("length", "ordered"), [(1, False), (3, True)])
def test_histories_span_blocks_and_preserve_null_positions(skewed, length, ordered):
    df = skewed.selectExpr("*", "if(id % 13 = 0, NULL, id) AS x")
    histories_df = with_histories(
        with_positions(df, ["key"], ["id"]), length, ["key"], ["x"], ordered
    )
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    lags = ", ".join(
        f"lag(x, {offset}) {over_clause}" for offset in range(length, 0, -1)
    )
    lagged_df = df.selectExpr(
        "*", f"array({lags}) AS past_x", f"row_number() {over_clause} AS n"
    )
    expected = lagged_df.filter(f"n > {length}").drop("n").orderBy("key", "id")
    assert_same_rows(histories_df.drop("position", "n_rows"), rows_of(expected))
    assert _max_partition_fraction(histories_df) < 0.4
    if ordered:
        assert histories_df.select("id").collect() == expected.select("id").collect()


def test_boundary_row_is_in_earlier_split_by_rank_and_later_split_by_elapsed_time(ramp):
    df = ramp.withColumn("day", F.unix_date(F.to_date("ts")))
    by_rank = split_by_rank(df, ["day"])
    by_time = split_by_elapsed_time(df, "day", keys=[])
    assert dict(by_rank.groupBy("subset").count().collect()) == {
        "train": 9,
        "val": 1,
        "test": 1,
    }
    assert dict(by_time.groupBy("subset").count().collect()) == {
        "train": 8,
        "val": 1,
        "test": 2,
    }


def test_five_year_series_splits_at_expected_dates(spark):
    dates_df = spark.range(1825).selectExpr("date_add('2015-11-23', int(id)) AS date")
    end_dates = (
        split_by_rank(dates_df, ["date"], keys=[]).groupBy("subset").agg(F.max("date"))
    )
    assert dict(end_dates.collect()) == {
        "train": dt.date(2019, 11, 21),
        "val": dt.date(2020, 5, 21),
        "test": dt.date(2020, 11, 20),
    }
    assert dates_df.filter(date_fraction("date") == 0.5).first().date == dt.date(
        2018, 5, 23
    )


def test_invalid_arguments_are_rejected(ramp):
    with pytest.raises(ValueError, match="ascending edges"):
        subset_by_rank(F.lit(0), F.lit(1), edges=[0.9, 0.8])
    with pytest.raises(ValueError, match="must end after it starts"):
        date_fraction("date", (dt.date(2020, 1, 1), dt.date(2020, 1, 1)))
    with pytest.raises(ValueError, match="history length"):
        with_histories(ramp, 0)


def test_val_history_includes_train_rows_and_is_scaled_with_train_statistics(ramp):
    val_sample = (
        SplitSeries.of(ramp, ["ts"], train_only=True)
        .samples(3)
        .filter("subset = 'val'")
        .first()
    )
    stddev = math.sqrt(60 / 9)
    assert [*val_sample.past_close, val_sample.close] == pytest.approx(
        [x / stddev for x in (2, 3, 4, 5)]
    )
    assert val_sample.past_volume == [0, 0, 0]


@pytest.mark.parametrize("keys", [["symbol"], []])
def test_loaded_scaler_applies_saved_population_statistics(spark, ramp, tmp_path, keys):
    Scaler.fit(ramp, keys).save(str(tmp_path))
    held_out_df = table(
        spark, "price_bars", [make_bar(1, "R", 50, 25.0, volume=2.1, low=math.inf)]
    )
    scaler = Scaler.load(spark, str(tmp_path)).stored()
    standardized = scaler.standardize(held_out_df).first()
    assert (standardized.close, standardized.volume) == pytest.approx(
        (math.sqrt(10), 2)
    )
    assert standardized.low is None
    assert math.isnan(
        scaler.standardize(held_out_df, constant_to_nan=True).first().volume
    )
    min_max_scaled = scaler.to_unit_range(held_out_df).first()
    assert (min_max_scaled.close, min_max_scaled.volume) == (1.5, None)


def test_shuffle_order_is_random_and_independent_of_partitioning(spark):
    n = 2500
    samples = spark.range(n).selectExpr("id div 20 AS file_id", "id % 20 AS record_no")

    def get_shuffled_positions(df):
        shuffled_df = shuffle_epochs(df, 2).orderBy("epoch", "file_id", "record_no")
        return shuffled_df.toArrow()["position"].to_numpy().reshape(2, n)

    epoch_positions = get_shuffled_positions(samples)
    assert (epoch_positions == get_shuffled_positions(samples.repartition(7))).all()
    correlations = np.corrcoef([np.arange(n), *epoch_positions]) - np.eye(3)
    assert np.abs(correlations).max() < 5 / math.sqrt(n)
    assert (np.abs(np.diff(epoch_positions)) == 1).mean() < 0.01


def test_early_stopping_tracks_best_epoch_across_blocks(spark, awkward, monkeypatch):
    monkeypatch.setattr(ranking, "RUNNING_BLOCK_ROWS", 4)
    replayed_df = replay_early_stopping(load_table(spark, awkward.folder, "epoch_logs"))
    assert_same_rows(replayed_df, awkward.sql(EARLY_STOPPING_REPLAY))


def test_date_order_is_checked_across_chunks(spark, awkward, monkeypatch):
    monkeypatch.setattr(csv_audit, "CHUNK_LINES", 3)
    audit_df = csv_audit.audit_date_order(
        load_table(spark, awkward.folder, "csv_lines")
    )
    assert_same_rows(audit_df, awkward.sql(CSV_ORDER_AUDIT))


def test_sequential_batches_contain_all_inputs_in_stored_order(spark):
    samples = make_sine_samples(spark, 50).filter("subset = 'val'")
    batches = sorted(
        build_sequential_batches(samples.repartition(3), batch_size=2).collect()
    )
    assert [batch.n_samples for batch in batches] == [2, 2, 1]
    flattened_rows = [
        row
        for batch in batches
        for row in zip(batch.past_low, batch.open, batch.labels)
    ]
    assert flattened_rows == samples.select("past_low", "open", "close").collect()
