"""End-to-end pipeline tests on a synthetic corpus with low-quality texts, duplicates and benchmark leaks."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from barcast.runtime import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)

CLEAN = set(range(200))
JUNK = set(range(200, 260))
COPIES = set(range(300, 340))
LEAKS = set(range(400, 410))


def write_tables(spark, tables_dir, n_rows: int | None = None):
    rng = random.Random(12)
    benchmark_items = [(item_id, generate_text(rng, 25)) for item_id in range(10)]
    texts = {
        doc_id: generate_text(rng, rng.randint(100, 300)) for doc_id in sorted(CLEAN)
    }
    texts |= {
        doc_id: generate_text(rng, 150).replace(" ", "### ") for doc_id in sorted(JUNK)
    }
    texts |= {doc_id: texts[doc_id % 10] + " again" * (doc_id % 3) for doc_id in COPIES}
    texts |= {
        doc_id: f"{generate_text(rng, 150)} {benchmark_items[doc_id % 10][1]}"
        for doc_id in sorted(LEAKS)
    }
    rows = [*texts.items(), *make_edge_case_rows(long_words=3000)]
    rows = [(*row, rng.choice(["a", "a", "b", "c", None])) for row in rows]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows[:n_rows], "source string")
        ),
        "labels": spark.createDataFrame(labels[:n_rows], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items[:n_rows], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tables_dir}/{name}.parquet")
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    results = [write_tables(spark, tmp_path)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = results
    assert all(docs.dtypes == raw.dtypes for docs in results[:-1])

    def collect_generated_ids(docs) -> list[int]:
        return sorted(row.doc_id for row in docs.filter("doc_id < 1000").collect())

    assert collect_generated_ids(filtered) == sorted(CLEAN | COPIES | LEAKS)
    assert collect_generated_ids(deduplicated) == sorted(CLEAN | LEAKS)
    assert collect_generated_ids(decontaminated) == sorted(CLEAN)
    words_per_source = Counter()
    for row in mixed.collect():
        words_per_source[row.source] += len(split_words(row.text))
    targets = brute_force.compute_mix_targets(
        decontaminated.select("doc_id", "text", "source").collect()
    )
    assert words_per_source == pytest.approx(targets, rel=0.01)
    assert to_multiset(sharded, "doc_id", "text") == to_multiset(
        mixed, "doc_id", "text"
    )

    corpus_pipeline.main(["--tables", str(tmp_path), "--output", f"{tmp_path}/shards"])
    columns = "doc_id", "text", "shard", "slot"
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/shards"), *columns
    ) == to_multiset(sharded, *columns)


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_tables(spark, tmp_path, n_rows=0)
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("shard", "slot").count() == 0
    )
