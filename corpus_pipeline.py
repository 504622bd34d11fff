"""Build shuffled training shards from a raw corpus: filter, deduplicate, decontaminate, mix, shard.

``sf_dir`` is a folder with the tables ``documents``, ``labels`` and ``benchmark``.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barcast.llm.decontamination import drop_contaminated
from barcast.llm.jaccard_join import drop_near_duplicates
from barcast.llm.mixing import assign_cyclic_weights, mix
from barcast.llm.quality_classifier import RuleEnsemble
from barcast.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from barcast.llm.rows import materialize_with_cleanup
from barcast.llm.sharding import assign_shards, write_shards
from barcast.llm.tables import in_fold, read_table
from barcast.runtime import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the rule ensemble rejects. A third of the labels is held out for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    return RuleEnsemble.fit(docs, train_labels).keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the same total word count, with 0 to 3 copies per document."""
    return mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_copies=3
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each row."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards. Cluster settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into shuffled training shards."
    )
    parser.add_argument(
        "--tables", required=True, metavar="PATH", help="folder of input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="new folder for the shards"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with scratch_scope(spark):
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
