"""Reshard TFRecord datasets or export them as serving instances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.instances import instance_json
from barcast.operators.samples import RECORD_KEY
from barcast.runtime import checkpoint, materialize, get_task_count
from barcast.schema import SUBSETS
from barcast.sources.record_frames import FRAME_OVERHEAD
from barcast.sources.record_sink import write_payloads
from barcast.sources.record_source import list_record_files, read_payloads
from barcast.sources.task_files import can_write_at_offsets
from barcast.sources.versions import VersionStore

_SHARD_NAME_PATTERN = r"(.*)-(\d+)-of-\d+"


def reshard(
    files: DataFrame, output: str, n_shards: int = 4, subsets: Sequence[str] = SUBSETS
) -> DataFrame:
    """Publish each subset's readable records, unchanged, as ``n_shards`` evenly sized files.

    Returns one row per shard, with its record count and its subset's totals. The counts come from
    reading the output back, which fails on any checksum mismatch.
    """
    spark = files.sparkSession
    records = read_payloads(files.filter(F.col("subset").isin(*subsets))).filter(
        "record_no > 0"
    )
    with VersionStore(spark, output).draft() as version:
        use_offsets = can_write_at_offsets(spark, version.path)
        write_payloads(records, version.path, "subset", subsets, n_shards, use_offsets)

    shard_files = list_record_files(spark, version.path).selectExpr(
        "*",
        "substring_index(uri, '/', -1) AS file_name",
        f"regexp_extract(file_name, r'{_SHARD_NAME_PATTERN}', 1) AS subset",
        f"int(regexp_extract(file_name, r'{_SHARD_NAME_PATTERN}', 2)) AS shard",
    )
    return (
        read_payloads(shard_files)
        .filter(
            "assert_true(coalesce(status, 'ok') = 'ok', status || ' in ' || uri) IS NULL"
        )
        .groupBy("subset", "shard", "file_name")
        .agg(
            F.expr("count(record_no) AS n_records"),
            F.expr(f"coalesce(sum(length(payload) + {FRAME_OVERHEAD}L), 0) AS n_bytes"),
        )
        .selectExpr(
            "* EXCEPT (n_bytes)",
            "sum(n_records) OVER (PARTITION BY subset) AS subset_records",
            "sum(n_bytes) OVER (PARTITION BY subset) AS subset_bytes",
        )
    )


def export_instances(samples: DataFrame, output: str) -> DataFrame:
    """Publish stored samples as unlabelled JSON Lines, partitioned by subset and in record order.

    Returns each sample's key, ``subset``, ``instance`` and ``label``.
    """
    spark = samples.sparkSession
    sort_cols = ["subset", *RECORD_KEY]
    instances = checkpoint(
        materialize(samples)
        .repartitionByRange(get_task_count(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *RECORD_KEY,
            "subset",
            instance_json().alias("instance"),
            F.expr("close AS label"),
        )
    )
    with VersionStore(spark, output).draft() as version:
        lines = instances.sortWithinPartitions(*sort_cols).select("subset", "instance")
        lines.write.partitionBy("subset").text(version.path)
    return instances
