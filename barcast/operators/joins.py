"""Skew-resistant joins against lookup tables with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from barcast.runtime import materialize_with_metrics

BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 65_536
MAX_DATE_SPANS = 16
MAX_IN_LIST_BYTES = 16 << 10

_SALT = "_salt"
_NUM_SALTS = "_salts"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, and its estimated size in bytes.

    ``days`` maps each date key to its distinct values as sorted epoch days. These lists stay small
    because dates have low cardinality. A null date counts as day 0.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int
    days: dict[str, list[int]]

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``lookup_df``, collecting its size and date key values in the same pass."""
        date_keys = [
            name for name, dtype in lookup_df.dtypes if name in keys and dtype == "date"
        ]
        table, metrics = materialize_with_metrics(
            lookup_df,
            n_bytes=F.expr(f"coalesce(sum({_row_size_sql(lookup_df.schema)}), 0)"),
            **{f"days_{key}": F.collect_set(to_epoch_days(key)) for key in date_keys},
        )
        return cls(
            table,
            keys,
            metrics["n_bytes"],
            {k: sorted(metrics[f"days_{k}"]) for k in date_keys},
        )

    def on_its_days(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the lookup's date ranges, using predicates that allow data skipping."""
        for key, days in self.days.items():
            template = f"`{key}` BETWEEN date_from_unix_date({{}}) AND date_from_unix_date({{}})"
            predicates = [
                template.format(*day_range) for day_range in _merge_day_ranges(days)
            ]
            df = df.filter(" OR ".join([f"`{key}` IS NULL", *predicates]))
        return df

    def text_values(self) -> dict[str, list[str]]:
        """Return each string key's non-null values if the table fits in ``MAX_IN_LIST_BYTES``."""
        string_keys = [
            name
            for name, dtype in self.table.dtypes
            if name in self.keys and dtype == "string"
        ]
        if not string_keys or self.n_bytes > MAX_IN_LIST_BYTES:
            return {}
        rows = self.table.select(string_keys).collect()
        return {
            name: sorted({row[name] for row in rows} - {None}) for name in string_keys
        }

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup's columns to ``df`` with a null-safe inner or left join.

        A table within ``BROADCAST_BYTES`` is broadcast. A larger one uses a shuffle join with hot
        keys salted across tasks. With no join keys, the table's single row is added as constants.
        An inner join also filters on the date keys to allow data skipping.
        """
        if how == "inner":
            df = self.on_its_days(df)
        if not self.keys:
            scalar_row = self.table.select(F.struct("*")).scalar()
            return (
                df.withColumn("_only", scalar_row).select("*", "_only.*").drop("_only")
            )
        if self.n_bytes <= BROADCAST_BYTES:
            return _join_on_keys(df, F.broadcast(self.table), self.keys, how)
        return self._attach_salted(df, how)

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches, without a shuffle.

        Rows are matched on the longest key prefix that is small enough to broadcast.
        """
        prefix_lookup = self._leading_keys
        if prefix_lookup is None:
            return df, df.limit(0)
        broadcast_df = F.broadcast(prefix_lookup.table)
        candidates = _join_on_keys(
            prefix_lookup.on_its_days(df), broadcast_df, prefix_lookup.keys, "semi"
        )
        return candidates, _join_on_keys(df, broadcast_df, prefix_lookup.keys, "anti")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` with the lookup, shuffling only the candidate matches from ``sift``."""
        candidates, unmatched = self.sift(df)
        if self.n_bytes <= BROADCAST_BYTES:
            return unmatched
        return unmatched.unionByName(
            _join_on_keys(candidates, self.table, self.keys, "anti")
        )

    @cached_property
    def _leading_keys(self) -> "Lookup | None":
        if self.n_bytes <= BROADCAST_BYTES:
            return self
        keys = list(self.keys[:-1])
        return (
            Lookup.of(self.table.select(keys).distinct(), keys)._leading_keys
            if keys
            else None
        )

    def _attach_salted(self, df: DataFrame, how: str) -> DataFrame:
        key_counts, metrics = materialize_with_metrics(
            df.groupBy(*self.keys).count(), total=F.sum("count")
        )
        threshold = (metrics["total"] or 0) // MAX_HOT_KEYS + 1
        # Fewer than MAX_HOT_KEYS keys can exceed the threshold, which bounds the broadcast size.
        hot_keys = F.broadcast(
            key_counts.filter(f"count > {threshold}").select(
                *self.keys, F.expr(f"ceil(count / {threshold})").alias(_NUM_SALTS)
            )
        )
        num_salts_sql = f"coalesce({_NUM_SALTS}, 1)"
        hashed = _join_on_keys(
            df.withColumn(_SALT, _row_hash(df)), hot_keys, self.keys, "left"
        )
        salted = hashed.withColumn(
            _SALT, F.expr(f"pmod({_SALT}, {num_salts_sql})")
        ).drop(_NUM_SALTS)
        all_salts = F.expr(f"explode(sequence(0L, {num_salts_sql} - 1))")
        replicated = _join_on_keys(self.table, hot_keys, self.keys, "left").withColumn(
            _SALT, all_salts
        )
        salted_lookup = replicated.drop(_NUM_SALTS).hint("merge")
        return _join_on_keys(salted, salted_lookup, [*self.keys, _SALT], how).drop(
            _SALT
        )


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which must have one row per key. See ``Lookup``."""
    return Lookup.of(lookup_df, keys).attach(df, how)


def to_epoch_days(date_col: str) -> Column:
    """Convert a date column to days since 1970-01-01, mapping null to 0."""
    return F.expr(f"coalesce(unix_date(`{date_col}`), 0)")


def _merge_day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Merge sorted days into at most ``MAX_DATE_SPANS`` ranges, splitting at the widest gaps."""
    gap_indices = [i for i in range(1, len(days)) if days[i] > days[i - 1] + 1]
    split_indices = sorted(
        sorted(gap_indices, key=lambda i: days[i - 1] - days[i])[: MAX_DATE_SPANS - 1]
    )
    bounds = zip([0, *split_indices], [*split_indices, len(days)])
    return [(days[start], days[end - 1]) for start, end in bounds if end]


def _row_hash(df: DataFrame) -> Column:
    """Hash each row together with its partition ID.

    The hash is stable across task retries, but spreads out duplicates from different partitions.
    """
    names = [
        field.name.replace("`", "``")
        for field in df.schema
        if _is_hashable(field.dataType)
    ]
    return F.xxhash64(F.spark_partition_id(), *(f"`{name}`" for name in names))


def _is_hashable(kind: DataType) -> bool:
    """Return whether Spark can hash this type, i.e. it contains no map or variant."""
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _row_size_sql(schema: StructType, parent: str = "") -> str:
    """Build SQL estimating a row's size in memory: 8 bytes per field plus variable-length data."""
    terms = [str(8 * len(schema) + 32)]
    for field in schema:
        name = f"{parent}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType):
            terms.append(f"coalesce(8L * octet_length(to_json({name})), 0)")
    return " + ".join(terms)


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
