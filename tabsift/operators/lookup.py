"""Broadcast and salted joins against derived tables whose size is only known at runtime."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tabsift.functions.cells import column
from tabsift.session import get_broadcast_limit, get_shuffle_partitions
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint

# Per-row memory overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64

_HOT_KEY_SAMPLE_FRACTION = 0.01
_STREAM_SALTS = 16
_KEY_HASH = "_key_hash"
_N_SALTS = "_n_salts"
_SALT = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return (
        octet_length(struct(*map(column, df.columns)).cast("string")).cast("bigint")
        + ROW_OVERHEAD_BYTES
    )


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> SizedTable:
        """Checkpoint ``df`` and collect its size metrics in the same job."""
        observation = Observation()
        checkpointed_df = checkpoint(
            df.observe(
                observation,
                F.count("*").alias("n_rows"),
                F.sum(estimate_row_bytes(df)).alias("n_bytes"),
            )
        )
        return cls(
            checkpointed_df,
            observation.get.get("n_rows", 0),
            observation.get.get("n_bytes") or 0,
        )

    @classmethod
    def measure_parts(
        cls, materialized_df: DataFrame, key: str
    ) -> dict[int, SizedTable]:
        """Split an already materialized DataFrame by a low-cardinality ``key`` and measure each subset."""
        sizes = (
            materialized_df.select(key, estimate_row_bytes(materialized_df).alias("n"))
            .groupBy(key)
            .agg(F.count("*"), F.sum("n"))
            .collect()
        )
        return {
            key_value: cls(
                materialized_df.where(col(key) == key_value), n_rows, n_bytes
            )
            for key_value, n_rows, n_bytes in sizes
        }

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or process in a single task."""
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        hot_keys: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Add this table's non-key columns to ``facts`` with a null-safe inner or left join.

        Small tables are broadcast; large tables use `join_salted`.
        """
        if self.is_small:
            return _join_on_keys(facts, broadcast(self.rows), on, how)
        return join_salted(facts, self.rows, on, how, hot_keys and hot_keys())


def join_salted(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``facts`` in proportion to their frequency to mitigate skew.

    Hot keys are sampled from ``facts`` unless precomputed with `find_hot_keys`. A stream cannot be
    sampled, so without ``hot_keys`` each of its keys gets a small, fixed number of salts.
    """
    if hot_keys is None and not facts.isStreaming:
        hot_keys = find_hot_keys(facts, on)
    # Salt by partition ID: it is stable across task retries and separates duplicate rows in different partitions.
    salted_facts_df = _with_salt(
        facts, on, hot_keys, pmod(spark_partition_id(), col(_N_SALTS))
    )
    salted_lookup_df = _with_salt(
        lookup_df, on, hot_keys, explode(sequence(lit(0), col(_N_SALTS) - 1))
    )
    return _join_on_keys(
        salted_facts_df, salted_lookup_df.hint("merge"), [*on, _SALT], how
    ).drop(_SALT)


def shuffle_left_join(
    facts: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join pre-aggregated ``facts`` to a ``lookup_df`` that grows with the data, using a sort-merge join.

    Without the hint, Spark would broadcast the lookup table whenever its compressed files look small.
    """
    return facts.join(lookup_df.hint("merge"), join_key, "left")


def _join_on_keys(
    facts: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return facts.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Estimate the salt count for the most frequent join keys, returning at most one row per shuffle partition."""
    spark = facts.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    key_counts_df = (
        facts.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*on).alias(_KEY_HASH))
        .rollup(_KEY_HASH)
        .count()
    )
    # The rollup's grand total sorts first.
    top_counts = key_counts_df.orderBy(desc("count"), asc_nulls_first(_KEY_HASH)).take(
        n_partitions + 1
    )
    salt_counts = [
        (key_hash, math.ceil(n_partitions * count / top_counts[0]["count"]))
        for key_hash, count in top_counts[1:]
    ]
    return create_local_dataframe(
        spark, salt_counts, f"{_KEY_HASH} bigint, {_N_SALTS} int"
    )


def _with_salt(
    df: DataFrame, on: Sequence[str], hot_keys: DataFrame | None, salt: Column
) -> DataFrame:
    if hot_keys is None:
        return (
            df.withColumn(_N_SALTS, lit(_STREAM_SALTS))
            .withColumn(_SALT, salt)
            .drop(_N_SALTS)
        )
    joined_df = df.withColumn(_KEY_HASH, xxhash64(*on)).join(
        broadcast(hot_keys), _KEY_HASH, "left"
    )
    return (
        joined_df.fillna(1, _N_SALTS).withColumn(_SALT, salt).drop(_KEY_HASH, _N_SALTS)
    )
