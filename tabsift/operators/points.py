"""Schema of encoded rows.

Feature vectors are never materialized in dense form, since one column can have millions of levels.
Instead, a row stores one entry per source column: the scaled value for a numeric column, or the
index of the active one-hot slot for a categorical column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit, posexplode, when

from tabsift.functions.arrays import typed_literal

NUMBERS = "_numbers"  # array<double>: the scaled numeric columns
HOT_SLOTS = "_hot"  # array<bigint>: the active one-hot slot of each categorical column, or NO_SLOT
WEIGHT = "_weight"  # double: the number of source rows this row represents
GROUP = "_group"  # bigint: zero-based group ID; groups are processed independently

NO_SLOT = -1

# Sentinel dimension whose value is 1 in every row, so that its sum is the row count.
SIZE_DIM = -1


@dataclass(frozen=True)
class FeatureSpace:
    """A model's dimensions for each of ``n_groups``: numeric features first, then one dimension per one-hot slot.

    ``slot_ranges`` gives the valid slots for each entry of `HOT_SLOTS`. ``n_group_slots`` is an upper bound on
    the observed (group, slot) pairs, used when it is smaller than the full cross product.
    """

    n_numbers: int
    slot_ranges: tuple[range, ...] = ()
    n_groups: int = 1
    n_group_slots: float = math.inf

    @property
    def n_dims(self) -> int:
        return self.n_numbers + max(
            (slots.stop for slots in self.slot_ranges), default=0
        )

    @property
    def n_coordinates(self) -> int:
        """Upper bound on the total number of coordinates needed to store one center per group."""
        n_slots = sum(map(len, self.slot_ranges))
        return self.n_groups * self.n_numbers + min(
            self.n_groups * n_slots, self.n_group_slots
        )


@dataclass(frozen=True)
class Points:
    """Rows ready for clustering, with the encoded columns defined above alongside their original columns."""

    rows: DataFrame
    space: FeatureSpace


def explode_vector_entries(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Explode each encoded row into ``dim`` and ``value`` entries for its numeric features, `SIZE_DIM` and active slots."""
    dense_dims = [*range(space.n_numbers), SIZE_DIM]
    entries = posexplode(
        concat(typed_literal(dense_dims, "array<bigint>"), HOT_SLOTS)
    ).alias("_place", "_entry")
    is_dense = col("_place") < len(dense_dims)
    entry = col("_entry")
    entry_cols = {
        "dim": when(is_dense, entry).otherwise(entry + space.n_numbers),
        "value": coalesce(get(NUMBERS, "_place"), lit(1.0)),
    }
    return (
        df.select("*", entries)
        .where(is_dense | (entry != NO_SLOT))
        .withColumns(entry_cols)
        .drop("_place", "_entry")
    )
