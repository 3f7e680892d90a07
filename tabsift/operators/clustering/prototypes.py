"""Clustering around user-supplied prototype rows, such as representative members defined by an analyst."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, exists, expr, get, isnull

from tabsift.functions.arrays import array_without_codegen, typed_literal
from tabsift.operators.clustering.centers import (
    DISTANCES,
    Centers,
    with_nearest_cluster,
)
from tabsift.operators.clustering.kmeans import load_centers
from tabsift.operators.encoding import Encoding
from tabsift.operators.lookup import SizedTable
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NO_SLOT,
    NUMBERS,
    SIZE_DIM,
    explode_vector_entries,
)
from tabsift.operators.ranking import with_row_number
from tabsift.workspace import checkpoint

# Distances are computed as plain column expressions while prototypes * columns is within this limit.
_MAX_EXPRESSION_TERMS = 400


@dataclass(frozen=True)
class Prototypes:
    """A materialized table of encoded prototype rows, each identified by ``id``."""

    encoding: Encoding
    examples: SizedTable

    @classmethod
    def encode(cls, df: DataFrame, id_column: str, encoding: Encoding) -> Prototypes:
        """Encode the prototypes in ``df`` with an encoding fitted on the table to be clustered."""
        encoded_df = encoding.apply(df).select(
            col(id_column).cast("bigint").alias("id"), GROUP, NUMBERS, HOT_SLOTS
        )
        examples = SizedTable.measure(encoded_df)
        if not examples.n_rows:
            raise ValueError("There must be at least one prototype")
        if invalid_row := examples.rows.where(exists(NUMBERS, isnull)).first():
            raise ValueError(f"Prototype {invalid_row.id} lacks a finite number")
        return cls(encoding, examples)

    @cached_property
    def ids(self) -> list[int]:
        """Prototype ids in ascending order, for reports with one row per prototype."""
        return sorted(row.id for row in self.examples.rows.select("id").collect())

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Replace each ``cluster`` index with the id of the prototype that initialized its center."""
        id_lookup = replace(
            self.examples, rows=self._numbered.select("cluster", col("id").alias("_id"))
        )
        return (
            id_lookup.join_to(df, ["cluster"], "left")
            .withColumn("cluster", col("_id"))
            .drop("_id")
        )

    def coordinates(self) -> DataFrame:
        """Return the prototypes as center coordinates, indexed from 0 in id order."""
        entries_df = explode_vector_entries(self._numbered, self.encoding.space).where(
            col("dim") != SIZE_DIM
        )
        return entries_df.select(GROUP, "cluster", "dim", "value")

    def centers(self) -> Centers:
        """Return the prototypes as initial centers for k-means."""
        return load_centers(
            self.coordinates(), self.encoding.space, self.examples.n_rows
        )

    def assign(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``cluster`` (the id of the nearest prototype) and ``sq_distance`` columns.

        Ties are broken by lowest id. Both columns are null for rows with a missing numeric feature.
        """
        if self.examples.n_rows * len(self.encoding.columns) > _MAX_EXPRESSION_TERMS:
            return self.with_ids(self.centers().assign(encoded_df))
        examples = sorted(self.examples.rows.collect())
        labelled_df = with_nearest_cluster(
            encoded_df.withColumn(
                DISTANCES, array_without_codegen(map(_squared_distance, examples))
            )
        )
        return labelled_df.withColumn(
            "cluster",
            get(
                typed_literal([row.id for row in examples], "array<bigint>"), "cluster"
            ),
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` and `assign` each row to its nearest prototype."""
        return self.assign(self.encoding.apply(df))

    @cached_property
    def _numbered(self) -> DataFrame:
        indexed_df = with_row_number(self.examples, [GROUP], ["id"], "cluster")
        return checkpoint(indexed_df.withColumn("cluster", col("cluster").cast("int")))


def _squared_distance(example: Row) -> Column:
    """Build the expression for the squared distance to ``example``.

    Categorical terms are summed as integers, so mathematically equal distances tie exactly.
    """
    categorical_terms = [
        f"CASE {HOT_SLOTS}[{i}] WHEN {slot} THEN 0 WHEN {NO_SLOT} THEN 1 ELSE {1 + (slot != NO_SLOT)} END"
        for i, slot in enumerate(example[HOT_SLOTS])
    ]
    numeric_terms = [
        f"pow({NUMBERS}[{i}] - {value!r}D, 2)"
        for i, value in enumerate(example[NUMBERS])
    ]
    return expr(
        f"{' + '.join(['0D', *numeric_terms])} + ({' + '.join(['0', *categorical_terms])})"
    )
