"""Itemset mining and support counting over streams with late and duplicate records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from tabsift.functions.cells import (
    resolve_scalar_columns,
    column,
    decode_field,
    encode_line,
    format_year_month,
    trim_cell,
)
from tabsift.operators.lookup import SizedTable
from tabsift.operators.mining.baskets import (
    Baskets,
    build_item_baskets,
    build_row_baskets,
)
from tabsift.operators.mining.containment import ItemsetList
from tabsift.operators.mining.frequent import DEFAULT_MIN_SUPPORT, frequent_itemsets
from tabsift.operators.ranking import max_row_per_key
from tabsift.sources.stored_tables import MergeOnReadTable
from tabsift.sources.tables import create_local_dataframe
from tabsift.streaming.job import MicroBatchJob, first_deliveries
from tabsift.workspace import checkpoint


@dataclass(frozen=True)
class RecordSpec:
    """The ID, event time and item columns of a record."""

    id_column: str
    time_column: str
    item_columns: Sequence[str]

    def first_deliveries(
        self,
        stream: DataFrame,
        period: Column,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Drop records with a null event time and deduplicate by ID, keeping ``period`` and the item columns.

        Deduplication shuffles every record by ID, so ``compact_fn``, if given, is applied first to reduce row size.
        """
        timestamped_df = stream.dropna(subset=self.time_column)
        records_df = timestamped_df.select(
            self.id_column, period.alias("period"), *map(column, self.item_columns)
        )
        return first_deliveries(
            compact_fn(records_df) if compact_fn else records_df, [self.id_column]
        )

    def baskets(self, df: DataFrame, keep: Sequence[str] = ()) -> Baskets:
        return build_row_baskets(df, self.item_columns, [*keep, "period"])

    def as_lines(self, df: DataFrame) -> DataFrame:
        """Encode the trimmed item columns as a single ``_line`` column, which is much cheaper to shuffle."""
        line = encode_line(
            [
                trim_cell(column(name))
                for name in resolve_scalar_columns(df, self.item_columns)
            ]
        )
        return df.select(self.id_column, "period", line.alias("_line"))

    def line_baskets(self, lines_df: DataFrame) -> Baskets:
        """Build `baskets` from the output of `as_lines`, aggregating identical lines first so each is decoded once."""
        line_counts = lines_df.groupBy("period", "_line").agg(
            count("*").alias("_count")
        )
        cells = [
            decode_field(col("_line"), index).alias(name)
            for index, name in enumerate(self.item_columns)
        ]
        baskets = self.baskets(
            line_counts.select("period", "_count", *cells), ["_count"]
        )
        return replace(
            baskets,
            rows=baskets.rows.select("period", "items", col("_count").alias("weight")),
        )


class MonthlyItemsets(MicroBatchJob):
    """Maintains the exact frequent itemsets of each month.

    The job stores a count per distinct basket and month. Each micro-batch increments those counts and
    re-mines only the affected months, so source records are never reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        record_spec: RecordSpec,
        min_support: float = DEFAULT_MIN_SUPPORT,
    ):
        super().__init__(spark, folder)
        self._records = record_spec
        self._min_support = min_support
        self._baskets = MergeOnReadTable(
            spark,
            f"{folder}/baskets",
            "period string, items array<string>, weight bigint",
            lambda df: Baskets(df).merged(["period"]).rows,
        )
        self._itemsets = MergeOnReadTable(
            spark,
            f"{folder}/itemsets",
            "period string, items array<string>, frequency bigint, n_rows bigint, version bigint",
            lambda df: max_row_per_key(
                df, ["period", "items"], ["version", "frequency"]
            ),
        )

    def result(self) -> DataFrame:
        """Return the frequent itemsets with ``month``, ``items``, ``frequency`` and the month's ``n_rows``."""
        current_itemsets = self._itemsets.read().dropna(subset="frequency")
        return current_itemsets.select(
            col("period").alias("month"), "items", "frequency", "n_rows"
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return self._records.first_deliveries(
            stream, format_year_month(self._records.time_column), self._records.as_lines
        )

    def _store(self, batch_df: DataFrame, version: int) -> None:
        new_baskets = checkpoint(
            self._records.line_baskets(batch_df).merged(["period"]).rows
        )
        self._baskets.upsert(new_baskets, version)
        is_affected_period = col("period").isin(
            [row.period for row in new_baskets.select("period").distinct().collect()]
        )
        baskets = Baskets(
            self._baskets.read(version).where(is_affected_period),
            len(self._records.item_columns),
        )
        frequent_df = frequent_itemsets(baskets, self._min_support, ["period"])
        # A row with a null frequency is a tombstone. Within a version, a row with a frequency takes precedence.
        tombstones = (
            self._itemsets.read(version - 1)
            .where(is_affected_period)
            .dropna()
            .select("period", "items")
        )
        changes = frequent_df.unionByName(tombstones, allowMissingColumns=True)
        self._itemsets.upsert(
            changes.withColumn("version", lit(version).cast("bigint")), version
        )


class DailyPatternSupport(MicroBatchJob):
    """Counts the records per day that contain each of ``patterns``, a DataFrame of ``pattern_id`` and ``wanted``."""

    def __init__(
        self,
        patterns: DataFrame,
        folder: str,
        record_spec: RecordSpec,
        min_support: float = DEFAULT_MIN_SUPPORT,
    ):
        super().__init__(patterns.sparkSession, folder)
        self._records = record_spec
        self._min_support = min_support
        # An empty pattern with a null ID matches every record, so its frequency is the daily total.
        match_all_pattern = create_local_dataframe(
            self._spark, [(None, [])], "pattern_id bigint, wanted array<string>"
        )
        itemset_list = ItemsetList(
            patterns.select("pattern_id", "wanted").union(match_all_pattern)
        )
        # If there are few enough pattern items to dictionary-encode, shuffle only their integer codes.
        self._vocabulary = itemset_list.vocabulary
        self._patterns = itemset_list.numbered() if self._vocabulary else itemset_list
        self._counts = MergeOnReadTable(
            self._spark,
            f"{folder}/counts",
            "pattern_id bigint, period date, frequency bigint",
            lambda df: df.groupBy("pattern_id", "period").agg(
                F.sum("frequency").alias("frequency")
            ),
        )

    def result(self) -> DataFrame:
        """Return ``frequency``, the day's ``n_rows`` and ``is_frequent`` per ``pattern_id`` and ``day`` with a match."""
        counts = self._counts.read()
        is_total = col("pattern_id").isNull()
        daily_totals = SizedTable.measure(
            counts.where(is_total).select("period", col("frequency").alias("n_rows"))
        )
        return daily_totals.join_to(counts.where(~is_total), ["period"]).select(
            "pattern_id",
            col("period").alias("day"),
            "frequency",
            "n_rows",
            (col("frequency") >= col("n_rows") * self._min_support).alias(
                "is_frequent"
            ),
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        compact_fn = self._watched_items if self._vocabulary else None
        return self._records.first_deliveries(
            stream, to_date(self._records.time_column), compact_fn
        )

    def _watched_items(self, df: DataFrame) -> DataFrame:
        return (
            self._records.baskets(df, [self._records.id_column])
            .numbered(self._vocabulary)
            .rows.drop("weight")
        )

    def _store(self, batch_df: DataFrame, version: int) -> None:
        if self._vocabulary:
            baskets = build_item_baskets(
                batch_df, col("items"), ["period"], len(self._records.item_columns)
            )
        else:
            baskets = self._records.baskets(batch_df)
        pattern_counts = self._patterns.frequencies(baskets, ["period"])
        self._counts.upsert(pattern_counts.drop("wanted"), version)
