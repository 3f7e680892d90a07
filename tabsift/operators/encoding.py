"""Feature encoding for a single table: min-max scaling for numeric columns and one-hot encoding for the rest."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property
from itertools import compress

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline_outer,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    var_pop,
    when,
)

from tabsift.functions.arrays import array_without_codegen, typed_literal
from tabsift.functions.cells import (
    resolve_scalar_columns,
    column,
    parse_numeric_column,
    parse_number,
    min_max_scale,
    to_string_array,
    trim_cell,
)
from tabsift.operators.cleaning import filter_complete_rows
from tabsift.operators.lookup import ROW_OVERHEAD_BYTES, SizedTable
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NO_SLOT,
    NUMBERS,
    WEIGHT,
    Points,
    FeatureSpace,
)
from tabsift.operators.profiling import feature_name, indicator_variance
from tabsift.operators.ranking import with_row_number
from tabsift.session import get_broadcast_limit
from tabsift.sources.tables import create_local_dataframe, read_parquet, write_parquet
from tabsift.workspace import checkpoint

# Dictionaries up to this size (about 200 short levels) are inlined as map literals instead of joined.
_MAX_INLINE_BYTES = 16 * 1024

# Number of leading rows inspected to detect obviously categorical columns before the full scan.
_PROBE_ROWS = 500

_COLUMNS_SCHEMA = (
    "index int, name string, is_numeric boolean, first_slot bigint, n_slots bigint,"
    " low double, high double, level_bytes bigint, n_rows bigint"
)
_LEVELS_SCHEMA = "col_index int, level string, n_rows bigint, slot bigint"


@dataclass(frozen=True)
class ColumnEncoding:
    """A column's position in the feature vector, with its numeric range or dictionary size."""

    index: int
    name: str
    is_numeric: bool
    first_slot: int
    n_slots: int
    low: float
    high: float
    level_bytes: int


@dataclass(frozen=True)
class Encoding:
    """Numeric ranges and category dictionaries fitted on ``n_rows`` rows.

    Slots are numbered from 0 by column, then by level in code-point order. ``levels`` stays a
    distributed table of (col_index, level, n_rows, slot), so there is no cardinality limit.
    """

    columns: tuple[ColumnEncoding, ...]
    levels: DataFrame
    n_rows: int

    @property
    def spark(self) -> SparkSession:
        return self.levels.sparkSession

    @property
    def numeric(self) -> list[ColumnEncoding]:
        return [spec for spec in self.columns if spec.is_numeric]

    @property
    def categorical(self) -> list[ColumnEncoding]:
        return [spec for spec in self.columns if not spec.is_numeric]

    @property
    def width(self) -> int:
        """The number of slots in a feature vector."""
        return sum(spec.n_slots for spec in self.columns)

    @property
    def space(self) -> FeatureSpace:
        slot_ranges = [
            range(spec.first_slot, spec.first_slot + spec.n_slots)
            for spec in self.categorical
        ]
        return FeatureSpace(len(self.numeric), tuple(slot_ranges))

    def apply(self, df: DataFrame) -> DataFrame:
        """Append the encoded features to a batch or streaming DataFrame that has the fitted columns.

        Scaled values are not clipped and are null where the input is not a finite number. Unseen
        levels map to ``NO_SLOT``.
        """
        scaled_cols = [
            min_max_scale(parse_numeric_column(df, spec.name), spec.low, spec.high)
            for spec in self.numeric
        ]
        joined_df, slot_cols = df, []
        for spec in self.categorical:
            joined_df, slot = self._look_up(joined_df, spec)
            slot_cols.append(coalesce(slot, lit(NO_SLOT)))
        return joined_df.select(
            *map(column, df.columns),
            array_without_codegen(scaled_cols).cast("array<double>").alias(NUMBERS),
            array_without_codegen(slot_cols).cast("array<bigint>").alias(HOT_SLOTS),
            lit(1.0).alias(WEIGHT),
            lit(0).cast("bigint").alias(GROUP),
        )

    def slots(self) -> DataFrame:
        """Return one row per ``slot`` with its ``feature`` name, model ``dim`` and, for levels, ``n_rows``."""
        numeric_slots = [
            (spec.first_slot, spec.name, dim, None)
            for dim, spec in enumerate(self.numeric)
        ]
        col_name = get(lit([spec.name for spec in self.columns]), "col_index")
        level_slots_df = self.levels.select(
            "slot",
            feature_name(col_name, col("level")),
            col("slot") + len(numeric_slots),
            "n_rows",
        )
        schema = "slot bigint, feature string, dim bigint, n_rows bigint"
        return create_local_dataframe(self.spark, numeric_slots, schema).union(
            level_slots_df
        )

    def renamed(self, col_names: Sequence[str]) -> Encoding:
        """Return a copy of the encoding with its columns renamed to ``col_names``."""
        return replace(
            self,
            columns=tuple(
                replace(spec, name=name) for spec, name in zip(self.columns, col_names)
            ),
        )

    def save(self, path: str) -> None:
        """Write the encoding as two Parquet tables, overwriting any existing encoding at ``path``."""
        spec_rows = [(*astuple(spec), self.n_rows) for spec in self.columns]
        write_parquet(
            create_local_dataframe(self.spark, spec_rows, _COLUMNS_SCHEMA),
            f"{path}/columns",
        )
        # Checkpoint first: a loaded encoding still reads its levels from the files about to be overwritten.
        write_parquet(checkpoint(self.levels), f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """Read an encoding written by `save`."""
        spec_rows = sorted(
            read_parquet(spark, _COLUMNS_SCHEMA, f"{path}/columns").collect()
        )
        specs = tuple(ColumnEncoding(*row[:-1]) for row in spec_rows)
        return cls(
            specs,
            read_parquet(spark, _LEVELS_SCHEMA, f"{path}/levels"),
            spec_rows[0].n_rows,
        )

    def _look_up(self, df: DataFrame, spec: ColumnEncoding) -> tuple[DataFrame, Column]:
        """Return ``df``, joined to the column's dictionary if needed, and an expression for each row's slot."""
        if spec.index in self._inline_slots:
            return df, self._inline_slots[spec.index]
        slot_col_name = f"_slot_{spec.index}"
        lookup_df = (
            self.levels.where(col("col_index") == spec.index)
            .select("level", "slot")
            .toDF("_level", slot_col_name)
        )
        keyed_df = df.withColumn("_level", trim_cell(column(spec.name)))
        return SizedTable(lookup_df, spec.n_slots, spec.level_bytes).join_to(
            keyed_df, ["_level"], "left"
        ), col(slot_col_name)

    @cached_property
    def _inline_slots(self) -> dict[int, Column]:
        """Map lookup expressions for columns with small dictionaries, with the most frequent level first."""
        max_bytes = min(_MAX_INLINE_BYTES, get_broadcast_limit(self.spark))
        slot_maps = {
            spec.index: {} for spec in self.categorical if spec.level_bytes <= max_bytes
        }
        level_rows = (
            self.levels.where(col("col_index").isin(list(slot_maps))).collect()
            if slot_maps
            else []
        )
        for row in sorted(level_rows, key=lambda row: -row.n_rows):
            slot_maps[row.col_index][row.level] = row.slot
        return {
            index: try_element_at(
                typed_literal(slot_map, "map<string, bigint>"),
                trim_cell(column(self.columns[index].name)),
            )
            for index, slot_map in slot_maps.items()
        }


@dataclass(frozen=True)
class EncodedTable(Points):
    """The encoded rows of ``source``, together with the encoding fitted on them."""

    source: DataFrame
    encoding: Encoding

    @property
    def own_columns(self) -> list[Column]:
        """The original columns of the source DataFrame."""
        return list(map(column, self.source.columns))

    def sample(self, fraction: float, seed: int) -> Points:
        """Return a random sample, drawn before encoding so that only the sampled rows are encoded."""
        return Points(
            self.encoding.apply(self.source.sample(fraction, seed=seed)), self.space
        )

    def slot_values(self, keep: Sequence[str]) -> DataFrame:
        """Explode to one row per non-zero slot, with the ``keep`` columns, ``slot``, ``feature`` and ``slot_value``."""
        numeric_entries = [
            (lit(spec.first_slot).cast("bigint"), lit(spec.name), col(NUMBERS)[i])
            for i, spec in enumerate(self.encoding.numeric)
        ]
        categorical_entries = [
            (
                col(HOT_SLOTS)[i],
                feature_name(lit(spec.name), trim_cell(column(spec.name))),
                lit(1.0),
            )
            for i, spec in enumerate(self.encoding.categorical)
        ]
        slot_structs = [
            struct(
                slot.alias("slot"), feature.alias("feature"), value.alias("slot_value")
            )
            for slot, feature, value in numeric_entries + categorical_entries
        ]
        nested_df = self.rows.select(
            *keep, array_without_codegen(slot_structs).alias("_slots")
        )
        return nested_df.select(*keep, inline_outer("_slots")).where(
            col("slot_value") != 0
        )

    def moments(self) -> DataFrame:
        """Return the ``mean`` and population ``variance`` of every slot, or no rows for an empty table.

        Moments of one-hot slots are derived from the level counts; only numeric columns require a scan.
        """
        grouped_values = self.rows.select(
            posexplode_outer(NUMBERS).alias("dim", "value")
        ).groupBy("dim")
        numeric_stats_df = grouped_values.agg(
            avg("value").alias("mean"), var_pop("value").alias("variance")
        )
        level_count = col("n_rows")
        total_count = lit(max(self.encoding.n_rows, 1))
        # Safe to broadcast: there is only one row per numeric column.
        slots_df = self.encoding.slots().join(
            broadcast(numeric_stats_df), "dim", "left"
        )
        return slots_df.dropna(how="all", subset=["mean", "n_rows"]).select(
            "slot",
            "feature",
            "dim",
            coalesce("mean", level_count / total_count).alias("mean"),
            coalesce("variance", indicator_variance(level_count, total_count)).alias(
                "variance"
            ),
        )


def learn_encoding(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    categorical: Collection[str] | None = None,
) -> Encoding:
    """Fit an encoding for ``columns`` (all columns by default).

    A column is numeric if all its values are finite numbers, unless it is listed in ``categorical``.
    One scan counts the levels of the known categorical columns and computes the min and max of the rest.
    A second scan is needed only if one of the rest turns out to contain a non-numeric value.
    """
    col_names = resolve_scalar_columns(df, columns)
    categorical_names = (
        _probe_categorical_columns(df, col_names)
        if categorical is None
        else categorical
    )
    categorical_indices = [
        i for i, name in enumerate(col_names) if name in categorical_names
    ]
    stats_df = _compute_column_stats(
        df,
        col_names,
        categorical_indices,
        [i for i, name in enumerate(col_names) if name not in categorical_names],
    )
    summaries = _collect_column_summaries(stats_df)
    if rescan_indices := [
        i
        for i, row in summaries.items()
        if row.n_numbers < row.n_rows and not row.n_levels
    ]:
        rescan_stats_df = _compute_column_stats(df, col_names, rescan_indices)
        stats_df, summaries = stats_df.union(
            rescan_stats_df
        ), summaries | _collect_column_summaries(rescan_stats_df)

    specs, first_slot = [], 0
    for i, name in enumerate(col_names):
        row = summaries.get(i, Row(n_levels=0, low=0.0, high=0.0, level_bytes=0))
        is_numeric = not row.n_levels and name not in categorical_names
        n_slots = 1 if is_numeric else row.n_levels
        specs.append(
            ColumnEncoding(
                i,
                name,
                is_numeric,
                first_slot,
                n_slots,
                row.low,
                row.high,
                row.level_bytes,
            )
        )
        first_slot += n_slots
    return Encoding(
        tuple(specs),
        _assign_level_slots(stats_df, specs),
        summaries[0].n_rows if summaries else 0,
    )


def encode_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    categorical: Collection[str] | None = None,
) -> EncodedTable:
    """Fit an encoding on ``df`` and apply it to the same rows."""
    encoding = learn_encoding(df, columns, categorical)
    return EncodedTable(encoding.apply(df), encoding.space, df, encoding)


def encode_complete_rows(
    df: DataFrame, columns: Sequence[str], categorical: Collection[str] = ()
) -> EncodedTable:
    """Encode only the rows where all ``columns`` not listed in ``categorical`` hold finite numbers."""
    numeric_names = [name for name in columns if name not in categorical]
    return encode_table(filter_complete_rows(df, numeric_names), columns, categorical)


def _probe_categorical_columns(df: DataFrame, col_names: Sequence[str]) -> set[str]:
    """Return the columns with a non-numeric value in the first rows. This saves a scan without affecting results."""
    non_numeric_flags = transform(
        to_string_array(col_names), lambda cell: parse_number(cell).isNull()
    )
    return {
        name
        for (flags,) in df.select(non_numeric_flags).take(_PROBE_ROWS)
        for name in compress(col_names, flags)
    }


def _compute_column_stats(
    df: DataFrame,
    col_names: Sequence[str],
    categorical_indices: Sequence[int],
    numeric_indices: Sequence[int] = (),
) -> DataFrame:
    """Compute level counts for ``categorical_indices`` and the min and max for ``numeric_indices`` in one scan.

    Each numeric column yields a single row with a null ``level``.
    """
    arrays_df = df.select(
        to_string_array([col_names[index] for index in categorical_indices]).alias(
            "texts"
        ),
        array_without_codegen(
            parse_numeric_column(df, col_names[index]) for index in numeric_indices
        )
        .cast("array<double>")
        .alias("numbers"),
    )
    position = col("place")
    col_indices = typed_literal([*categorical_indices, *numeric_indices], "array<int>")
    cells_df = arrays_df.select(
        "*", posexplode(col_indices).alias("place", "col_index")
    ).select(
        "col_index",
        when(
            position < len(categorical_indices), trim_cell(get("texts", position))
        ).alias("level"),
        get("numbers", position - len(categorical_indices)).alias("number"),
    )
    grouped = cells_df.groupBy("col_index", "level")
    return checkpoint(
        grouped.agg(
            count("*").alias("n_rows"),
            count("number").alias("n_numbers"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
    )


def _collect_column_summaries(stats_df: DataFrame) -> dict[int, Row]:
    summaries_df = stats_df.groupBy("col_index").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_numbers").alias("n_numbers"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        count("level").alias("n_levels"),
        F.sum(octet_length("level") + ROW_OVERHEAD_BYTES).alias("level_bytes"),
    )
    return {row.col_index: row for row in summaries_df.fillna(0).collect()}


def _assign_level_slots(
    stats_df: DataFrame, specs: Sequence[ColumnEncoding]
) -> DataFrame:
    level_counts = SizedTable(
        stats_df.where(col("level").isNotNull()).select("col_index", "level", "n_rows"),
        sum(spec.n_slots for spec in specs if not spec.is_numeric),
        sum(spec.level_bytes for spec in specs),
    )
    first_slot = get(lit([spec.first_slot for spec in specs]), "col_index")
    return with_row_number(level_counts, ["col_index"], ["level"], "slot").withColumn(
        "slot", first_slot + col("slot")
    )
