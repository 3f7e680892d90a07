"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsift.llm.kernels.batches import slice_by_bytes
from tabsift.operators.lookup import SizedTable
from tabsift.session import apply_conf_defaults
from tabsift.workspace import checkpoint, estimate_size_bytes

_SMALL_INPUT_BYTES = 24 << 20


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def document_key() -> dict[str, Column]:
    """Return the composite key that identifies a document even when ids are null or duplicated."""
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "text_hash": xxhash64(text_or_empty()),
    }


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since a single task would otherwise read it. Large inputs are unchanged."""
    if estimate_size_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB unless the session overrides it. Spark's default is suited to short rows."""
    apply_conf_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def with_text_columns(
    df: DataFrame,
    text: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batch slices of whole UTF-8 encoded texts."""
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute_slice(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(result_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], pa.struct(fields)),
                *map(compute_slice, slice_by_bytes(texts, slice_bytes)),
            ]
        )

    # The UDF is marked nondeterministic only so that a downstream filter does not make Spark evaluate it twice.
    result_col = unused_column_name(df)
    result_df = df.withColumn(
        result_col, compute_batch.asNondeterministic()(text.cast("binary"))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def left_join_lookup(
    df: DataFrame, keys: Mapping[str, Column], lookup: SizedTable
) -> DataFrame:
    """Left join to ``lookup`` on computed ``keys``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return lookup.join_to(
        df.select(struct("*").alias("row"), *named(keys)), list(keys), "left"
    )


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing any columns of the same name."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def sample_per_class(df: DataFrame, class_col: str, n: int) -> DataFrame:
    """Sample the ``n`` distinct rows with the lowest hash for each non-null value of the low-cardinality ``class_col``.

    The sample is uniform and does not depend on how the rows are partitioned.
    """
    distinct_df = checkpoint(df.distinct())
    uniform_hash = shiftrightunsigned(xxhash64(*df.columns), 1) / 2.0**63
    # Prefilter so that only about 2n rows per class reach the task that selects the lowest hashes.
    samples = [
        distinct_df.where(
            (col(class_col) == value) & (uniform_hash < (2 * n + 50) / count)
        )
        .orderBy(uniform_hash)
        .limit(n)
        for value, count in distinct_df.groupBy(class_col).count().collect()
    ]
    return reduce(DataFrame.union, samples, distinct_df.limit(0))
