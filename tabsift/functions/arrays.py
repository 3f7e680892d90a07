"""Array expressions that scale to large numbers of columns or values."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, lit, struct, to_json
from pyspark.sql.types import StructType


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal of the given type, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector of length ``size`` from ascending ``indices`` and their ``values``, without a UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_json = to_json(
        struct(
            struct(*(field.alias(name) for name, field in fields.items())).alias(
                "vector"
            )
        )
    )
    # A JSON round trip is the only built-in way to convert a struct to a user-defined type.
    return from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]


def array_without_codegen(elements: Iterable[Column]) -> Column:
    """Build an array from many expressions, bypassing whole-stage code generation.

    Whole-stage codegen would put all expressions in one method, and the JVM does not JIT-compile methods
    over 8 KB, so they run about ten times slower. Appending a no-op higher-order function makes Spark
    split this projection into many short methods instead, regardless of the session configuration.

    Explode the result with an ``_outer`` generator: the others add a filter that re-evaluates the array.
    """
    return concat(array(*elements), F.filter(array(), lambda _: lit(True)))
