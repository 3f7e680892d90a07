"""Column expressions for itemsets, represented as sorted arrays of distinct, non-null strings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bit_get,
    coalesce,
    concat,
    exists,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    zip_with,
)

from tabsift.functions.arrays import array_without_codegen
from tabsift.functions.cells import column, blank_to_null

# Output format: items are written as column_value, and itemsets as item;item.
NAME_SEPARATOR = "_"
ITEM_SEPARATOR = ";"


def as_itemset(elements: Column) -> Column:
    """Drop nulls from an array, deduplicate it and sort it by code point. A null array becomes empty."""
    return sort_array(array_distinct(array_compact(coalesce(elements, array()))))


def cells_to_items(names: Column, cells: Column) -> Column:
    """Build one ``name_value`` item per non-blank cell in an array. Cells beyond the last name are ignored."""
    items = zip_with(
        names,
        cells,
        lambda name, cell: concat(name, lit(NAME_SEPARATOR), blank_to_null(cell)),
    )
    return as_itemset(items)


def columns_to_items(
    columns: Sequence[str],
    separator: str = NAME_SEPARATOR,
    names: Sequence[str] | None = None,
) -> Column:
    """Build one item per non-blank cell in ``columns``, prefixed with the column name or its alias in ``names``."""
    prefixed_columns = sorted(
        zip([name + separator for name in names or columns], columns)
    )
    item_exprs = [
        coalesce(concat(lit(prefix), blank_to_null(column(name))), lit(""))
        for prefix, name in prefixed_columns
    ]
    items = array_remove(array_without_codegen(item_exprs), "")
    # Sorting the prefixes already makes the items sorted and distinct, unless one prefix starts with another.
    may_overlap = any(
        next_prefix.startswith(prefix)
        for (prefix, _), (next_prefix, _) in pairwise(prefixed_columns)
    )
    return as_itemset(items) if may_overlap else items


def basket_to_items(basket: Column) -> Column:
    """Convert a basket array to an itemset by trimming its elements and dropping blanks and duplicates."""
    return as_itemset(transform(basket, blank_to_null))


def has_item_from_columns(items: Column | str, columns: Sequence[str]) -> Column:
    """Check whether an itemset contains an item from any of ``columns``, using prefix matching."""
    prefixes = lit([name + NAME_SEPARATOR for name in columns])
    return exists(
        items, lambda item: exists(prefixes, lambda prefix: item.startswith(prefix))
    )


def subsets(items: Column) -> Column:
    """Return all ``2 ** n`` subsets of a small itemset, starting with the empty set."""
    masks = sequence(lit(0), F.pow(2, size(items)).cast("int") - 1)
    return transform(
        masks, lambda mask: F.filter(items, lambda _, index: bit_get(mask, index) == 1)
    )


def format_itemset(items: Column | str) -> Column:
    """Format an itemset as ``item;item``."""
    return array_join(items, ITEM_SEPARATOR)
