"""Exact top-k mining of itemsets with two or more items, without a support threshold."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, posexplode

from tabsift.functions.items import format_itemset
from tabsift.operators.mining.baskets import Baskets, collect_small_vocabulary
from tabsift.operators.mining.levelwise import mine_levelwise
from tabsift.operators.points import GROUP
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint

# How many of the most frequent items to search. The search widens while excluded items could affect the result.
_SEARCH_WIDTHS = (64, 512)


def top_k_itemsets(baskets: Baskets, k: int = 100) -> DataFrame:
    """Return ``place``, ``items`` and ``frequency`` of the top ``k`` itemsets, breaking ties by fewer items, then text.

    An itemset is no more frequent than its least frequent item, so a search over the most frequent
    items is complete once the next item is less frequent than the ``k``-th itemset found.
    """
    item_counts = checkpoint(baskets.item_counts()).where(col("item").isNotNull())
    for width in _SEARCH_WIDTHS:
        top_items = item_counts.orderBy(desc("frequency"), "item").take(width + 1)
        top_itemsets = _search_top_k(
            baskets, [row.item for row in top_items[:width]], k
        )
        min_frequency = top_itemsets[-1].frequency if len(top_itemsets) == k else 1
        if len(top_items) <= width or top_items[-1].frequency < min_frequency:
            break
    else:
        top_itemsets = _search_top_k(
            baskets,
            _collect_top_pair_items(
                baskets, item_counts.where(col("frequency") >= min_frequency), k
            ),
            k,
        )
    rows = [
        (rank, row.items, row.frequency)
        for rank, row in enumerate(top_itemsets, start=1)
    ]
    return create_local_dataframe(
        item_counts.sparkSession,
        rows,
        "place int, items array<string>, frequency bigint",
    )


def _take_top_k(itemsets: DataFrame, k: int) -> DataFrame:
    return itemsets.orderBy(
        desc("frequency"), F.size("items"), format_itemset("items"), "items"
    ).limit(k)


def _search_top_k(baskets: Baskets, vocabulary: Sequence[str], k: int) -> list[Row]:
    """Mine ``vocabulary``, extending only each level's top ``k``, since an itemset ranks below all its subsets."""
    max_size = next(size for size in count(2) if 2 ** (size + 1) - size - 2 > k)
    schema = f"{GROUP} bigint, items array<string>, frequency bigint"
    singletons = create_local_dataframe(
        baskets.rows.sparkSession, [(0, [item], None) for item in vocabulary], schema
    )
    baskets_df = baskets.only(vocabulary).rows.withColumn(GROUP, lit(0).cast("bigint"))
    itemsets = mine_levelwise(
        baskets_df, singletons, lambda level: _take_top_k(level, k), max_size
    )
    return _take_top_k(itemsets.where(F.size("items") > 1), k).collect()


def _collect_top_pair_items(
    baskets: Baskets, eligible_items: DataFrame, k: int
) -> list[str]:
    """Collect the items in the top ``k`` pairs; every top-k itemset consists only of these items.

    This is the fallback for sparse data with no dominant items. Few of the possible pairs occur in
    such data, so only observed pairs are counted.
    """
    distinct_baskets = (
        baskets.only(collect_small_vocabulary(eligible_items.select("item")))
        .merged()
        .rows
    )
    exploded = distinct_baskets.select("*", posexplode("items").alias("place", "first"))
    pairs = exploded.withColumn(
        "second", explode(F.slice("items", col("place") + 2, F.size("items")))
    )
    pair_counts = pairs.groupBy(array("first", "second").alias("items")).agg(
        F.sum("weight").alias("frequency")
    )
    return sorted(
        {item for row in _take_top_k(pair_counts, k).collect() for item in row.items}
    )
