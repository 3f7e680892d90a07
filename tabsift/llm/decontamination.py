"""Detect benchmark contamination in documents using only built-in DataFrame functions.

A benchmark item is much smaller than a document, so their Jaccard similarity is low and fixed-length
signatures would miss it in long documents. Documents are therefore partitioned by size, as in LSH
Ensemble (Zhu et al., VLDB 2016). Each partition's upper size bound converts the containment threshold
into a signature length and a minimum collision count. Signatures use one-permutation MinHash (Li,
Owen and Zhang, NIPS 2012): the hash range is split into bins, and each bin keeps its minimum hash.
Items shorter than a shingle need no signature: they are looked up by prefix and matched exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tabsift.llm.frames import (
    document_key,
    left_join_lookup,
    named,
    repartition_if_small,
    text_or_empty,
)
from tabsift.operators.lookup import SizedTable
from tabsift.workspace import checkpoint

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30fc\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# Matches a word, or a single character in scripts without spaces, where a quotation can start or end anywhere.
_WORD_OR_CHAR_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+|[\p{{L}}\p{{M}}\p{{N}}]"
)
_BLOOM_FILTER_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs where the document contains most of the item's shingles.

    Words are lowercased runs of letters and digits. ``containment`` is ``shared_shingles`` divided by
    ``item_shingles``, both exact distinct counts, and must be at least ``min_containment``. The false
    negative rate is about ``miss_rate`` for a pair at the threshold and lower for a pair above it,
    regardless of document length.

    An item with fewer than ``shingle_words`` words is a single shingle, and matches any document that
    contains those words consecutively. In scripts without spaces, such as Chinese or Thai, the match may
    start and end within a run of letters. Short items have no false negatives.

    Text that is null or has no words matches nothing. Rows with the same id and text are deduplicated;
    other rows with a null or duplicate id count separately. Empty input produces no pairs, and other
    columns are ignored.
    """
    return _find_contaminated_pairs(
        docs, benchmark, shingle_words, min_containment, miss_rate
    ).drop("text_hash", "item_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving the remaining rows' duplicates and columns."""
    join_keys = document_key()
    pairs = _find_contaminated_pairs(
        docs, benchmark, shingle_words, min_containment, miss_rate
    )
    contaminated = SizedTable.measure(
        pairs.groupBy(*join_keys).agg(count("*").alias("n_items"))
    )
    return (
        left_join_lookup(docs, join_keys, contaminated)
        .where("n_items IS NULL")
        .select("row.*")
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    min_containment: float,
    miss_rate: float,
) -> DataFrame:
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_containment must lie in (0, 1] and miss_rate in (0, 1)")
    hashed_items = benchmark.select(
        "item_id", xxhash64(text_or_empty()).alias("item_hash"), "text"
    )
    items = SizedTable.measure(
        hashed_items.select("item_hash", "text")
        .distinct()
        .select("item_hash", _extract_words().alias("words"))
        .select("item_hash", array_distinct(_build_shingles(width)).alias("shingles"))
        .withColumn("n_needed", ceil(F.round(size("shingles") * min_containment, 9)))
    )
    texts = repartition_if_small(docs).select(*named(document_key()), "text")
    candidates = SizedTable.measure(
        _candidates(texts, items.rows, width, min_containment, miss_rate)
    )

    candidate_docs = (
        candidates.join_to(texts, ["text_hash"])
        .withColumn("words", _extract_words())
        .drop("text")
    )
    n_shared = size(array_intersect(_build_shingles(width), col("shingles")))
    # Aggregating before the filter deduplicates rows and lets Spark compute each pair's intersection only once.
    verified = (
        items.join_to(candidate_docs, ["item_hash"])
        .groupBy(
            "doc_id",
            "text_hash",
            "item_hash",
            "n_needed",
            size("shingles").alias("item_shingles"),
        )
        .agg(F.max(n_shared).alias("shared_shingles"))
        .where("shared_shingles >= n_needed")
    )
    short_items = hashed_items.where(size(_extract_words()).between(1, width - 1))
    if not short_items.isEmpty():
        verified = verified.drop("n_needed").unionByName(
            _match_short_items(texts, short_items, width)
        )
    item_ids = SizedTable.measure(
        hashed_items.select("item_hash", "item_id").distinct()
    )
    return item_ids.join_to(verified, ["item_hash"]).select(
        "doc_id",
        "item_id",
        "item_shingles",
        "shared_shingles",
        (col("shared_shingles") / col("item_shingles")).alias("containment"),
        "text_hash",
        "item_hash",
    )


def _candidates(
    texts: DataFrame,
    items: DataFrame,
    width: int,
    min_containment: float,
    miss_rate: float,
) -> DataFrame:
    """Return the candidate (``text_hash``, ``item_hash``) pairs whose signatures reach the minimum collision count."""
    items = items.where("n_needed > 0")
    spare_bits = _min_spare_bits(
        items.agg(F.min("n_needed")).first()[0] or 1, min_containment, miss_rate
    )
    partition = col("partition")
    n_needed = col("n_needed")
    in_signature = _is_min_in_bin(
        least(greatest(partition + spare_bits, lit(1)), lit(64))
    )

    item_hashes = items.select(
        "item_hash", "n_needed", _sorted_hashes(col("shingles")).alias("hashes")
    )
    index = SizedTable.measure(_explode_hashes(item_hashes))
    text_hashes = (
        texts.select("text_hash", _extract_words().alias("words"))
        .select("text_hash", _sorted_hashes(_build_shingles(width)).alias("hashes"))
        .withColumn(
            "partition", coalesce(ceil(log2(size("hashes"))).cast("int"), lit(0))
        )
    )
    signatures = _explode_hashes(text_hashes).where(in_signature).drop("previous")
    if not index.is_small:
        signatures = checkpoint(_apply_bloom_filter(signatures, index.rows))
    # All size partitions share one index: an item's signature is selected after the join, once the partition is known.
    collisions = index.join_to(signatures, ["hash"]).where(
        in_signature & (n_needed <= F.pow(2, partition))
    )
    # Use Hoeffding's inequality to bound how many shared shingles may fail to collide.
    expected_collisions = n_needed * _collision_probability(spare_bits, min_containment)
    min_collisions = expected_collisions - sqrt(n_needed * -math.log(miss_rate) / 2)
    collision_counts = collisions.groupBy("text_hash", "item_hash", "n_needed").agg(
        count_distinct("hash").alias("n")
    )
    return collision_counts.where(col("n") >= min_collisions).select(
        "text_hash", "item_hash"
    )


def _match_short_items(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Return the pairs where the text contains an exact match of an item shorter than one shingle."""
    tokenized = items.select(
        "item_hash", _extract_words(_WORD_OR_CHAR_PATTERN).alias("words")
    ).distinct()
    prefix = F.slice("words", 1, width)
    phrases = SizedTable.measure(
        tokenized.select("item_hash", _join_padded_words(col("words")).alias("phrase"))
    )
    index = SizedTable.measure(
        tokenized.select("item_hash", xxhash64(concat_ws(" ", prefix)).alias("hash"))
    )
    prefix_lengths = [
        length for (length,) in tokenized.select(size(prefix)).distinct().collect()
    ]

    ngrams = concat(*map(_build_shingles, prefix_lengths))
    probes = (
        texts.select("text_hash", _extract_words(_WORD_OR_CHAR_PATTERN).alias("words"))
        .select(
            "text_hash",
            explode_outer(array_distinct(_sorted_hashes(ngrams))).alias("hash"),
        )
        .where("hash IS NOT NULL")
    )
    if not index.is_small:
        probes = checkpoint(_apply_bloom_filter(probes, index.rows))
    pairs = checkpoint(
        index.join_to(probes, ["hash"]).select("text_hash", "item_hash").distinct()
    )
    by_text = phrases.join_to(pairs, ["item_hash"]).groupBy("text_hash")
    candidates = SizedTable.measure(
        by_text.agg(collect_list(struct("item_hash", "phrase")).alias("items"))
    )

    # Wrap the text in an array so that it is tokenized once rather than once per candidate item.
    wrapped_text = array(_join_padded_words(_extract_words(_WORD_OR_CHAR_PATTERN)))
    matched_items = transform(
        wrapped_text,
        lambda text: F.filter("items", lambda item: text.contains(item["phrase"])),
    )[0]
    candidate_docs = candidates.join_to(texts, ["text_hash"])
    matches = candidate_docs.select(
        "doc_id", "text_hash", explode_outer(matched_items).alias("item")
    ).where("item IS NOT NULL")
    counts = {"item_shingles": lit(1), "shared_shingles": lit(1)}
    return (
        matches.select("doc_id", "text_hash", "item.item_hash")
        .distinct()
        .withColumns(counts)
    )


def _apply_bloom_filter(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter rows with a fixed-size Bloom filter to reduce the shuffle when the index is too large to broadcast."""
    word_index = pmod("hash", lit(_BLOOM_FILTER_WORDS)).alias("word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (20, 26, 32)
        )
    )
    bloom_filter = index.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probed = signatures.select("*", word_index).join(broadcast(bloom_filter), "word")
    return probed.where(col("bits").bitwiseAND(mask) == mask).drop("word", "bits")


def _collision_probability(spare_bits: int, min_containment: float) -> float:
    """Return the probability that a shared shingle is its bin's minimum, for 2^p shingles in 2^(p + spare_bits) bins."""
    load_factor = 2.0**-spare_bits / min_containment
    return -math.expm1(-load_factor) / load_factor


def _min_spare_bits(n_needed: int, min_containment: float, miss_rate: float) -> int:
    """Return the fewest spare bits for which P(no collision among ``n_needed`` shared shingles) <= ``miss_rate``."""
    probabilities = {
        bits: _collision_probability(bits, min_containment) for bits in range(-32, 64)
    }
    return min(
        (
            bits
            for bits, probability in probabilities.items()
            if (1 - probability) ** n_needed <= miss_rate
        ),
        default=64,
    )


def _extract_words(pattern: str = _WORD_PATTERN) -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(pattern), 0)


def _join_padded_words(words: Column) -> Column:
    return concat(lit(" "), concat_ws(" ", words), lit(" "))


def _build_shingles(width: int) -> Column:
    n_shingles = size("words") - (width - 1)
    starts = when(n_shingles > 0, sequence(lit(1), n_shingles)).otherwise(array())
    return transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, width))
    )


def _sorted_hashes(shingles: Column) -> Column:
    return sort_array(transform(shingles, lambda shingle: xxhash64(shingle)))


def _explode_hashes(df: DataFrame) -> DataFrame:
    """Explode the sorted ``hashes``, pairing each with the ``previous`` one. A non-outer explode would compute them twice."""
    exploded = df.select("*", posexplode_outer("hashes").alias("place", "hash"))
    with_previous = exploded.withColumn("previous", get("hashes", col("place") - 1))
    return with_previous.where("hash IS NOT NULL").drop("hashes", "place")


def _is_min_in_bin(bin_bits: Column) -> Column:
    differing_bits = col("hash").bitwiseXOR(col("previous"))
    return isnull("previous") | (
        call_function("shiftrightunsigned", differing_bits, 64 - bin_bits) != 0
    )
