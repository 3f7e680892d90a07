"""URL filtering with explicit allow/block rules and mined association rules, using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    forall,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tabsift.llm.frames import text_or_empty, unpack_row
from tabsift.operators.lookup import SizedTable
from tabsift.operators.mining.baskets import collect_small_vocabulary
from tabsift.session import get_shuffle_partitions
from tabsift.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# FP-growth enumerates up to 2^n subsets of n tokens, so URLs with more tokens than this are counted level-wise.
_FP_GROWTH_TOKENS = 12


class ListedRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add each URL's ``host``, ``path``, listed ``rule``, ``mined_rule`` and ``verdict``.

    The longest matching listed rule takes precedence, with ties broken by list order. If none matches,
    the highest-confidence matching rule from `mine_url_rules` applies, with ties broken by higher
    support and then in favor of blocking. A URL that matches no rule is allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no tokens, and is allowed. URLs
    are never truncated. Duplicate rows and null ids are preserved, empty input gives empty output,
    and input columns with the same names as the added columns are overwritten.
    """
    rules = SizedTable.measure(mined_rules)
    # Keep only tokens used by some rule, so URLs with the same remaining tokens are matched just once.
    tokens = _filter_to_vocabulary(
        url_tokens(),
        collect_small_vocabulary(rules.rows.select(explode("rule_tokens")).distinct()),
    )
    rank = struct(
        "confidence", "support", "verdict", array_join("rule_tokens", " ").alias("name")
    )
    matches = _match_rules(pages.select(tokens.alias("tokens")).distinct(), rules)
    best_matches = SizedTable.measure(
        matches.groupBy(_join_tokens("tokens")).agg(F.max(rank).alias("best"))
    )
    joined_df = best_matches.join_to(
        pages.select(struct("*").alias("row"), "url", _join_tokens(tokens)),
        ["joined"],
        "left",
    )
    listed_rule = match_listed_rule(listed_rules)
    new_columns = {
        "host": url_host(),
        "path": url_path(),
        "rule": listed_rule["name"],
        "mined_rule": col("best.name"),
        "verdict": coalesce(listed_rule["verdict"], col("best.verdict"), lit(ALLOW)),
    }
    return unpack_row(joined_df, new_columns)


def mine_url_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Use FP-growth to mine token sets that predict the ``verdict`` of a labelled ``url``.

    Each rule has ``rule_tokens``, an ``index_token`` (its rarest token) and a ``verdict``. ``support`` is
    the fraction of all labelled URLs that contain the rule's tokens and have its verdict; at least
    ``min_urls`` such URLs are required. ``confidence`` is their fraction of the URLs that contain the
    tokens. A rule is pruned if removing one of its tokens gives a rule with at least the same confidence.

    URLs are never truncated, and a rule's tokens may be any distance apart. For URLs too long for
    FP-growth, token sets are counted directly, with the same result.

    Rows are deduplicated, and rows with a null or unknown verdict are ignored. The result is empty
    if there are no labels.
    """
    valid_df = labelled_df.where(col("verdict").isin(ALLOW, BLOCK))
    urls = SizedTable.measure(
        valid_df.select(
            text_or_empty("url").alias("url"), col("verdict").alias("label")
        )
        .distinct()
        .select(url_tokens().alias("tokens"), "label")
    )
    min_count = max(min_urls, math.ceil(round(min_support * urls.n_rows, 9)), 1)
    token_counts = (
        urls.rows.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequent_tokens = SizedTable.measure(token_counts.where(col("count") >= min_count))
    pruned_df = urls.rows.withColumn(
        "tokens",
        _filter_to_vocabulary(
            col("tokens"),
            collect_small_vocabulary(frequent_tokens.rows.select("token")),
        ),
    )
    candidates = SizedTable.measure(
        _with_index_token(
            _mine_candidate_rules(pruned_df, min_count, max_rule_tokens),
            frequent_tokens,
        )
    )
    n_correct = F.sum(when(col("label") == col("verdict"), col("count")))
    rules = checkpoint(
        _match_rules(pruned_df.groupBy("tokens", "label").count(), candidates)
        .groupBy("rule_tokens", "index_token", "verdict")
        .agg(
            n_correct.alias("n_right"), (n_correct / F.sum("count")).alias("confidence")
        )
        .where((col("n_right") >= min_count) & (col("confidence") >= min_confidence))
        .withColumn("support", col("n_right") / max(urls.n_rows, 1))
        .drop("n_right")
    )
    return _prune_redundant_rules(rules)


def label_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    blocked_words: Sequence[str] = (),
) -> DataFrame:
    """Label URLs for rule mining: blocked if ``listed_rules`` block them or the host has any of ``blocked_words``.

    All other URLs are labelled as allowed. Without those examples, a few blocked hosts would produce
    block rules for tokens they share with harmless hosts, such as a top-level domain.
    """
    blocked_tokens = lit([f"host:{word}" for word in blocked_words]).cast(
        "array<string>"
    )
    verdict = when(arrays_overlap(url_tokens(), blocked_tokens), BLOCK).otherwise(
        match_listed_rule(listed_rules)["verdict"]
    )
    return pages.select("url", coalesce(verdict, lit(ALLOW)).alias("verdict"))


def url_host() -> Column:
    """Extract the host of ``url``, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only ASCII."""
    return translate(_url_part(1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host up to ``?`` or ``#``."""
    return _url_part(2)


def url_tokens() -> Column:
    """Tokenize ``url`` into distinct lowercase words and numbers, prefixed by URL part, e.g. ``host:news``."""

    def tokenize_part(part: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_url_part(group_index)), lit(r"\p{L}+|\p{N}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_listed_rule(listed_rules: Sequence[ListedRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule that matches ``url``, or null if none does."""
    dotted_host = concat(lit("."), url_host())
    path = url_path()
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _url_part(group_index: int) -> Column:
    return regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, group_index)


def _filter_to_vocabulary(tokens: Column, vocabulary: list[str] | None) -> Column:
    """Drop out-of-vocabulary tokens, which cannot affect a match. No-op if the vocabulary was too large to collect."""
    return (
        tokens
        if vocabulary is None
        else F.filter(tokens, lambda token: token.isin(vocabulary))
    )


def _join_tokens(tokens: Column | str) -> Column:
    return array_join(tokens, " ").alias("joined")


def _mine_candidate_rules(
    examples: DataFrame, min_count: int, max_rule_tokens: int
) -> DataFrame:
    """Return candidate rules: token sets that frequently co-occur with a label."""
    flagged_df = examples.withColumn("is_long", size("tokens") > _FP_GROWTH_TOKENS)
    short_url_candidates = _mine_candidates_levelwise(
        flagged_df.where("NOT is_long"), min_count, max_rule_tokens
    )
    if flagged_df.where("is_long").isEmpty():
        return short_url_candidates
    return reduce(
        DataFrame.union,
        _count_candidates_by_size(flagged_df, min_count, max_rule_tokens),
        short_url_candidates,
    )


def _mine_candidates_levelwise(
    examples: DataFrame, min_count: int, max_rule_tokens: int
) -> DataFrame:
    transactions = examples.select(array_append("tokens", col("label")).alias("items"))
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_count - 0.5) / max(transactions.count(), 1)),
        numPartitions=get_shuffle_partitions(examples.sparkSession),
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.where(
        size("items") <= max_rule_tokens + 1
    )
    verdicts = lit([ALLOW, BLOCK])
    return itemsets.select(
        sort_array(array_except("items", verdicts)).alias("rule_tokens"),
        explode(array_intersect("items", verdicts)).alias("verdict"),
    )


def _count_candidates_by_size(
    examples: DataFrame, min_count: int, max_rule_tokens: int
) -> Iterator[DataFrame]:
    """Yield the candidates of each size that occur in a long URL. Short URLs also count towards their support."""
    url_cols = ["url_id", "count", "is_long"]
    itemset_cols = ["label", "prefix", "token"]
    url_counts = examples.groupBy("tokens", "label", "is_long").count()
    groups = url_counts.withColumns(
        {
            "url_id": monotonically_increasing_id(),
            "prefix": array().cast("array<string>"),
        }
    )
    occurrences = checkpoint(groups).select(
        *url_cols, "label", "prefix", explode("tokens").alias("token")
    )
    extended_prefix = array_append("prefix", col("token"))
    for _ in range(max_rule_tokens):
        itemset_counts = occurrences.groupBy(*itemset_cols).agg(
            F.sum("count").alias("n"), bool_or("is_long").alias("in_long")
        )
        frequent_itemsets = SizedTable.measure(
            itemset_counts.where((col("n") >= min_count) & col("in_long")).select(
                *itemset_cols
            )
        )
        yield frequent_itemsets.rows.select(
            extended_prefix.alias("rule_tokens"), col("label").alias("verdict")
        )
        # Apriori: a larger itemset can only be frequent if it joins two frequent ones that differ in their last token.
        frequent_occurrences = frequent_itemsets.join_to(occurrences, itemset_cols)
        groups = frequent_occurrences.groupBy(*url_cols, "label", "prefix").agg(
            sort_array(collect_list("token")).alias("tokens")
        )
        exploded_df = groups.select("*", posexplode("tokens").alias("place", "token"))
        remaining_tokens = F.slice("tokens", col("place") + 2, size("tokens"))
        occurrences = exploded_df.withColumn("prefix", extended_prefix).select(
            *url_cols, "label", "prefix", explode(remaining_tokens).alias("token")
        )


def _with_index_token(candidates: DataFrame, token_counts: SizedTable) -> DataFrame:
    """Add each candidate's rarest token as ``index_token``."""
    joined_df = token_counts.join_to(
        candidates.withColumn("token", explode("rule_tokens")), ["token"]
    )
    rarest_token = min_by("token", struct("count", "token")).alias("index_token")
    return joined_df.groupBy("rule_tokens", "verdict").agg(rarest_token)


def _match_rules(urls: DataFrame, rules: SizedTable) -> DataFrame:
    """Join each URL to every rule whose tokens it contains, using an inverted index on the rule's rarest token."""
    probe_df = urls.withColumn("index_token", explode_outer("tokens"))
    candidate_matches = rules.join_to(probe_df, ["index_token"])
    return candidate_matches.where(
        forall("rule_tokens", lambda token: array_contains("tokens", token))
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    general_rules = rules.select(
        col("rule_tokens").alias("fewer"), "verdict", col("confidence").alias("rival")
    )
    subsets = transform("rule_tokens", lambda token: array_remove("rule_tokens", token))
    subsets_df = rules.withColumn("fewer", explode(subsets))
    joined_df = SizedTable.measure(general_rules).join_to(
        subsets_df, ["fewer", "verdict"], "left"
    )
    max_confidence_df = joined_df.groupBy(*rules.columns).agg(
        F.max("rival").alias("rival")
    )
    return max_confidence_df.where("rival IS NULL OR rival < confidence").drop("rival")
