"""Frequent itemset mining, with derived association rules, comparisons and scores."""
