"""DataFrame operators: profiling, encoding, plot coordinates, clustering and itemset mining."""
