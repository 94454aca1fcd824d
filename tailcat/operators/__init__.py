"""DataFrame-to-DataFrame operators shared by the analyses.

Each operator is column-parameterised so it works on any catalog-like table:
mean splits (head and long tail), global ranking, top-k, shares, exact and
approximate distribution statistics, box statistics, histograms, kernel
densities, prefix aggregates over ordered feeds, and deduplication.
"""
