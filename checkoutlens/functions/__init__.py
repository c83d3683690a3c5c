"""Column-level helpers: text normalization, safe arithmetic, statistics, quantiles."""
