"""checkoutlens: conversion funnel and A/B experiment analytics on Spark.

The package is a set of DataFrame -> DataFrame operators.  Raw shop tables are
cleaned (``operators.cleaning``), order amounts are capped at interquartile
fences (``operators.outliers``), and three marts are built
(``operators.marts``).  Every analysis -- funnel, KPIs, experiment tests,
segments, impact, dashboard pages -- reads the wide session table built from
those marts.  ``plans.jobs`` wires the operators into named jobs that take a
folder of raw tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
