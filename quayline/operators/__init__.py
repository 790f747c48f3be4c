"""Operators built from Spark DataFrame primitives: first rows, guards, statistics, histograms, series, ranking."""
