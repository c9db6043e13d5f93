"""Reusable table operators: size-checked joins, trends, exact and approximate quantiles, running sums."""
