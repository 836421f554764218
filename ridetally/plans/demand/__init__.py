"""Demand analytics: breakdowns, trends, rankings, effects and approximate aggregates."""
