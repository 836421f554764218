"""Demand models: fitted effects, station types, decompositions and forecasts."""
