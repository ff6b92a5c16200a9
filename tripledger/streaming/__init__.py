"""Continuous versions of the bronze load, the silver split and the daily mart."""
