"""Transformations that take DataFrames and return DataFrames or fitted models without modifying stored tables."""
