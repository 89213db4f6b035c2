"""Operators of the warehouse: DataFrame in, DataFrame out."""
