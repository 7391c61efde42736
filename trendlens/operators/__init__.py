"""Batch operators over DataFrames; the trend operators also accept streams."""
