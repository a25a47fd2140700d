"""Smeltery: a retail customer and sales data warehouse on Spark, from raw exports to data marts."""

__version__ = "0.1.0"
