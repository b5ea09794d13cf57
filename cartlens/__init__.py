"""Analytics for e-commerce user behaviour logs, built on Spark DataFrames."""

__version__ = "0.1.0"
