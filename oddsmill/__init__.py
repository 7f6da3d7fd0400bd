"""Load, validate and analyse prediction market data with Spark."""

__version__ = "0.1.0"
