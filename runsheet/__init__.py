"""Analytics for serverless function experiments, built on PySpark."""

__version__ = "0.1.0"
