"""tidemark: order analytics on Spark.

Cleans raw shop orders, customers and products, keeps a monthly revenue mart per
country current (in full, incrementally or from a stream of landed files), computes
trend and cohort metrics, and runs data-quality checks that return offending rows.
Everything is expressed with DataFrame, Spark SQL and Structured Streaming operations.
"""

from tidemark.rules import Rules

__all__ = ["Rules"]
