"""visitflow: visitor-analytics feature engineering and revenue scoring on Spark.

The library reads raw visit exports (JSON text columns and Python-literal hit
lists), cuts overlapping feature/label windows, cleans and encodes categories,
aggregates per-visitor statistics and trains a seed-averaged boosted-tree
regression of log revenue.  Every step is a DataFrame operator.
"""

__all__ = ["session"]
