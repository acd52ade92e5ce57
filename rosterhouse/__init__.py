"""rosterhouse: a Spark warehouse for workforce records.

It turns delivered HR extract files into a typed raw layer, repairs the raw
records into a clean layer with audit flags, builds a star schema (one
employee fact, seven dimensions) behind validation gates, and answers the
profiling, data-quality and workforce reporting questions over those layers.
Every operator is a function from DataFrames to DataFrames built on Spark's
own functions, so the work runs on the cluster.
"""

__all__ = ["config", "schemas"]
