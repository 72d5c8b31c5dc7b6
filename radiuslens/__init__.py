"""radiuslens: delivery-radius change logs, default radius, reductions and their hourly revenue impact on Spark.

Everything here is a function from DataFrames to DataFrames (plus a few writers), built from
Spark SQL built-ins so Catalyst can prune, push down and fuse the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
