"""inkgraph: batch and streaming text and graph analytics on Spark DataFrames.

Text jobs count word lengths and word-initial n-grams over a corpus kept as
lines; graph jobs compute shortest paths, PageRank and related summaries over
edge tables. Every operator takes and returns DataFrames built from Spark's
own expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
