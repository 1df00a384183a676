"""batchlens: batch analytics over raw text feeds, built on Spark DataFrames.

Raw lines become typed tables, keyed summaries, rankings, lookup joins,
k-means centres and file inventories. Every job is a function from a Spark
session and a data location (or from DataFrames) to a DataFrame, so Spark
plans, partitions and shuffles all of the work.
"""

__version__ = "0.1.0"
