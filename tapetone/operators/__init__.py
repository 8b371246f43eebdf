"""DataFrame transformations shared by the batch and streaming jobs.

The data is skewed: one ticker may hold a third of all rows. Raw rows therefore only go through
aggregations or top-N filters, both of which Spark partially evaluates before the shuffle. Windows
partitioned by ticker run on daily rows, so partition size is bounded by the number of days.
"""
