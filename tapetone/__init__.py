"""Stock prices, news sentiment and next-day direction prediction on Apache Spark.

Each layer builds on the ones listed above it:

* ``functions``  column expressions for timestamps, numbers, text and labels.
* ``sources``    landing feeds, stored tables, result tables and SQL databases.
* ``operators``  DataFrame transformations shared by batch and streaming.
* ``models``     the random forest for direction, its baseline and a trained sentiment model.
* ``jobs``       batch entry points that read and write tables.
* ``streaming``  streaming versions of the jobs, which process files as they arrive.
* ``plans``      named queries over a directory of Parquet tables.
"""

__version__ = "0.1.0"
