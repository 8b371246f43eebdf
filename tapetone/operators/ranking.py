"""Top-N per group and gapless row numbering, without moving a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetone.session import checkpoint_to_shared_dir

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALT_BUCKETS = 256


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows sorted by ``order_by``, with a 1-based ``rank``.

    Spark applies limits of up to 1,000 within each input partition before the shuffle, which caps
    the rows shuffled for a hot key. Larger limits are first applied per salt bucket.
    """
    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted_window = Window.partitionBy(
            *group_by, F.xxhash64(*df.columns) % _NUM_SALT_BUCKETS
        ).orderBy(*order_by)
        df = df.withColumn("rank", F.row_number().over(salted_window)).filter(
            F.col("rank") <= limit
        )
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def get_last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest values of the ``order_by`` columns."""
    return get_top_n_per_group(
        df, group_by, [F.desc(name) for name in order_by], 1
    ).drop("rank")


def add_global_row_number(
    df: DataFrame, order_by: str | list[str], output_column: str
) -> DataFrame:
    """Add a gapless, 1-based row number ordered by one or more ``order_by`` columns.

    The rows are range-partitioned and checkpointed, so retries cannot change the boundaries.
    Only each partition's first id and row count are collected, to compute partition offsets.
    """
    position_columns = {
        "range_no": F.spark_partition_id(),
        output_column: F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint_to_shared_dir(
        df.orderBy(order_by).withColumns(position_columns)
    )
    partition_stats = sorted(
        sorted_df.groupBy("range_no").agg(F.min(output_column), F.count("*")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id], next_row_number = (
            next_row_number - first_id,
            next_row_number + row_count,
        )
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.withColumn(
        output_column, F.col(output_column) + F.get(offset_array, "range_no")
    ).drop("range_no")
