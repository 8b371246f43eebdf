"""Versioned result tables. A rerun replaces a table by committing a new version.

Each version is a plain Parquet table. Keyed tables have one partition per batch of upserted rows,
and readers take each key from the latest batch that contains it (merge-on-read)::

    features/version-0000001/batch=no-0000001/month=2025-04-01/
    features/version-0000001/batch=no-0000002/month=2025-04-01/
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapetone.sources.folders import VERSION_PREFIX, HadoopPath, format_folder_name
from tapetone.sources.tables import read_table

BATCH_PREFIX = "batch=no"

_TABLE_METADATA_FILE = "_table.json"


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    expected_rows: int | None = None,
    noted: Sequence[str] = (),
) -> DataFrame:
    """Commit ``rows`` as a new version of the table at ``path`` and return the written data.

    If ``expected_rows`` is given and the written row count differs, nothing is committed. Columns
    in ``noted`` are written and returned, but excluded from the schema that ``read_result`` uses.
    """
    spark = rows.sparkSession
    with HadoopPath(spark, path).publishing() as version_dir:
        rows.write.parquet(version_dir.path, partitionBy=partition_by)
        if expected_rows is not None:
            actual_rows = read_table(spark, version_dir.path, rows.schema).count()
            if actual_rows != expected_rows:
                raise RuntimeError(
                    f"{actual_rows} of {expected_rows} rows reached {path}"
                )
        write_table_metadata(version_dir, rows.drop(*noted).schema)
    if noted:
        return read_table(spark, f"{path}/{version_dir.name}", rows.schema)
    return read_result(spark, path)


def replace_named_table(rows: DataFrame, path: str, view_name: str) -> DataFrame:
    """Replace a table and point the catalog view ``view_name`` at it for SQL access."""
    spark = rows.sparkSession
    written_df = replace_table(rows, path)
    escaped_path = HadoopPath(spark, path).newest().absolute().replace("`", "``")
    quoted_view = ".".join(
        f"`{part}`" for part in view_name.replace("`", "``").split(".")
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_view} AS SELECT * FROM parquet.`{escaped_path}`"
    )
    return written_df


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a result table, merging batches if the table is keyed."""
    version_dir = HadoopPath(spark, path).newest()
    metadata = (version_dir / _TABLE_METADATA_FILE).read_json()
    schema = StructType.fromJson(metadata["schema"])
    key_columns = metadata["key"]
    if not key_columns:
        return read_table(spark, version_dir.path, schema)
    df = read_table(
        spark, version_dir.path, StructType([*schema]).add("batch", "string")
    )
    num_batches = version_dir.last_number(BATCH_PREFIX)
    if num_batches == 1:
        return df.drop("batch")
    is_first_batch = (
        F.col("batch") == format_folder_name(BATCH_PREFIX, 1).partition("=")[2]
    )
    updates_df = get_latest_per_key(
        df.filter(~is_first_batch), key_columns, num_batches - 1
    )
    return (
        anti_join_null_safe(df.filter(is_first_batch), updates_df, key_columns)
        .union(updates_df)
        .drop("batch")
    )


def write_table_metadata(
    version_dir: HadoopPath, schema: StructType, key_columns: Sequence[str] = ()
) -> None:
    """Write the schema and key columns that ``read_result`` needs to read a version."""
    (version_dir / _TABLE_METADATA_FILE).write_json(
        {"schema": schema.jsonValue(), "key": list(key_columns)}
    )


def get_latest_per_key(
    rows: DataFrame, key_columns: Sequence[str], num_batches: int
) -> DataFrame:
    """Return each key's rows from the latest ``batch`` that contains that key.

    ``num_batches`` is an upper bound on the number of batches in ``rows``.
    """
    if num_batches == 1:
        return rows
    batch_rank = F.rank().over(
        Window.partitionBy(*key_columns).orderBy(F.desc("batch"))
    )
    return rows.withColumn("age", batch_rank).filter(F.col("age") == 1).drop("age")


def anti_join_null_safe(
    rows: DataFrame, other_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Left anti join ``rows`` to ``other_df`` on ``key_columns``, using null-safe equality."""
    other_keys_df = other_df.select(
        *(F.col(name).alias(f"their_{name}") for name in key_columns)
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"their_{name}")) for name in key_columns
    ]
    return rows.join(other_keys_df, join_conditions, "left_anti")


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the paths of all but the latest version, so the table's owner can expire them."""
    table_dir = HadoopPath(spark, path)
    return [
        f"{table_dir.path}/{version}"
        for version in table_dir.names(f"{VERSION_PREFIX}-*")[:-1]
    ]
