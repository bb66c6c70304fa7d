"""Read corpus tables and materialize intermediate tables so they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import MAX_BROADCAST_ROWS
from shelfcast.runtime import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_fingerprint(spark: SparkSession, folder: str, name: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and reread it. Unlike a checkpoint, this allows column pruning."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a materialized table of narrow rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
