"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.tables import job_dir, write_snapshot


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone, inside the folder named by spark.checkpoint.dir."""
    return job_dir(spark, "work", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps neither compute it again nor need the executors that made it."""
    return write_snapshot(df, new_folder(df.sparkSession, name))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that new_folder() named in this run, once no later step reads it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
