"""Tables that are replaced as a whole while others read them.

Every replacement is a folder of its own, ``version=1``, ``version=2`` and so on. Spark
marks a folder as complete after its last file, and readers open the newest complete one:
they see the old table or the new one, never a mixture, and a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """The numbers of all version folders, and whether each is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("version=")]
    return {int(p.getName().split("=")[1]): fs.exists(path(p, "_SUCCESS")) for p in found}


def publish_table(table: DataFrame, root: str) -> DataFrame:
    """Make ``table`` the current version under ``root``; returns it as stored.

    Of two runs that publish at once, one fails, as they would write the same folder.
    Earlier versions stay for readers that still use them.
    """
    spark = table.sparkSession
    version = max(_versions(spark, root), default=0) + 1
    path = f"{root.rstrip('/')}/version={version}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a published table."""
    complete = [version for version, done in _versions(spark, root).items() if done]
    if not complete:
        raise FileNotFoundError(f"no table has been published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={max(complete)}")
