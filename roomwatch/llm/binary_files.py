"""Binary shards written and found through Spark, so any shared file system serves.

Spark's text writer puts each value's bytes into its file unchanged, followed
by the record separator, and commits files only when their task succeeds.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bytes(df: DataFrame, column: str, path: str, by: list[str] | None = None, separator: str = "\n",
                **options: str | int) -> None:
    """Write a binary column, one separator after each value; ``by`` names folder columns and ``options`` are the text writer's."""
    out = df.select(F.col(column).cast("string").alias("value"), *(by or []))
    writer = out.write.options(lineSep=separator, **options)
    (writer.partitionBy(*by) if by else writer).text(path)


def local_folder(spark: SparkSession, path: str) -> str:
    """A path under which every worker can open the folder's files.

    A folder on a mounted file system is used in place.  Any other is copied
    to each executor once, through Spark's own file distribution; such a
    result is relative to the executor's folder of added files.
    """
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path
    spark.sparkContext.addFile(path, recursive=True)
    return os.path.basename(path.rstrip("/"))


def opened_folder(folder: str) -> str:
    """The folder of ``local_folder`` as seen by the calling worker."""
    if os.path.isabs(folder):
        return folder
    from pyspark import SparkFiles
    return SparkFiles.get(folder)
