"""Landing folders: one feed document per file.

Files tell neither when a document was delivered nor where it came from: a copy or a
restore gives them new times. The service that writes the folder therefore lists its
arrivals in a table (``file``, ``file_name``, ``landed_at``). A file counts once it is
listed, so one that is still being written is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES = "path string, modificationTime timestamp, length bigint, content binary"


def landed_files(spark: SparkSession, folder: str, arrivals: DataFrame) -> DataFrame:
    """The listed documents below ``folder`` as ``file_name``, ``landed_at`` and ``body``.

    Scans skip empty files, so a listed file without content, or one that is gone, has an empty body."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = files.select(F.col("_metadata.file_name").alias("file"), F.col("content").cast("string").alias("body"))
    return arrivals.join(files, "file", "left").select("file_name", "landed_at", F.coalesce("body", F.lit("")).alias("body"))
