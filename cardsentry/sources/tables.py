"""The landed tables of a monitoring catalog.

A catalog is a folder holding one Parquet dataset per table, named
``<table>.parquet``:

* ``card_txns`` -- decoded transaction history, one row per message as landed;
* ``tx_messages`` / ``alert_messages`` -- raw topic dumps (key, value, partition,
  offset, timestamp);
* ``alert_archive`` -- stored alerts with their ``stored_at`` ingest time;
* ``card_fleet`` -- declared card profiles;
* ``region_boxes`` / ``region_merchants`` -- small fixed lookup tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = (
    "card_txns",
    "tx_messages",
    "alert_messages",
    "alert_archive",
    "card_fleet",
    "region_boxes",
    "region_merchants",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table; Parquet carries the schema, so nothing is inferred."""
    return spark.read.parquet(table_path(root, name))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to this folder to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream has written to a folder so far, which may be nothing yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, for instance one that a stream reads before anything is written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a glob pattern to which a table was written to its end, by name."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts for a table stored either as one
    Parquet file or as a folder of files: a glob matching exactly that path."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
