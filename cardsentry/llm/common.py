"""What several operators of this subpackage share: words, tables and rows cut into runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import checkpoint_root
from cardsentry.sources.tables import read_table

#: A word is a run of anything but ASCII white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder, so that later steps neither
    compute them again nor depend on the executors that made them."""
    spark = df.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it
    (inside another lambda it would otherwise be computed again for every element)."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns, which a generator yields: Spark then computes each once per row,
    and neither copies their expressions into later filters nor into every column that uses them."""
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(values)))
