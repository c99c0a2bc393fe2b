"""Row-level sanity checks, inspector tags and table positions.

Checks produce an ordered array of issue codes per row with
``array_compact(array(when(test, code), ...))``: one projection, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.lookups import kind_name

# Issue codes in check order; the basic variant keeps the first five.
FIELD_CHECKS = (
    "amount_not_positive",
    "negative_limit",
    "lat_out_of_range",
    "lon_out_of_range",
    "empty_card",
    "empty_user",
    "empty_merchant",
)
BASIC_CHECKS = FIELD_CHECKS[:5]


def _empty(c: Column) -> Column:
    """Null or zero length; white space alone is not empty."""
    return c.isNull() | (F.length(c) == 0)


def field_issues(
    amount: Column,
    remaining: Column,
    lat: Column,
    lon: Column,
    card: Column,
    user: Column,
    merchant: Column,
    basic: bool = False,
) -> Column:
    """Array of failed check codes, in the fixed order."""
    tests = {
        "amount_not_positive": amount <= 0,
        "negative_limit": remaining < 0,
        "lat_out_of_range": (lat < -90) | (lat > 90),
        "lon_out_of_range": (lon < -180) | (lon > 180),
        "empty_card": F.length(card) == 0,
        "empty_user": _empty(user),
        "empty_merchant": _empty(merchant),
    }
    codes = BASIC_CHECKS if basic else FIELD_CHECKS
    return F.array_compact(F.array(*[F.when(F.coalesce(tests[c], F.lit(False)), F.lit(c)) for c in codes]))


def txn_issues(df: DataFrame, basic: bool = False) -> Column:
    """:func:`field_issues` over a transaction table (nested ``location`` or flat ``lat``/``lon``)."""
    lat = F.col("location.lat") if "location" in df.columns else F.col("lat")
    lon = F.col("location.lon") if "location" in df.columns else F.col("lon")
    return field_issues(
        F.col("amount_pln"), F.col("remaining_limit_pln"), lat, lon, F.col("card_id"),
        F.col("user_id"), F.col("merchant"), basic,
    )


def tag(label: Column, issues: Column) -> Column:
    """``ANOMALY:<display name>`` for a known label, else ``INVALID`` with issues, else ``OK``."""
    name = kind_name(label)
    return (
        F.when(name.isNotNull(), F.concat(F.lit("ANOMALY:"), name))
        .when(F.size(issues) > 0, F.lit("INVALID"))
        .otherwise(F.lit("OK"))
    )


def card_filter(card: Column, text: str | None, exact: bool = False) -> Column:
    """Case-sensitive substring match on the card id, or equality when ``exact``."""
    if text is None:
        return F.lit(True)
    return F.coalesce(card == F.lit(text) if exact else card.contains(F.lit(text)), F.lit(False))


def with_table_position(df: DataFrame, name: str = "row") -> DataFrame:
    """Add the 1-based position of each row in the table's storage order.

    Storage order is (file path, row index within the file). Positions come from
    per-file row counts (one small row per file) plus the row index, so no global
    sort is needed.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_ri"))
    files = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    starts = files.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    return (
        meta.join(F.broadcast(starts), "_file")
        .withColumn(name, (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_ri") + 1).cast("long"))
        .drop("_file", "_ri", "_start")
    )


def first_per_key(df: DataFrame, key: str, position: str = "row") -> DataFrame:
    """The first row (lowest ``position``) of each ``key``, by a partial aggregate."""
    cols = [c for c in df.columns if c != key]
    agg = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(position)).alias("_first")
    return df.groupBy(key).agg(agg).select(key, "_first.*")
