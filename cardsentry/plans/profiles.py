"""Card profiles derived from history, and checks and summaries of the card fleet.

Profiles are one grouping by card with partial aggregation: the first and last
rows in card order are ``min``/``max`` of a struct led by the card-order key, the
median is Spark's exact percentile (its buffer holds one count per distinct
amount, not one entry per row), so a card holding a large share of the history
does not need its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.config import UNKNOWN_REGION
from cardsentry.functions.geo import region_boxes
from cardsentry.operators.checks import first_per_key, with_table_position
from cardsentry.operators.history import ROW_KEY, with_card_order_columns
from cardsentry.sources.tables import read_table


def _key() -> list:
    return [F.col("ts_ms"), F.col("src_offset"), F.col("src_partition")]


def profiles_of(tx: DataFrame, boxes=None) -> DataFrame:
    """One profile per card id of a transaction table (whole-row repeats once)."""
    rows = with_card_order_columns(tx.dropDuplicates(ROW_KEY), boxes)
    key = _key()
    known = F.col("region") != UNKNOWN_REGION
    return rows.groupBy("card_id").agg(
        F.max(F.when(F.col("user_id").isNotNull(), F.struct(*key, F.col("user_id").alias("v")))).alias("_user"),
        F.count(F.lit(1)).alias("n_tx"),
        F.median("amount_pln").alias("typical_amount_pln"),
        F.max(F.struct(*key, F.col("remaining_limit_pln").alias("rem"), F.col("location").alias("loc"),
                       F.col("region").alias("reg"))).alias("_last"),
        F.min(F.when(known, F.struct(*key, F.col("region").alias("v")))).alias("_home"),
        F.array_sort(F.collect_set(F.when(known, F.col("region")))).alias("visited_regions"),
    ).select(
        "card_id",
        F.col("_user.v").alias("user_id"),
        "n_tx",
        "typical_amount_pln",
        F.col("_last.rem").alias("latest_remaining_pln"),
        F.col("_last.loc").alias("last_location"),
        F.coalesce(F.col("_home.v"), F.lit(UNKNOWN_REGION)).alias("home_region"),
        F.col("_last.reg").alias("current_region"),
        "visited_regions",
    )


def card_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Owner, typical amount, latest limit and place, home/current and visited regions per card."""
    boxes = region_boxes(read_table(spark, root, "region_boxes"))
    return profiles_of(read_table(spark, root, "card_txns"), boxes)


def card_profiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Exact row counts with approximate p50 and p90 amounts per card.

    The quantiles come from a mergeable sketch (rank error at most n / accuracy),
    and are always amounts the card has.
    """
    rows = read_table(spark, root, "card_txns").dropDuplicates(ROW_KEY)
    q = F.percentile_approx("amount_pln", [0.5, 0.9], accuracy)
    return rows.groupBy("card_id").agg(F.count(F.lit(1)).alias("n_tx"), q.alias("_q")).select(
        "card_id", "n_tx", F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p90_amount")
    )


def _fleet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_fleet")


def fleet_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each card id of the fleet with its first row in table order."""
    return first_per_key(with_table_position(_fleet(spark, root)), "card_id")


def cards_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Cards, distinct users, users with one or two cards, and cards per user."""
    cards = fleet_first_rows(spark, root).select("card_id", "user_id")
    owned = cards.filter(F.length("user_id") > 0)
    per_user = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    users = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_n") == 1).alias("users_one_card"),
        F.count_if(F.col("_n") == 2).alias("users_two_cards"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_owned"),
    )
    return cards.agg(F.count(F.lit(1)).alias("cards")).crossJoin(users).select(
        "cards", "users", "users_one_card", "users_two_cards",
        F.when(F.col("users") > 0, F.col("_owned") / F.col("users")).alias("cards_per_user"),
    )


def ranked(column: str, p: float, n: int) -> Column:
    """``sorted[floor(p * n)]`` (zero-based) of a column with ``n`` values.

    It is the discrete percentile of every fraction above ``floor(p * n) / n`` up to one rank
    more; the middle of that range is safe from rounding.
    """
    return F.expr(f"percentile_disc({(int(p * n) + 0.5) / n!r}) WITHIN GROUP (ORDER BY {column})")


def portfolio_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Range and mean of typical amounts and limits; p50/p90 as ``sorted[floor(p * n)]``."""
    fleet = _fleet(spark, root)
    n = fleet.count()
    stats = [
        F.count(F.lit(1)).alias("n"),
        F.min("typical_amount_pln").alias("typical_min"),
        F.max("typical_amount_pln").alias("typical_max"),
        F.avg("typical_amount_pln").alias("typical_mean"),
    ]
    if n > 0:
        for p, name in ((0.5, "typical_p50"), (0.9, "typical_p90")):
            stats.append(ranked("typical_amount_pln", p, n).alias(name))
    else:
        stats += [F.lit(None).cast("double").alias("typical_p50"), F.lit(None).cast("double").alias("typical_p90")]
    stats += [
        F.min("limit_pln").alias("limit_min"),
        F.max("limit_pln").alias("limit_max"),
        F.avg("limit_pln").alias("limit_mean"),
    ]
    return fleet.agg(*stats)


def region_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cards and percentage of fleet rows per home region, by name."""
    fleet = _fleet(spark, root)
    counts = fleet.groupBy("home_region").agg(F.count(F.lit(1)).alias("cards"))
    total = fleet.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(total).select(
        "home_region", "cards", (100.0 * F.col("cards") / F.col("_total")).alias("pct")
    ).orderBy("home_region")


def first_cards(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` fleet rows by card id (then user, typical amount, limit)."""
    order = [F.col("card_id"), F.col("user_id"), F.col("typical_amount_pln"), F.col("limit_pln")]
    top = _fleet(spark, root).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "card_id", "user_id", "typical_amount_pln", "limit_pln", "home_region", "current_region", "visited_regions",
    )


def check_card_fleet(spark: SparkSession, root: str, expected_rows: int | None = None,
                     limit_range: tuple[float, float] = (1000.0, 20000.0)) -> DataFrame:
    """One row per (stored fleet row, failed check), plus a row-count check."""
    fleet = with_table_position(_fleet(spark, root))
    dup = fleet.groupBy("card_id").agg(F.count(F.lit(1)).alias("_copies"))
    rows = fleet.join(dup, "card_id")
    lo, hi = limit_range
    lat, lon = F.col("last_location.lat"), F.col("last_location.lon")
    tests = [
        ("empty_card_id", F.length("card_id") == 0),
        ("empty_user_id", F.length("user_id") == 0),
        ("typical_not_positive", F.col("typical_amount_pln") <= 0),
        ("limit_out_of_range", (F.col("limit_pln") < lo) | (F.col("limit_pln") > hi)),
        ("bad_location", (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)),
        ("duplicate_card_id", F.col("_copies") > 1),
    ]
    failed = F.array_compact(F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(c)) for c, t in tests]))
    out = rows.select("row", "card_id", F.explode(failed).alias("check"))
    if expected_rows is not None:
        count = fleet.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") != F.lit(int(expected_rows)))
        out = out.unionByName(
            count.select(F.lit(None).cast("long").alias("row"), F.lit(None).cast("string").alias("card_id"),
                         F.lit("row_count").alias("check"))
        )
    return out


def fleet_vs_history(spark: SparkSession, root: str) -> DataFrame:
    """Each fleet card's declared profile against the profile its history shows."""
    fleet = fleet_first_rows(spark, root).select(
        "card_id", F.col("typical_amount_pln").alias("_f_typ"), F.col("home_region").alias("_f_home")
    ).withColumn("_f", F.lit(True))
    hist = card_profiles(spark, root).select(
        "card_id", "n_tx", F.col("typical_amount_pln").alias("_h_typ"), F.col("home_region").alias("_h_home")
    ).withColumn("_h", F.lit(True))
    j = fleet.join(hist, "card_id", "full_outer")
    return j.select(
        "card_id",
        F.coalesce("_f", F.lit(False)).alias("in_fleet"),
        F.coalesce("_h", F.lit(False)).alias("in_history"),
        F.coalesce("n_tx", F.lit(0)).cast("long").alias("n_tx"),
        F.when(F.col("_f_typ") != 0, F.col("_h_typ") / F.col("_f_typ")).alias("typical_ratio"),
        (F.col("_f_home") == F.col("_h_home")).alias("home_matches"),
    )
