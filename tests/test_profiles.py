"""Card profiles and fleet summaries against reference SQL and exact checks."""

import math
import os

import pyarrow.parquet as pq
import pytest

from cardsentry.plans import detection, profiles as P
from cardsentry.plans.sql import sql_text

from helpers import duck, same_rows

JOBS = {
    "card_profiles": P.card_profiles,
    "cards_per_user": P.cards_per_user,
    "portfolio_amounts": P.portfolio_amounts,
    "region_distribution": P.region_distribution,
    "first_cards": P.first_cards,
    "check_card_fleet": P.check_card_fleet,
    "fleet_vs_history": P.fleet_vs_history,
    "transaction_regions": detection.transaction_regions,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = duck(root).execute(sql_text(name)).df()
    same_rows(JOBS[name](spark, root), expected)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.card_id: r for r in P.card_profiles_approx(spark, sf001).collect()}
    t = pq.read_table(os.path.join(sf001, "card_txns.parquet")).to_pylist()
    seen, per = set(), {}
    for r in t:
        key = (r["src_partition"], r["src_offset"])
        if key in seen:
            continue
        seen.add(key)
        per.setdefault(r["card_id"], []).append(r["amount_pln"])
    assert set(got) == set(per)
    for card, amounts in per.items():
        amounts.sort()
        n = len(amounts)
        g = got[card]
        assert g.n_tx == n
        for p, v in ((0.5, g.p50_amount), (0.9, g.p90_amount)):
            target = math.ceil(p * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks, (card, v)
            assert min(abs(rk - target) for rk in ranks) <= tol, (card, p, v)


def test_fleet_row_count_check(spark, sf001):
    rows = pq.read_metadata(os.path.join(sf001, "card_fleet.parquet")).num_rows
    assert P.check_card_fleet(spark, sf001, expected_rows=rows).filter("check = 'row_count'").count() == 0
    assert P.check_card_fleet(spark, sf001, expected_rows=rows + 1).filter("check = 'row_count'").count() == 1


def test_portfolio_rule_on_small_fleet(spark, tmp_path):
    # made-up fleet rows for the test: typical amounts 1, 2, 3, 4
    rows = [(f"CARD-00000{i}", f"USER-00000{i}", float(i), 5000.0, "POLAND", "POLAND", (52.0, 21.0), ["POLAND"])
            for i in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "card_id string, user_id string, typical_amount_pln double, limit_pln double, "
                                     "home_region string, current_region string, "
                                     "last_location struct<lat:double,lon:double>, visited_regions array<string>")
    df.write.parquet(str(tmp_path / "card_fleet.parquet"))
    r = P.portfolio_amounts(spark, str(tmp_path)).collect()[0]
    assert (r.typical_p50, r.typical_p90) == (3.0, 4.0)


def test_ranked_amounts_are_right_for_every_fleet_size(spark):
    sizes = range(1, 201)
    for p in (0.5, 0.9):
        cells = [P.ranked(f"CASE WHEN id < {n} THEN id END", p, n) for n in sizes]
        assert list(spark.range(200).agg(*cells).first()) == [int(p * n) for n in sizes]
