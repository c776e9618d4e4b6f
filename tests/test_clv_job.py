"""The CLV job: exact running values, tiers within the error allowed by approximate cutoffs."""

from __future__ import annotations

import math
from decimal import Decimal

from ledgerline.plans import queries
from ledgerline.plans.reference_sql import CLV_CUTOFFS_EXACT_SQL, LATEST_CLV_SQL, RUNNING_CLV_SQL

from compare import assert_same, duck


def _tier(v, p20, p80):
    if v is None:
        return "Medium"
    if v >= p80:
        return "High"
    if v <= p20:
        return "Low"
    return "Medium"


def test_clv_job_values_and_tiers(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    gold = queries.customer_clv_daily(spark, folder).collect()

    def cents(v):
        return None if v is None else Decimal(v).quantize(Decimal("0.01"))

    expected = [
        (r[0], r[1], cents(r[2]), int(r[3]), cents(r[4]), int(r[5]))
        for r in con.execute(RUNNING_CLV_SQL).fetchall()
    ]
    got = [(r.user_id, r.snapshot_date, r.daily_spend, r.daily_order_count, r.cumulative_spend, r.order_count_to_date) for r in gold]
    assert_same(got, expected)

    p20, p80 = con.execute(CLV_CUTOFFS_EXACT_SQL).fetchone()
    population = sorted(r[2] for r in con.execute(LATEST_CLV_SQL).fetchall() if r[2] is not None)
    n = len(population)

    def band(lo_f, hi_f):
        lo = population[max(1, math.floor(lo_f * n)) - 1]
        hi = population[min(n, math.ceil(hi_f * n)) - 1]
        return lo, hi

    low_band, high_band = band(0.19, 0.21), band(0.79, 0.81)
    for r in gold:
        exact = _tier(r.clv_to_date, p20, p80)
        if r.clv_tier != exact:
            v = r.clv_to_date
            assert low_band[0] <= v <= low_band[1] or high_band[0] <= v <= high_band[1], (r, exact)
