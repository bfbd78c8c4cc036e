"""Closed months against facts built for each load date."""

import datetime as dt
from collections import defaultdict

from ledgerline.plans.common import builds
from ledgerline.plans.reconciliation import closed_month_restatements

DATES = [dt.date(2024, 2, 29), dt.date(2024, 4, 30), dt.date(2024, 6, 30)]


def test_restatements_equal_separate_builds(spark, small):
    months = defaultdict(lambda: defaultdict(dict))
    for day in DATES:
        for r in builds(spark, small, day).fact_sales().select("order_id", "date_key", "net_revenue").collect():
            months[dt.date(r.date_key // 10000, r.date_key // 100 % 100, 1)][day][r.order_id] = r.net_revenue
    want = []
    for month, held in months.items():
        last = (month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        later = [day for day in DATES if day >= last]
        for day in later:
            now, then = held[day], held[later[0]]
            if now or then:
                want.append((day, month, len(now), sum(now.values()), sum(now.values()) - sum(then.values()),
                             len(now.keys() - then.keys()), len(then.keys() - now.keys()),
                             sum(now[o] != then[o] for o in now.keys() & then.keys())))
    assert sorted(map(tuple, closed_month_restatements(spark, small, DATES).collect())) == sorted(want)
