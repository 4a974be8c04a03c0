"""Distinct counts from merged monthly summaries against exact ones."""

import datetime
import random
from collections import defaultdict

from tractwise.operators.period_counts import counts_by_period, merged_summaries, month_summaries

COUNTED = {"sales": "id", "parcels": "parcel"}


def rows_over_two_years(n=30_000):
    rng = random.Random(7)
    start = datetime.date(2016, 3, 10)
    return [(i, rng.randrange(n // 5), start + datetime.timedelta(days=int(700 * rng.random() ** 2))) for i in range(n)]


def exact(rows):
    found = defaultdict(lambda: (set(), set()))
    for sale, parcel, day in rows:
        month = day.replace(day=1)
        for period in (("month", month), ("quarter", month.replace(month=3 * ((month.month - 1) // 3) + 1)), ("year", month.replace(month=1)), ("all", None)):
            found[period][0].add(sale)
            found[period][1].add(parcel)
    first = min(day for _, _, day in rows).replace(day=1)
    return {(grain, start or first): tuple(map(len, sets)) for (grain, start), sets in found.items()}


def test_periods_count_each_value_once_whatever_was_added_twice(spark):
    rows = rows_over_two_years()
    df = spark.createDataFrame(rows, "id long, parcel long, day date")
    early, late = (month_summaries(df.where(c), "day", COUNTED) for c in ("id % 3 = 0", "id % 3 <> 0"))
    summaries = merged_summaries(merged_summaries(early, late), late)
    found = {(r["grain"], r["period_start"]): (r["sales"], r["parcels"]) for r in counts_by_period(summaries).collect()}
    expected = exact(rows)
    assert found.keys() == expected.keys()
    for period, counts in expected.items():
        for estimate, n in zip(found[period], counts):
            assert abs(estimate - n) <= max(2, 0.05 * n), period


def test_no_rows_give_no_periods(spark):
    df = spark.createDataFrame([(1, 2, None)], "id long, parcel long, day date")
    assert counts_by_period(month_summaries(df, "day", COUNTED)).collect() == []
