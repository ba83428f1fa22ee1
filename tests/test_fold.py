"""Bronze fold: merge rules on small built rows, and a brute-force comparison."""

import datetime as dt
import os
import random
from collections import Counter

import duckdb
import pandas as pd
import pytest
from tests import brute

D = dt.date
T0 = dt.datetime(2026, 12, 20, 1, 0, 0)


def feed_row(i, cust, date, amount, city, f, hour):
    return (i, cust, city, date, amount, f, T0 + dt.timedelta(hours=hour))


def _records(path):
    def clean(v):
        if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v

    df = duckdb.sql(f"SELECT * FROM '{path}'").df()
    rows = [{k: clean(v) for k, v in r.items()} for r in df.to_dict("records")]
    for r in rows:
        for k in ("id", "customer_id"):
            if r.get(k) is not None:
                r[k] = int(r[k])
        if isinstance(r.get("order_date"), dt.datetime):
            r["order_date"] = r["order_date"].date()
    return rows


@pytest.mark.parametrize("null_safe", [False, True])
def test_whole_small_tables_match_reference(spark, sf0001, null_safe):
    from ledgerflow.plans.bronze import fold_into_bronze, read_bronze, read_feed

    state = _records(os.path.join(sf0001, "bronze_snapshot.parquet"))
    feed = _records(os.path.join(sf0001, "order_feed.parquet"))
    for r in feed:
        r["landed_at"] = str(r["landed_at"])
    expected = brute.fold(state, feed, null_safe)
    run_ = fold_into_bronze(read_feed(spark, sf0001), read_bronze(spark, sf0001), null_safe=null_safe)
    got = Counter(tuple(r) for r in run_.bronze.collect())
    assert got == expected
