"""Pages, filters and top lists on built segment rows."""

import datetime as dt

import pytest

from ledgerflow.operators.reports import top_customers_page, top_revenue_city
from ledgerflow.sources.tables import SEGMENT_SCHEMA


def segments(spark):
    rows = []
    for i in range(25):
        spent = float(100 * (i // 3)) if i != 7 else None  # ties in threes, one null spend
        rows.append((i, "Ő" if i % 2 else "O", 1, spent, spent, dt.date(2026, 1, 1), 1, "Low Value", 1, 1, "Low Value"))
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def test_pages_concatenate_to_full_order(spark):
    seg = segments(spark)
    full = [tuple(r)[1:] for r in top_customers_page(seg, limit=100).orderBy("position").collect()]
    paged = []
    for off in range(0, 25, 4):
        paged += [tuple(r)[1:] for r in top_customers_page(seg, "", limit=4, offset=off).orderBy("position").collect()]
    assert paged == full and len(full) == 25
    assert full[-1][2] is None


def test_bounds_and_city_filter(spark):
    seg = segments(spark)
    with pytest.raises(ValueError):
        top_customers_page(seg, limit=101)
    with pytest.raises(ValueError):
        top_customers_page(seg, offset=-1)
    assert {r.city for r in top_customers_page(seg, "Ő", limit=100).collect()} == {"Ő"}
    top = top_revenue_city(seg, n=5).collect()
    assert [r.position for r in top] == [1, 2]
