"""Versions of bronze orders: the state at any time equals a fold of the files landed until then."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from ledgerflow.plans.bronze import order_history

D = dt.date
T0 = dt.datetime(2026, 12, 20, 1)


def at_time(versions, t):
    """Rows valid at ``t``, without their file and span."""
    return Counter(
        tuple(v)[:5] for v in versions if (v.valid_from is None or v.valid_from <= t) and (v.valid_to is None or v.valid_to > t)
    )


def test_repeated_orders_in_one_file_fail_as_in_the_fold(spark, data_root):
    with pytest.raises(Exception, match="would replace"):
        order_history(spark, os.path.join(data_root, "odd")).collect()
