"""Plain-Python reference implementations used by the tests.

They process rows one by one in the documented order, with no Spark, so the
distributed operators can be compared with a direct reading of the rules.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date

_WS = " \t\n\r"
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$")
_AMOUNT = re.compile(r"^[+-]?[0-9]+([.][0-9]+)?$")


def _present(t):
    return t is not None and t.strip(_WS) != ""


def parse_date(t):
    if not _present(t):
        return None
    s = t.strip(_WS)
    if not _DATE.match(s):
        return None
    try:
        return date.fromisoformat(s[:10])
    except ValueError:
        return None


def parse_amount(t):
    if not _present(t):
        return None
    s = t.strip(_WS)
    return float(s) if _AMOUNT.match(s) else None


def readable(row):
    d, a = row["order_date"], row["amount"]
    return (not _present(d) or parse_date(d) is not None) and (not _present(a) or parse_amount(a) is not None)


def _isnull(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def fold(state_rows, feed_rows, null_safe=False):
    """Sequential bronze fold. Rows are dicts; returns a Counter of tuples."""
    cols = ["id", "customer_id", "order_date", "amount", "city"]
    state = [tuple(r[c] for c in cols) for r in state_rows]
    files = {}
    for r in feed_rows:
        if not readable(r):
            continue
        t = (r["id"], r["customer_id"], parse_date(r["order_date"]), parse_amount(r["amount"]), r["city"])
        files.setdefault((r["landed_at"], r["src_file"]), {})[t] = None

    def differs(a, b):
        if _isnull(a) or _isnull(b):
            return null_safe and (_isnull(a) != _isnull(b))
        return a != b

    def changed(n, o):
        return differs(n[3], o[3]) or differs(n[2], o[2])

    def same_key(a, b):
        if a is None or b is None:
            return null_safe and a is None and b is None
        return a == b

    for key in sorted(files):
        rows = list(files[key])
        updates = {}
        inserts = []
        for r in rows:
            matches = [i for i, s in enumerate(state) if same_key(r[0], s[0])]
            if not matches:
                inserts.append(r)
                continue
            for i in matches:
                if changed(r, state[i]):
                    if i in updates and updates[i] != r:
                        raise ValueError("ambiguous update")
                    updates[i] = r
        for i, r in updates.items():
            state[i] = r
        state.extend(inserts)
    return Counter(state)
