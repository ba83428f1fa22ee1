"""Feed text parsing on odd values (made up for the test)."""

from ledgerflow.functions.parsing import amount_text_valid, date_text_valid, parse_amount, parse_order_date
from tests import brute

TEXTS = [
    None, "", "   ", "\t\n", "2026-03-27", " 2026-03-27 ", "2026-03-27 10:55:00", "2026-03-27T10:55:00",
    "2026-03-27 24:00:00", "2026-02-30", "27/03/2026", "order_date", "2026-3-27", "149.90", "149.9", "150",
    "-20.00", "+5", " 1 ", "1,249.00", "12O.50", "amount", "1.", ".5", "0", "-0", "99999999999999999999",
]


def test_parse_rules_match_reference(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select(
        "t",
        parse_order_date("t").alias("d"),
        parse_amount("t").alias("a"),
        date_text_valid("t").alias("dv"),
        amount_text_valid("t").alias("av"),
    ).collect()
    for r in rows:
        assert r["d"] == brute.parse_date(r["t"]), r
        assert r["a"] == brute.parse_amount(r["t"]), r
        present = r["t"] is not None and r["t"].strip(" \t\n\r") != ""
        assert r["dv"] == (not present or brute.parse_date(r["t"]) is not None), r
        assert r["av"] == (not present or brute.parse_amount(r["t"]) is not None), r
