"""Replace personal numbers and dates by keyed pseudonyms of the same format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import given

_ROUNDS = 10

_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_DATE = r"\d{4}-\d{2}-\d{2}(?![\d-])|\d{2}[./]\d{2}[./]\d{4}(?!\d)"
#: Three, three and four digits, or groups after a leading zero.
_NATIONAL = (
    r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ -]?\d)"
    r"|(?:\(0\d{1,4}\) ?|0\d{1,4}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,4}(?![ -]?\d)"
)
#: Usual groups of a card number.
_CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
#: Card numbers, IPv4 addresses, phone numbers, and dates as year-month-day or
#: day, month, year. What matches is validated afterwards. A card number may
#: have further digits behind it, but no short groups before it and no other value.
PERSONAL = (
    r"(?<![\w.+-])(?:"
    rf"{_ADDRESS}|{_DATE}"
    r"|\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}(?!\d)"
    rf"|(?!(?:\d{{1,3}}[ -]){{1,6}}{_CARD})(?:{_NATIONAL}"
    rf"|\d(?:(?! (?:{_ADDRESS}|{_DATE}|{_NATIONAL}))[ -]?\d){{12,18}}(?!\d))"
    r")"
)
#: Lengths of card numbers, the usual ones first.
_CARD_LENGTHS = (16, 15, 14, 19, 18, 17, 13)


def _keyed(key: str, *values: Column) -> Column:
    """A 60-bit number from the key and the values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *values), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, m: Column, n: Column, key: str, format: Column) -> Column:
    """Feistel permutation of the pairs (left below m, right below n).

    Even rounds shift the left half by a keyed hash of the right one, odd rounds
    the other way round. Each round can be undone, so no two values meet.
    """

    def turn(pair: Column, i: Column) -> Column:
        shift = _keyed(key, format, i, F.when(i % 2 == 0, pair.right).otherwise(pair.left))
        return F.struct(
            F.when(i % 2 == 0, F.pmod(pair.left + shift, m)).otherwise(pair.left).alias("left"),
            F.when(i % 2 == 1, F.pmod(pair.right + shift, n)).otherwise(pair.right).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, key: str) -> Column:
    """Permute a text of 2 to 36 digits among the texts of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    ten = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permuted(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), ten(half), ten(rest), key,
        F.concat(F.lit("digits"), F.length(digits)),
    )
    return given(pair, lambda p: F.concat(F.lpad(p.left.cast("string"), half, "0"), F.lpad(p.right.cast("string"), rest, "0")))


def luhn_digit(payload: Column) -> Column:
    """Check digit that completes a card number."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(payload, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn, separators in place."""

    def put(done: Column, c: Column) -> Column:
        new = F.when(c.rlike(r"\d"), F.substring(digits, done.at, F.lit(1))).otherwise(c)
        return F.struct(F.concat(done.text, new).alias("text"), (done.at + c.rlike(r"\d").cast("int")).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(value, ""), start, put, lambda done: done.text)


def _card(value: Column, key: str) -> Column:
    """Null unless a check digit is right, at the end or before another group of digits."""
    payload = lambda number: F.regexp_replace(F.left(number, F.length(number) - 1), r"\D", "")
    starts = F.array(*[F.regexp_extract(value, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in _CARD_LENGTHS])
    right = F.filter(starts, lambda x: (x != "") & given(payload(x), lambda p: F.right(x, F.lit(1)) == luhn_digit(p)))

    def replaced(number: Column) -> Column:
        new = given(_permuted_digits(payload(number), key), lambda p: F.concat(p, luhn_digit(p)))
        rest = F.substring(value, F.length(number) + 1, F.length(value))
        return F.when(number.isNotNull(), F.concat(given(new, lambda digits: _refilled(number, digits)), rest))

    return given(F.get(right, F.lit(0)), replaced)


def _phone(value: Column, key: str) -> Column:
    """Keeps the country code (1 or 7, otherwise two digits) or the leading zero."""
    digits = _digits(value)
    national = F.when(digits.startswith("0") | (F.length(digits) == 11), 1).otherwise(0)
    code = F.when(~value.startswith("+"), national).when(digits.rlike("^[17]"), 1).otherwise(2)
    subscriber = F.substring(digits, code + 1, F.length(digits) - code)
    new = F.concat(F.left(digits, code), _permuted_digits(subscriber, key))
    least = F.when(value.startswith("+"), 8).otherwise(9)
    return F.when(F.length(digits).between(least, 15), given(new, lambda d: _refilled(value, d)))


def _address(value: Column, key: str) -> Column:
    """Permutes IPv4 addresses, as numbers of 32 bits."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, F.lit("ipv4"))
    shown = given(
        pair, lambda p: F.concat_ws(".", F.floor(p.left / 256), p.left % 256, F.floor(p.right / 256), p.right % 256)
    )
    return F.when(F.forall(parts, lambda x: x < 256), shown)


def _date(value: Column, pattern: str, key: str) -> Column:
    """Permutes the days of the date's century; null for a date that is none.

    A century has 397 x 92 days, or 487 x 75 where its first year is a leap year.
    """
    day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    century = F.floor(F.year(day) / 100).cast("int")
    first = F.make_date(century * 100, F.lit(1), F.lit(1))
    at, leap = F.datediff(day, first), century % 4 == 0
    m, n = F.when(leap, 487).otherwise(397), F.when(leap, 75).otherwise(92)
    pair = permuted(F.floor(at / n), at % n, m, n, key, F.concat(F.lit("date"), century))
    moved = given(pair, lambda p: F.date_add(first, (p.left * n + p.right).cast("int")))
    return F.when(day.isNotNull(), F.date_format(moved, pattern))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one match of ``PERSONAL``, or null if it is no valid value."""
    return (
        F.when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
        .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), _date(value, "dd/MM/yyyy", key))
        .when(value.startswith("+") | (F.length(_digits(value)) < 13), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace valid personal numbers and dates in ``text``; add ``replaced``.

    Card numbers keep a right check digit, phone numbers their country code and
    punctuation, addresses and dates stay valid. The same value becomes the same
    pseudonym in every document, and different values of one format never meet.
    Whoever has the key can undo it, so keep it secret; it shows in query plans.
    Invalid look-alikes stay as they are. ``replaced`` counts the replacements
    (0 for null texts, which stay null) and replaces a column of that name.
    """
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    new = F.transform(found, lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))
    columns = [c for c in docs.columns if c != "replaced"]
    marked = docs.select(*[F.col(f"`{c}`") for c in columns], F.when(F.col("text").rlike(PERSONAL), new).alias("__new"))
    pieces = F.split("text", PERSONAL, -1)
    filled = F.transform("__new", lambda x: F.coalesce(x.new, x.old))
    text = given(
        filled,
        lambda f: F.array_join(F.transform(pieces, lambda piece, i: F.concat(piece, F.coalesce(F.get(f, i), F.lit("")))), ""),
    )
    count = F.size(F.filter("__new", lambda x: x.new.isNotNull()))
    return marked.select(
        *[F.when(F.col("__new").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(f"`{c}`") for c in columns],
        F.when(F.col("__new").isNull(), 0).otherwise(count).alias("replaced"),
    )


def pseudonymised_documents(spark: SparkSession, tables: str, key: str = "replace this key") -> DataFrame:
    """Every document with its personal numbers and dates replaced."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key)
