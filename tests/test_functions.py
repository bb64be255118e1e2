from decimal import Decimal

import pytest

from ledgerlens.functions import (
    amount_digits_bucket, month_label_of, parse_amount, parse_integer, utc_day,
)


@pytest.mark.parametrize("text,expected", [
    ("10", Decimal(10)), (" 9 ", Decimal(9)), ("+5", Decimal(5)), ("-7", Decimal(-7)),
    ("0", Decimal(0)), ("\t12\r", Decimal(12)),
    ("20000000000000000001", Decimal("20000000000000000001")),
    ("1.5", None), ("1e3", None), ("0x1f", None), ("", None), (" ", None), ("1 000", None),
    ("9" * 39, None), (None, None),
])
def test_parse_amount(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_amount("v")).first()[0] == expected


def test_parse_integer_overflow_is_null(spark):
    df = spark.createDataFrame([("9223372036854775808",), ("9223372036854775807",)], "v string")
    assert [r[0] for r in df.select(parse_integer("v")).collect()] == [None, 9223372036854775807]


def test_month_label_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(1506815999,), (1506816000,), (1514764800,), (None,),
                                (1514764801000,), (-62135596801,)], "ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(month_label_of("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["09/2017", "10/2017", "01/2018", None, None, None]


def test_utc_day_and_buckets(spark):
    df = spark.createDataFrame([(86399, "5"), (86400, "0"), (0, "-3"), (0, "123456")],
                               "ts long, v string")
    out = df.select(utc_day("ts").cast("string"), amount_digits_bucket(parse_amount("v"))).collect()
    assert [tuple(r) for r in out] == [("1970-01-01", 1), ("1970-01-02", 0), ("1970-01-01", -1),
                                       ("1970-01-01", 6)]


def _python_amount(text):
    """The amount rule in plain Python: ASCII digits, optional sign, optional
    surrounding whitespace; more than 38 significant digits is invalid."""
    if text is None:
        return None
    body = text.strip(" \t\n\r\f\v")
    digits = body[1:] if body[:1] in "+-" else body
    if not digits or not all("0" <= ch <= "9" for ch in digits):
        return None
    value = int(body)
    return Decimal(value) if abs(value) < 10 ** 38 else None


def test_parse_amount_matches_python_rule_on_random_text(spark):
    import random
    rng = random.Random(3)
    alphabet = "0123456789+- \t\r\n.ex,"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    texts += [str(rng.randint(-10 ** 40, 10 ** 40)) for _ in range(500)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == [_python_amount(t) for t in texts]
