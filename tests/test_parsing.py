"""Text parsing checked against an independent Python reading of the same rules."""

import datetime as dt
import random
import re


from fundscope.functions import decimal_text, iso_date, month_start

PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if PLAIN.fullmatch(t) else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _samples(seed):
    rnd = random.Random(seed)
    # Made-up cell values, many deliberately malformed.
    fixed = ["100", " 250.50 ", "0", "-1", "+3.5", ".5", "5.", "abc", "NaN", "1,234.00", "", " ", "-", "n/a",
             "1e5", "0x10", "--1", "1.2.3", "\t7", "00042", None]
    alphabet = "0123456789.-+ ,eaN"
    randoms = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 7))) for _ in range(400)]
    return fixed + randoms


def test_decimal_text_matches_python(spark):
    values = _samples(7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.x for r in df.select("i", decimal_text("t").alias("x")).collect()}
    for i, v in enumerate(values):
        want = python_decimal(v)
        assert got[i] == want, (v, got[i], want)


def test_iso_date_and_month_match_python(spark):
    rnd = random.Random(3)
    values = ["2024-02-29", "2023-02-29", "2024-02-30", "2024-13-01", "2024-1-05", " 2024-01-05", "2024-01-05 ",
              "05/03/2024", "", None, "2024-04-31", "0001-01-01"]
    values += [f"{rnd.randint(1990, 2030)}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d}" for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.x for r in df.select("i", iso_date("t").alias("x")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_date(v), (v, got[i])
    months = spark.createDataFrame([("2024-04",), ("2024-4",), ("2024-13",), (None,)], "m string")
    assert [r.x for r in months.select(month_start("m").alias("x")).collect()] == [dt.date(2024, 4, 1), None, None, None]
