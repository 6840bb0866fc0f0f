"""Parsers against plain-Python references on many generated strings, odd ones included."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from lumbung.functions import parse_amount, standardize_dob

FALLBACK = dt.date(1900, 1, 1)


def python_amount(text):
    if text is None:
        return None
    digits = text.strip(" ").replace(".", "").replace(",", "")
    if not re.fullmatch(r"[0-9]+", digits):
        return None
    value = int(digits)
    return value if value < 2**63 else None


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def python_dob(text):
    if text is None:
        return FALLBACK
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", text):
        got = _date(text[0:4], text[5:7], text[8:10])
    elif re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        got = _date(text[6:10], text[3:5], text[0:2])
    elif re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        first, middle = text[0:2], text[3:5]
        got = _date(text[6:10], first, middle) if int(middle) > 12 else _date(text[6:10], middle, first)
    else:
        got = None
    return got or FALLBACK


def test_amounts_match_reference(spark):
    rng = random.Random(7)
    alphabet = "0123456789.., -Rp"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    values += [None, "", " ", "9" * 25, "0.000", "1,000,000", " 12.345 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_amount(F.col("v"))).collect()]
    assert got == [python_amount(v) for v in values]


def test_birth_dates_match_reference(spark):
    rng = random.Random(11)

    def two(lo, hi):
        return f"{rng.randint(lo, hi):02d}"

    values = []
    for _ in range(3000):
        y, a, b = str(rng.randint(1890, 2030)), two(0, 35), two(0, 35)
        values.append(rng.choice([
            f"{y}-{a}-{b}", f"{y}/{a}/{b}", f"{a}/{b}/{y}", f"{a}-{b}-{y}", f"{a}.{b}.{y}", f" {y}-{a}-{b}",
            f"{y}-{a}-{b} ", f"{a}-{b}-{y[2:]}", "unknown", "",
        ]))
    values += [None, "1900-01-01", "29/02/2024", "29/02/2023", "02-29-2024", "13-13-2000"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(standardize_dob(F.col("v"))).collect()]
    assert got == [python_dob(v) for v in values]


def python_timestamp(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?", text or "")
    if not m:
        return None
    micros = int((m.group(8) or "0").ljust(6, "0"))
    try:
        return dt.datetime(*(int(m.group(i)) for i in range(1, 7)), micros)
    except ValueError:
        return None


def test_timestamps_match_reference(spark):
    from lumbung.functions import parse_timestamp

    rng = random.Random(5)
    values = []
    for _ in range(3000):
        y, mo, d = rng.randint(1995, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 8)))
        text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" + (f".{frac}" if frac or rng.random() < 0.1 else "")
        values.append(rng.choice([text, text, text, text.replace(" ", "T"), f"{text} ", text[:10]]))
    values += [None, "", "2024-02-29 23:59:59.999999", "2023-02-29 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("v"))).collect()]
    assert got == [python_timestamp(v) for v in values]


def python_company(name):
    if name is None:
        return 0
    text = name.strip(" ")
    head, rest = text[:2], text[2:]
    if head.upper() not in ("PT", "CV", "UD"):
        return 0
    return 0 if rest and (rest[0].isalpha() or rest[0].isdigit() or rest[0] == "_") else 1


def python_sentence(text):
    if text is None:
        return None
    t = text.strip(" ")
    return t[:1].upper() + t[1:].lower()


def test_company_flag_and_sentence_case_match_reference(spark):
    from lumbung.functions import company_flag, sentence_case

    rng = random.Random(17)
    pieces = ["PT", "pt", "Pt", "CV", "cv.", "UD", "ud ", "Ptolema", "Udin", "CVX", "PT_", "PT1", "PTé", " ", "  ",
              ".", ",", "-", "é", "Ü", "maju", "JAYA", "Ñ", "ö"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) for _ in range(2000)] + [None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(company_flag(F.col("v")), sentence_case(F.col("v"))).collect()
    assert [r[0] for r in got] == [python_company(v) for v in values]
    assert [r[1] for r in got] == [python_sentence(v) for v in values]
