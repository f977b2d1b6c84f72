"""Event-time parsing against a plain-Python statement of the same rules, on random texts."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from ridestream.functions.event_time import parse_event_time

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$")
EPOCH = dt.datetime(1970, 1, 1)


def expected(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    m = ISO.match(s)
    if m:
        y, mo, d, h, mi, se, frac, zone = m.groups()
        try:
            local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int((frac or "").ljust(6, "0")[:6]))
        except ValueError:
            return None
        if zone in (None, "Z"):
            return local
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        return local - sign * dt.timedelta(hours=hh, minutes=mm)
    if re.fullmatch(r"\d{1,15}", s):
        return EPOCH + dt.timedelta(milliseconds=int(s))
    return None


def random_text(rng):
    t = dt.datetime(2026, 3, 2) + dt.timedelta(seconds=rng.uniform(0, 7 * 86400))
    kind = rng.random()
    if kind < 0.1:
        return str(int((t - EPOCH).total_seconds() * 1000))
    frac_len = rng.choice([0, 0, 1, 3, 6, 9])
    frac = "" if frac_len == 0 else "." + "".join(rng.choice("0123456789") for _ in range(frac_len))
    zone = rng.choice(["Z", "", "+00:00", "-05:00", "+09:00", "+05:30", "-03:00"])
    sep = rng.choice(["T", " "])
    text = t.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + frac + zone
    if kind > 0.85:
        # made-up broken variants
        text = rng.choice([
            text.replace("-03-", "-13-"), text.replace(":", "", 1), text + "x", text.replace("T", "  "),
            text[:10] + "T24" + text[13:], text[:8] + "31" + text[10:] if text[5:7] in ("04", "02") else text[:8] + "32" + text[10:],
        ])
    pad = rng.choice(["", " ", "\t", "  "])
    return pad + text + rng.choice(["", " "])


def test_parse_matches_plain_python(spark):
    rng = random.Random(99)
    texts = [random_text(rng) for _ in range(600)] + [None, "", " ", "0", "123456789012345", "1234567890123456"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_event_time(F.col("s")).alias("t"))
    for r in df.collect():
        assert r.t == expected(r.s), r.s


def test_long_epoch_text(spark):
    texts = {"0001772409600000": 1772409600000, "1772409600000": 1772409600000, "9" * 18: None, "9" * 40: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_millis(parse_event_time("t")).alias("ms")).collect()
    assert {r.t: r.ms for r in rows} == texts


def test_parse_is_cheap_to_repeat(spark):
    """A filter on the event time repeats the whole column, so it may hold two checks but no extraction."""
    texts = spark.createDataFrame([("2026-03-03T12:00:00Z",)], "s string").select(parse_event_time("s").alias("t"))
    plan = texts.where("t is not null")._jdf.queryExecution().toString()
    assert "regexp_" not in plan and "RLIKE" in plan
