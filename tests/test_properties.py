"""Property tests of the typing rules against plain-Python statements of them."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripforge.functions.parsing import parse_day_first, to_double, to_int32

_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_double(text):
    if text is None:
        return None
    t = text.strip()
    if not _NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def python_int32(text):
    if text is None:
        return None
    t = text.strip()
    if not _NUMBER.fullmatch(t):
        return None
    v = float(t)
    if not math.isfinite(v):
        return None
    n = math.trunc(v)
    return n if -(2**31) <= n < 2**31 else None


def python_day_first(text):
    if text is None:
        return None
    t = text.strip()
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", t)
    if not m:
        return None
    d, mo, y, h, mi, s = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE xd\t ", max_size=12),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.builds(lambda n, p: f" {n}.{p} ", st.integers(-5000, 5000), st.integers(0, 99)),
)

date_text = st.one_of(
    st.none(),
    st.builds(
        lambda d, m, y, h, mi, s, pad, sec: f"{pad}{d}/{m}/{y} {h}:{mi:02d}{':%02d' % s if sec else ''}{pad}",
        st.integers(0, 32),
        st.integers(0, 13),
        st.sampled_from(["2015", "2016", "0016", "16", "20160", "2100"]),
        st.integers(0, 25),
        st.integers(0, 61),
        st.integers(0, 61),
        st.sampled_from(["", " ", "\t"]),
        st.booleans(),
    ),
    st.text(alphabet="0123456789/: -x", max_size=20),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=200))
def test_numbers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", to_int32(F.col("s")).alias("i"), to_double(F.col("s")).alias("d")).collect()
    for r in rows:
        assert r["i"] == python_int32(r["s"]), r["s"]
        assert r["d"] == python_double(r["s"]), r["s"]


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=200))
def test_dates_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_day_first(F.col("s")).alias("t")).collect()
    for r in rows:
        assert r["t"] == python_day_first(r["s"]), r["s"]


def python_suffix(key):
    base = key.rsplit("/", 1)[-1]
    dot = base.rfind(".")
    return base[dot:] if dot > 0 else ""


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab./ xC", max_size=12), min_size=1, max_size=100))
def test_suffix_and_base_name_follow_the_rule(spark, keys):
    from tripforge.functions.strings import base_name, last_suffix

    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for r in df.select("key", base_name("key").alias("b"), last_suffix("key").alias("s")).collect():
        assert r["b"] == r["key"].rsplit("/", 1)[-1], r["key"]
        assert r["s"] == python_suffix(r["key"]), r["key"]


def python_peaks(spans):
    days = set()
    for s, e in spans:
        d = s.date()
        while dt.datetime.combine(d, dt.time()) < e:
            days.add(d)
            d += dt.timedelta(days=1)
    out = {}
    for d in days:
        lo = dt.datetime.combine(d, dt.time())
        hi = lo + dt.timedelta(days=1)
        instants = {lo} | {s for s, _ in spans if lo <= s < hi} | {e for _, e in spans if lo <= e < hi}
        peak = max(sum(1 for s, e in spans if s <= t < e) for t in instants)
        if peak:
            out[d] = peak
    return out


trip_span = st.builds(
    lambda start, minutes: (dt.datetime(2020, 1, 1) + dt.timedelta(minutes=start), minutes),
    st.integers(0, 4 * 24 * 60),
    st.integers(-30, 3 * 24 * 60),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(trip_span, min_size=1, max_size=40))
def test_peak_concurrency_matches_sweep_by_hand(spark, spans):
    from tripforge.operators.concurrency import concurrent_rentals_peak
    from tripforge.schema import TRIP_SCHEMA

    rows = [(i, 1.0, 1, s + dt.timedelta(minutes=m), 1, "A", s, 1, "A") for i, (s, m) in enumerate(spans)]
    got = {r["day"]: r["peak"] for r in concurrent_rentals_peak(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    valid = [(r[6], r[3]) for r in rows if r[3] > r[6]]
    assert got == python_peaks(valid)


def python_included(path, rules):
    decision = True
    for action, pattern in rules:
        regex = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern)
        if re.fullmatch(regex, path, flags=re.S):
            decision = action == "include"
    return decision


glob_rule = st.tuples(
    st.sampled_from(["include", "exclude"]), st.text(alphabet="ab*?./", min_size=1, max_size=6)
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="ab./", max_size=8), min_size=1, max_size=40), st.lists(glob_rule, max_size=4))
def test_glob_rules_last_match_wins(spark, paths, rules):
    from tripforge.operators.manifest import glob_decision

    df = spark.createDataFrame([(p,) for p in paths], "p string")
    for r in df.select("p", glob_decision(F.col("p"), rules).alias("keep")).collect():
        assert r["keep"] == python_included(r["p"], rules), (r["p"], rules)
