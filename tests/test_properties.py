"""Property tests: the column readers agree with plain-Python versions of their rules.

Each example is a batch of generated texts evaluated in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import zlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake import functions as pf

WS = " \t\n\r\x0b\x0c"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def run(spark, expr, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    rows = df.select("i", expr(F.col("v")).alias("r")).collect()
    return [r.r for r in sorted(rows, key=lambda r: r.i)]


def py_iso_date(t):
    if t is None:
        return None
    s = t.strip(WS)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.builds(lambda y, m, d, pad: f"{pad}{y:04d}-{m}-{d}{pad}",
              st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "\t", "\n"])),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d} 00:00:00", st.integers(1000, 9999), st.integers(1, 12),
              st.integers(1, 28)),
    st.text(alphabet="0123456789-/ T:", max_size=12),
    st.none(),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_iso_date_matches_python(spark, texts):
    assert run(spark, pf.iso_date, texts) == [py_iso_date(t) for t in texts]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def py_display_date(t):
    if t is None or not re.fullmatch(r"[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}", t):
        return None
    d, mon, y = t.replace(",", "").split(" ")
    if mon.capitalize() not in MONTHS:
        return None
    try:
        return dt.date(int(y), MONTHS.index(mon.capitalize()) + 1, int(d))
    except ValueError:
        return None


display_texts = st.one_of(
    st.builds(lambda d, m, y, sep: f"{d}{sep[0]}{m}{sep[1]}{y}", st.integers(0, 32),
              st.sampled_from(MONTHS + ["Sept", "May", "jan"]), st.integers(1000, 9999),
              st.sampled_from([(" ", ", "), (" ", " "), ("  ", ", ")])),
    st.sampled_from(["Coming soon", "To be announced", ""]),
)


@SETTINGS
@given(st.lists(display_texts, min_size=1, max_size=40))
def test_display_date_matches_python(spark, texts):
    assert run(spark, pf.display_date, texts) == [py_display_date(t) for t in texts]


def py_json_list(t):
    """A flat JSON array as text elements (strings, ints and booleans only in these tests)."""
    if t is None:
        return None
    s = t.strip(WS)
    if not s.startswith("["):
        return None
    try:
        value = json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(value, list) or any(isinstance(x, (list, dict)) for x in value):
        return None
    out = []
    for x in value:
        if x is None:
            out.append(None)
        elif isinstance(x, bool):
            out.append("true" if x else "false")
        else:
            out.append(str(x))
    return out


elements = st.one_of(st.text(alphabet="ab '\"[],\\{}", max_size=6), st.integers(-999, 999), st.booleans(),
                     st.none())


def render(values, style, tail):
    body = json.dumps(values)
    if style == "single":
        body = body.replace('"', "'")
    return body + tail


list_texts = st.builds(render, st.lists(elements, max_size=5), st.sampled_from(["json", "single"]),
                       st.sampled_from(["", " ", " x", "]", "\n"]))


@SETTINGS
@given(st.lists(list_texts, min_size=1, max_size=30))
def test_quoted_list_matches_python(spark, texts):
    expected = [py_json_list(None if t is None else t.replace("'", '"')) for t in texts]
    assert run(spark, pf.quoted_list, texts) == expected


def py_id_list(t):
    if t is None or not re.fullmatch(r"[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*", t):
        return None
    values = json.loads(t)
    if any(not -2**31 <= v < 2**31 for v in values):
        return None
    return [str(v) for v in values]


id_texts = st.one_of(
    st.builds(lambda xs, sep: "[" + sep.join(str(x) for x in xs) + "]",
              st.lists(st.integers(-2**32, 2**32), max_size=6), st.sampled_from([",", ", ", " , "])),
    st.text(alphabet="[]0123456789,- x.\"", max_size=12),
)


@SETTINGS
@given(st.lists(id_texts, min_size=1, max_size=40))
def test_id_list_matches_python(spark, texts):
    assert run(spark, pf.id_list, texts) == [py_id_list(t) for t in texts]


titles = st.text(alphabet="abAB \t\n\r\x0b\x0c \\s", max_size=10)


@SETTINGS
@given(st.lists(titles, min_size=1, max_size=40))
def test_title_keys_match_python(spark, texts):
    collapsed = [re.sub(r"[ \t\n\r\x0b\x0c]+", " ", t).strip(WS).lower() for t in texts]
    literal = [re.sub(r"\\s+", " ", t).strip(WS).lower() for t in texts]
    assert run(spark, pf.collapsed_title_key, texts) == collapsed
    assert run(spark, pf.literal_pattern_title_key, texts) == literal


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=40))
def test_shards_match_zlib(spark, texts):
    assert run(spark, lambda c: pf.hash_shard(c, 4), texts) == [zlib.crc32(t.encode("utf-8")) % 4 for t in texts]


votes = st.one_of(st.integers(-2000, 3000).map(str), st.sampled_from(["1,000", "+5", "many", "", " 7", "1e3"]))


@SETTINGS
@given(st.lists(votes, min_size=1, max_size=40))
def test_vote_cap_matches_python(spark, texts):
    def ok(t):
        return bool(re.fullmatch(r"-?[0-9]+", t)) and int(t) <= 1000
    assert run(spark, lambda c: pf.vote_within_cap(c, 1000, allow_plus=False), texts) == [ok(t) for t in texts]
