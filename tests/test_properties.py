"""The cleaners agree with plain-Python parsers on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillframe.functions.cleaning import clean_price, parse_dirty_date

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
SHAPE = re.compile(r"[0-9]{4}(-[A-Za-z]{3}-|-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}\Z")


def python_date(text):
    """Plain-Python reading of the three accepted shapes; None for anything else."""
    if text is None or not SHAPE.match(text):
        return None
    y, m, d = re.split(r"[-/]", text)
    month = MONTHS.index(m.lower()) + 1 if m.isalpha() and m.lower() in MONTHS else (
        int(m) if m.isdigit() else 0)
    try:
        return dt.date(int(y), month, int(d))
    except ValueError:
        return None


def python_price(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", kept) or kept in ("", "."):
        return None
    return float(kept)


# Generated, made-up dirty text: date and price shapes, broken variants and noise.
digits = st.integers(min_value=0, max_value=99).map(str)
month_names = st.sampled_from(MONTHS + ["foo", "SEPT", "Ja"]).flatmap(
    lambda m: st.sampled_from([m, m.upper(), m.capitalize()]))
dates = st.one_of(
    st.builds(lambda y, s, m, d: f"{y}{s}{m}{s}{d}",
              st.integers(min_value=1000, max_value=2999), st.sampled_from(["-", "/"]),
              st.one_of(digits, month_names, digits.map(lambda x: x.zfill(2))),
              st.one_of(digits, digits.map(lambda x: x.zfill(2)))),
    st.builds(lambda core, pad: pad[0] + core + pad[1], st.just("2022-9-1"),
              st.sampled_from([(" ", ""), ("", " "), ("", "\n"), ("", "")])),
    st.text(alphabet="0123456789-/.aA ", max_size=12),
    st.none())
prices = st.one_of(
    st.builds(lambda pre, num, post: pre + num + post,
              st.sampled_from(["", "$", "USD ", "-", " "]),
              st.from_regex(r"[0-9]{1,4}([.,][0-9]{1,2})?", fullmatch=True),
              st.sampled_from(["", "$", " ", ",00"])),
    st.text(alphabet="0123456789.,$-eU ", max_size=10),
    st.none())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=50, max_size=200))
def test_dates_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_dirty_date("t", strict=False).alias("v")).collect()]
    assert got == [python_date(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(prices, min_size=50, max_size=200))
def test_prices_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(clean_price("t", strict=False).alias("v")).collect()]
    assert got == [python_price(t) for t in texts]


names = st.lists(st.text(alphabet="abcXYZ-'é", min_size=0, max_size=6), min_size=2, max_size=4).map(" ".join)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=50, max_size=200))
def test_name_split_matches_plain_python(spark, texts):
    from tillframe.functions.cleaning import split_full_name
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    first, last = split_full_name("t")
    got = [(r.f, r.l) for r in df.select(first.alias("f"), last.alias("l")).collect()]
    assert got == [tuple(t.split(" ")[:2]) for t in texts]
