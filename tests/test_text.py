"""Whitespace handling against Python's own str.strip / str.split on generated text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreline.functions.text import WHITESPACE_CHARS, head_parts, plain_double, plain_long, tokens, trimmed

ALPHABET = st.sampled_from(list("ab\"@1.-+eß😀") + list(WHITESPACE_CHARS))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60))
def test_trim_and_split_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string").withColumn("v", trimmed(F.col("s")))
    rows = df.select("s", "v", F.when(F.col("v") != "", tokens(F.col("v"))).alias("t"),
                     F.when(F.col("v") != "", head_parts(F.col("v"), 5)).alias("h")).collect()
    for r in rows:
        assert r.v == r.s.strip()
        if r.v:
            assert r.t == r.s.split()
            assert r.h == r.v.split(maxsplit=4)


def test_number_syntax(spark):
    samples = ["12", "+40", "-12", "007", "12.5", "1_000", "abc", "nan", "inf", "0x1F", "1e3", ".5", "5.",
               "99999999999999999999999", "1e999", "-0", "5d", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: (r.i, r.d) for r in df.select("s", plain_long(F.col("s")).alias("i"),
                                             plain_double(F.col("s")).alias("d")).collect()}
    assert got["12"] == (12, 12.0) and got["+40"] == (40, 40.0) and got["-12"] == (-12, -12.0)
    assert got["007"] == (7, 7.0) and got["-0"] == (0, 0.0)
    assert got["12.5"] == (None, 12.5) and got["1e3"] == (None, 1000.0) and got[".5"] == (None, 0.5)
    assert got["5."] == (None, 5.0)
    assert got["99999999999999999999999"] == (None, 1e23)
    for bad in ("1_000", "abc", "nan", "inf", "0x1F", "1e999", "5d", ""):
        assert got[bad] == (None, None), bad
