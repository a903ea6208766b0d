"""Text, time and target rules on small hand-made rows (all texts are made up for the tests)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from votecast.functions import target as TG
from votecast.functions import text as T
from votecast.functions import time as TM


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,clean",
    [
        (None, ""),
        ("See https://a.b/c?d=1 NOW", "see now"),
        ("HTTP://A.B", "http://a.b"),
        ("a\n```\ncode line\nmore\n```\nb", "a b"),
        ("keep ```unclosed fence", "keep ```unclosed fence"),
        ("a \tb", "a b"),
        ("  edge\r\n\r\nspaces　 ", "edge spaces"),
        ("ΟΔΟΣ", "οδος"),
    ],
)
def test_clean_text(spark, raw, clean):
    assert one(spark, raw, T.clean_text) == clean


def test_clean_text_is_idempotent_and_has_no_doubled_space(spark):
    rows = ["x  y", " lead", "a ``` b ``` c https://q ok", "tab\tand\x1cseparator"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    once = df.select(T.clean_text("v").alias("c"))
    twice = once.select(T.clean_text("c").alias("c2"), "c").collect()
    for r in twice:
        assert r["c"] == r["c2"]
        assert "  " not in r["c"] and r["c"] == r["c"].strip()


def test_light_cleaning_keeps_case_fences_and_nulls(spark):
    assert one(spark, None, T.clean_text_light) is None
    assert one(spark, "A  https://x.y/z B C ```x```", T.clean_text_light) == "A B C ```x```"


def test_emoji_flag_range(spark):
    assert one(spark, "go \U0001F680", T.emoji_flag) == 1
    assert one(spark, "shine ✨", T.emoji_flag) == 0


def test_empty_text_features_are_zero(spark):
    assert one(spark, "", T.text_length) == 0
    assert one(spark, "", T.token_count) == 0
    assert one(spark, "", T.caps_ratio) == 0.0
    assert one(spark, "", T.digit_ratio) == 0.0
    assert one(spark, "AB12", T.caps_ratio) == 0.5
    assert one(spark, "AB12", T.digit_ratio) == 0.5


def test_token_count_uses_unicode_whitespace(spark):
    assert one(spark, "a b c\x1fd", T.token_count) == 4


def _python_readability(text: str) -> float:
    words = re.findall(r"[^\W\d_]+", text)
    if not words:
        return 0.0
    sentences = max(len(re.findall(r"[.!?]+", text)), 1)
    syllables = sum(max(len(re.findall(r"[aeiouyAEIOUY]+", w)), 1) for w in words)
    return 206.835 - 1.015 * len(words) / sentences - 84.6 * syllables / len(words)


@pytest.mark.parametrize("text", ["The cat sat. It purred!", "rhythm myths?", "", "12 34", "Zwölf Boxkämpfer jagen Viktor."])
def test_readability_matches_a_direct_count(spark, text):
    assert one(spark, text, T.readability) == pytest.approx(_python_readability(text), abs=1e-9)


def test_regex_tokens_and_bigrams(spark):
    assert one(spark, "Café au LAIT, x y_z", T.regex_tokens) == ["caf", "au", "lait", "y_z"]
    assert one(spark, None, T.regex_tokens) == []
    assert one(spark, "one two three", lambda c: T.adjacent_pairs(T.regex_tokens(c))) == ["one two", "two three"]
    assert one(spark, "solo", lambda c: T.adjacent_pairs(T.regex_tokens(c))) == []


def test_char_ngrams_keep_emoji_whole(spark):
    grams = one(spark, "a\U0001F680bc", lambda c: T.char_ngrams(c, 3))
    assert grams == ["a\U0001F680b", "\U0001F680bc"]


@pytest.mark.parametrize(
    "epoch,hour,weekday,month,sun1",
    [(1704067200, 0, 0, 1, 2), (None, 0, 0, 0, None), (1704067200000, 0, 0, 0, None), (-1, 23, 2, 12, 4)],
)
def test_time_features(spark, epoch, hour, weekday, month, sun1):
    df = spark.createDataFrame([(epoch,)], "e long")
    r = df.select(
        TM.created_hour("e").alias("h"), TM.created_weekday("e").alias("w"),
        TM.created_month("e").alias("m"), TM.weekday_sun1_or_null("e").alias("s"),
    ).first()
    assert (r["h"], r["w"], r["m"], r["s"]) == (hour, weekday, month, sun1)


def test_time_features_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1704067200,)], "e long")
        r = df.select(TM.created_hour("e").alias("h"), TM.month_bucket("e").alias("m")).first()
        assert (r["h"], r["m"]) == (0, "2024-01")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_log_target_round_trip(spark):
    df = spark.createDataFrame([(0,), (5,), (12345,)], "u long")
    for r in df.select("u", TG.from_log(TG.to_log("u")).alias("back")).collect():
        assert r["back"] == pytest.approx(r["u"], rel=1e-12, abs=1e-12)


def test_clean_text_laws_hold_for_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("ab Z9?!`\t\n\r\u00a0\u3000\u1680\x1c:/.") + ["http://x.y", "```", "\U0001F680", "Σ", "İ"])
    texts = st.lists(st.lists(alphabet, max_size=30).map("".join), min_size=1, max_size=40)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "v string")
        out = df.select(T.clean_text("v").alias("c")).select("c", T.clean_text("c").alias("c2")).collect()
        for r in out:
            assert r["c"] == r["c2"]
            assert "  " not in r["c"] and r["c"] == r["c"].strip(" ")

    check()
