"""Personal data against plain patterns. All names and numbers are made up for the test."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from votecast.llm.personal_data import find_spans, luhn, mod97, personal_data_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@settings(max_examples=400, deadline=None)
@given(st.text("a1.@-+ 9(", max_size=40))
def test_base_spans_equal_the_patterns(text):
    spans = find_spans(text)
    assert [s[1:3] for s in spans if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
    wanted = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert [s[1:3] for s in spans if s[0] == "ip"] == wanted


def test_checks_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    kinds = lambda text: [s[0] for s in find_spans(text)]
    assert kinds("card 4111 1111 1111 1111, +1 (555) 010-9999, 10.0.0.256, 10.0.0.25") == ["card", "phone", "ip"]
    assert kinds("iban GB82 WEST 1234 5698 7654 32") == ["iban"]
    assert kinds("call 555 010 9999") == ["local_phone"] and kinds("order 555 010 9999") == []


def test_account_numbers_end_where_their_country_ends_them():
    number = "DE89 3704 0044 0532 0130 00"
    for after in ("", " BIC COBADEFFXXX", " 2024", " A", "A", ".", " GB82 WEST 1234 5698 7654 32"):
        spans = [s[1:3] for s in find_spans(f"IBAN {number}{after}") if s[0] == "iban"]
        assert spans[0] == (5, 5 + len(number)) and len(spans) == 1 + ("GB82" in after)
    assert [s[0] for s in find_spans(f"REF AB12 {number}")] == ["iban"]
    assert find_spans("IBAN DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX") == []


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 200_000, "a@" * 100_000, "+" + "1 " * 200_000, "A" * 300_000):
        find_spans(text)


def test_rows(spark, odd_docs, odd_rows, no_docs):
    assert personal_data_spans(odd_docs).count() == len(odd_rows)
    assert personal_data_spans(no_docs).count() == 0
    row = personal_data_spans(spark.createDataFrame([(1, "😀 ann@mail.example")], "doc_id long, text string")).first()
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("email", 2, 18)]
