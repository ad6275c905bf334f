import re

from wardwise.llm import personal_data as pd

#: Made up for the tests; none belongs to anyone.
CARD, PHONE, MAIL = "4111 1111 1111 1111", "+1 (555) 010-7788", "jo.doe@mail.example.com"


def test_patterns():
    text = f"{MAIL}, {CARD}; {PHONE} or 10.0.0.255 not 10.0.0.256 nor 4111111111111112 é {MAIL}."
    assert [(s.kind, text[s.start : s.end]) for s in sorted(pd.pattern_spans(text), key=lambda s: s.start)] == [
        ("email", MAIL), ("card", CARD), ("phone", PHONE), ("ip", "10.0.0.255"), ("email", MAIL)
    ]


def test_a_distant_mention_of_the_same_number_is_found(spark):
    rows = [(k, f"call +1 (555) 01{k % 10}-{7000 + k} or write to u{k}@mail.example.com from 10.0.0.{k % 250}, order 20{k:06d}") for k in range(300)]
    field = pd.train(spark.createDataFrame(rows, "doc_id long, text string"))
    text = f"Call {PHONE} today. {'Nothing here. ' * 200} Again: (555) 010-7788. Order 20481234."
    found = pd.find_spans(text, field)
    assert [(s.kind, text[s.start : s.end].strip(), s.base) for s in found] == [("phone", PHONE, True), ("phone", "(555) 010-7788", False)]


def test_added_spans_can_be_what_they_are_called(spark):
    """Made-up order numbers of as many digits as cards, in texts that also hold cards."""
    rows = [(k, f"card {CARD}, order {4111000000000000 + 7 * k} and {20250000000000 + k}, call {PHONE}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    for r in pd.find_personal_data(docs, pd.train(docs)).collect():
        values = [(s.kind, re.sub("[^0-9]", "", texts[r.doc_id][s.start : s.end])) for s in r.spans]
        assert all(pd.passes_luhn(digits) for kind, digits in values if kind == "card")


def test_odd_rows(odd_documents, no_documents):
    field = pd.train(no_documents)
    assert all(r.spans == [] for r in pd.find_personal_data(odd_documents, field).collect())
    assert pd.find_spans("1" * 100_000 + "@" * 1000, field) == []
