import re

import pytest

from periodlake.llm import pseudonyms as p
from tests.conftest import data_dir

KEYS = p.Permutation(b"made up for the test")


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutation_is_one_to_one_and_turns_back(size):
    images = [KEYS.apply(i, size, "t") for i in range(size)]
    assert sorted(images) == list(range(size))
    assert [KEYS.apply(i, size, "t", back=True) for i in images] == list(range(size))


# Invented values of each kind; none belongs to a person.
VALUES = {
    "card": ["4111 1111 1111 1111", "5500005555555559"], "phone": ["+1 (499) 555-6503", "(212) 555-0100", "212-555-0199"],
    "ip": ["192.0.2.7", "10.0.0.255"], "date": ["2024-02-29", "31/12/1999", "01.02.2003"], "ssn": ["123-45-6789"],
    "iban": ["GB82WEST12345698765432"], "email": ["that.92@mail2.example.com"], "secret": ["1eb9c654e721b4f812088970e66a6345"],
}


@pytest.mark.parametrize(("kind", "value"), [(k, v) for k, own in VALUES.items() for v in own])
def test_values_keep_their_format_and_turn_back(kind, value):
    text, found = p.pseudonymize_text(f"Before = {value} after {value}.", KEYS)
    assert [f["kind"] for f in found] == [kind] * 2
    new = p.pseudonym(kind, value, KEYS)
    assert text == f"Before = {new} after {new}." and value not in text
    if kind != "ip":
        assert re.sub("[a-z]", "a", re.sub(r"\d", "0", new.lower())) == re.sub("[a-z]", "a", re.sub(r"\d", "0", value.lower())) \
            or kind in ("secret",)
    assert p.pseudonym(kind, new, KEYS, back=True) == value


def test_other_numbers_stay():
    text = "4111 1111 1111 1112, 999.1.1.1, 2023-02-30, version 1.2.3.4.5, 1,234,567, 12345, a@b, 000-12-3456"
    assert p.pseudonymize_text(text, KEYS) == (text, [])


def test_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    personal = re.compile(r"\S+@mail\d\.example\.com|\+1 \(\d{3}\) 555-\d{4}|(?<!\d)\d{16}(?!\d)|token = \"\w{40}\"")
    n = 0
    for r in p.pseudonymize(docs, "k").collect():
        old = before[r["doc_id"]]
        assert (r["text"] == old) == (not r["values"])
        for value in personal.findall(old):
            if not value.isdigit() or p.luhn_digit(value[:-1]) == value[-1]:
                n += 1
                assert value not in r["text"]
    assert n > 20


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (None, "call +1 (499) 555-6503", "b"), (3, "x" * 300_000, "c")] * 2,
                                 "doc_id long, text string, values string")
    rows = p.pseudonymize(docs, "k").collect()
    assert len(rows) == 8 and sum(len(r["values"]) for r in rows) == 2
    assert p.pseudonymize(docs.limit(0), "k").count() == 0


# Invented values.
@pytest.mark.parametrize(("kind", "value"), [
    ("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "AT61 1904 3002 3457 3201"),
    ("date", "12/25/1990"), ("date", "02.29.2024")])
def test_printed_ibans_and_dates_with_the_month_first(kind, value):
    text, found = p.pseudonymize_text(f"Before {value} AND {value}.", KEYS)
    new = p.pseudonym(kind, value, KEYS)
    assert [f["kind"] for f in found] == [kind] * 2 and text == f"Before {new} AND {new}." and new != value
    assert re.sub(r"\w", "0", new) == re.sub(r"\w", "0", value) and p.pseudonym(kind, new, KEYS, back=True) == value
    assert p.pseudonym(kind, new.replace(" ", ""), KEYS, back=True) == value.replace(" ", "")


def test_groups_after_no_iban_are_tried_as_other_values():
    text, found = p.pseudonymize_text("AB12 4111 1111 1111 1111 and 13/13/1990", KEYS)
    assert [f["kind"] for f in found] == ["card"] and text.startswith("AB12 ") and text.endswith(" and 13/13/1990")
