"""Pseudonyms keep format, validity and links. All personal values here are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from newsflow.llm.pseudonyms import Permutation, Pseudonyms, luhn_digit, pseudonymise

from helpers import document_rows, document_table


@pytest.mark.parametrize("size", [1, 2, 10, 1000])
def test_permutation_is_one_to_one(size):
    move = Permutation(b"key")
    assert sorted(move(i, size, "x") for i in range(size)) == list(range(size))


@pytest.mark.parametrize("value", [
    "4111 1111 1111 1111", "+1 (017) 555-7713", "152.143.123.131", "und.34@mail7.example.com",
    "2024-02-29", "31.12.1999", "123-45-6789", "DE89 3704 0044 0532 0130 00"])
def test_format_and_links_are_kept(value):
    replace = Pseudonyms(b"key").replace
    text, found = replace(f"é a {value}, b {value}")
    first, second = re.fullmatch(r"é a (.*), b (.*)", text).groups()
    assert first == second != value and len(found) == 2
    assert (found[0]["start"], found[0]["end"]) == (4, 4 + len(value))
    if "." not in value or "@" in value:
        shape = lambda s: re.sub("[a-z]", "a", re.sub("[0-9]", "9", s))
        assert shape(first) == shape(value)
    assert replace(first)[1], "a pseudonym is valid in its own form"
    assert Pseudonyms(b"other").replace(value)[0] != first


@pytest.mark.parametrize("value, after", [
    ("4111 1111 1111 1111", " 12/27"), ("4111 1111 1111 1111", " 123"), ("4111-1111-1111-1111", "-123"),
    ("4111111111111111", " 12/27"), ("3782 822463 10005", " 1234"), ("4111 1111 1111 1111", " 2024 2025"),
    ("BE68 5390 0754 7034", " BIC"), ("BE68539007547034", " KREDBEBB"), ("DE89 3704 0044 0532 0130 00", " 12 EUR"),
    ("+1 415 555 2671", " 12:30"), ("+1 415 555 2671", " 2024"), ("+49 30 901820", " 12:30"),
    ("+49 30 901820", " 12/27"), ("+44 (0)20 7946 0958", " 10:15")])
def test_digits_and_capitals_may_follow_a_value(value, after):
    replace = Pseudonyms(b"key").replace
    alone = replace(value)[0]
    assert alone != value
    text, found = replace(f"a {value}{after}")
    assert text == f"a {alone}{after}"
    assert [(f["start"], f["end"]) for f in found] == [(2, 2 + len(value))]


@pytest.mark.parametrize("before, value", [
    ("AB13 ", "BE68 5390 0754 7034"), ("AB12 ", "4111 1111 1111 1111"), ("12 ", "4111 1111 1111 1111"),
    ("2024 ", "4111 1111 1111 1111")])
def test_values_inside_what_fails_its_check(before, value):
    replace = Pseudonyms(b"key").replace
    assert replace(before + value)[0] == before + replace(value)[0] != before + value


@pytest.mark.parametrize("time", ["T10:00:00Z", "T10:00:00.123+02:00", "T1000", "T10", "T10Z", " 10:00"])
def test_dates_in_timestamps(time):
    replace = Pseudonyms(b"key").replace
    assert replace(f"at 2024-05-01{time}, 2024-05-01")[0] == "at {0}{1}, {0}".format(replace("2024-05-01")[0], time)
    assert replace("2024-05-01Tax") == ("2024-05-01Tax", [])


def test_values_side_by_side():
    replace = Pseudonyms(b"key").replace
    values = ["+49 30 901820", "4111 1111 1111 1111", "2024-02-29", "41 11 11 11 11 11 11 11", "152.143.123.131"]
    assert replace(" ".join(values))[0] == " ".join(replace(v)[0] for v in values)


def test_dates_and_cards_stay_valid():
    replace = Pseudonyms(b"key").replace
    for day in range(1, 29):
        dt.date.fromisoformat(replace(f"2024-02-{day:02}")[0])
    body = "510510510510510"
    card = replace(body + luhn_digit(body))[0]
    assert luhn_digit(card[:-1]) == card[-1]


@pytest.mark.parametrize("text", ["9807915762804490", "2024-02-30", "999.1.1.1", "version 3.0", "1.2.3.4.5", "", None])
def test_other_numbers_are_left_alone(text):
    assert Pseudonyms(b"key").replace(text) == (text, [])


def test_rows_with_odd_texts(spark):
    rows = document_rows(10)
    got = pseudonymise(document_table(spark, rows), b"key").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in got), key=key) == sorted(((r[0], r[1]) for r in rows), key=key)
    assert pseudonymise(document_table(spark, []), b"key").count() == 0
