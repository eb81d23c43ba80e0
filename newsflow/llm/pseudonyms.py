"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is found by its form, validated, and written as a whole number below the
count of valid values of that form. A keyed Feistel permutation of those numbers
gives another one, which is written back in the same form: a card number
becomes another valid card number, a date another date. The same value gets the
same pseudonym wherever it occurs, so documents stay linked, and only the key
leads back.

Values: payment card numbers (Luhn check), bank account numbers (IBAN check), US
social security numbers, IPv4 addresses, telephone numbers with a country code,
dates from 1900 to 2099, also before the time in a timestamp, and the local part
of e-mail addresses. Numbers that fail their check are left alone.

Other digits or capitals may follow a value, such as a card's expiry date. Where
a value ends is told by the usual groups of card numbers and by the lengths that
countries give their accounts and telephone numbers. Card numbers in other groups,
and telephone numbers of countries with several lengths, take in plain numbers
that follow.

A null text stays null; an empty one stays empty. Rows may repeat, doc_id may be
null, other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.corpus import read_table

ROUNDS = 8

# What ends a telephone number before it: a time, an expiry date or another value.
OTHER_VALUE = (r" (?:\d{1,2}[:/]\d\d(?!\d)|\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d|\d{1,2}\.\d{1,2}\.\d{4}"
               r"|\d{3}-\d\d-\d{4}|(?:\d{1,3}\.){3}\d|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{4})")

# The forms, tried in this order at each place. Cards are in their usual groups
# here, and don't begin like a year, as rows of years would.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{2,4})"
             rf"(?:(?!{OTHER_VALUE})[ .-]?\d{{2,4}}){{1,4}}(?!\w)",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}(?=[Tt]\d\d(?:Z|:?\d\d|\b)|(?![\w-]))"
            r"|(?:\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})(?![\w-]))",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![\w-])(?!19|20)(?:\d{13,19}|\d{4}(?:(?: \d{4}){3}(?: \d{1,3}\b)?|(?:-\d{4}){3}(?:-\d{1,3}\b)?"
            r"|[ -]\d{6}[ -]\d{4,5}|(?:[ -]\d{3}){3})|\d{6}[ -]\d{13})(?!\w|-(?!\d{2,4}(?![\w-])))",
}
ANY_FORM = re.compile("|".join(f"(?P<{name}>{form})" for name, form in FORMS.items()), re.ASCII)
# Card numbers in any groups, looked for between the other values.
LOOSE_CARD = re.compile(r"\d(?<![\w-]\d)(?:[ -]?\d){12,18}(?![\w-])", re.ASCII)
HINT = re.compile(r"@|\d\D?\d", re.ASCII)

# Characters of an account number, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
# Digits after the country code, where all of a country's numbers have as many.
PHONE_LENGTHS = {code: length for length, codes in {
    8: "45 47 65 852", 9: "33 34 41 48 351 420 421", 10: "1 7 30 52 90 91"}.items() for code in codes.split()}

FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY


class Permutation:
    """A keyed permutation of the whole numbers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def __call__(self, value: int, size: int, purpose: str) -> int:
        """Where ``value`` goes among the numbers below ``size``.

        A Feistel network permutes the next larger square power of two; results
        beyond ``size`` are permuted again until one falls inside.
        """
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        width = (half + 7) // 8
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                text = f"{purpose}|{size}|{turn}|".encode() + right.to_bytes(width, "big")
                digest = hashlib.blake2b(text, key=self.key, digest_size=max(16, width)).digest()
                left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
            value = left << half | right
            if value < size:
                return value


def _put_digits(form: str, digits: str) -> str:
    """``form`` with its digits replaced in turn."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, move: Callable) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = str(move(int(digits[:-1]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1)
    return _put_digits(text, body + luhn_digit(body))


def _phone(text: str, move: Callable) -> str | None:
    code = re.match(r"\+\d{1,3}", text).group()
    digits = re.sub(r"\D", "", text[len(code):])
    if not 7 <= len(digits) + len(code) - 1 <= 15:
        return None
    return code + _put_digits(text[len(code):], str(move(int(digits), 10 ** len(digits))).zfill(len(digits)))


def _ip(text: str, move: Callable) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))


def _ssn(text: str, move: Callable) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(move(value, 898 * 99 * 9999), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _date(text: str, move: Callable) -> str | None:
    mark = next(c for c in text if not c.isdigit())
    a, b, c = (int(x) for x in text.split(mark))
    # Slashes have the month first unless it can't be one.
    month_first = mark == "/" and a <= 12
    year, month, day = (a, b, c) if mark == "-" else (c, a, b) if month_first else (c, b, a)
    try:
        value = dt.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= value < DAYS:
        return None
    new = dt.date.fromordinal(FIRST_DAY + move(value, DAYS))
    if mark == "-":
        return new.isoformat()
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    return f"{first:02}{mark}{second:02}{mark}{new.year}"


def _characters(text: str, move: Callable) -> str:
    """Letters for letters and digits for digits, as one number of mixed base."""
    base = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in text]
    value, size = 0, 1
    for c, b in zip(text, base):
        value = value * b + (0 if b == 1 else int(c) if b == 10 else ord(c.lower()) - 97)
        size *= b
    value, out = move(value, size) if size > 1 else 0, []
    for c, b in zip(reversed(text), reversed(base)):
        value, at = divmod(value, b)
        out.append(c if b == 1 else str(at) if b == 10 else chr(at + (65 if c.isupper() else 97)))
    return "".join(reversed(out))


def _email(text: str, move: Callable) -> str:
    name, _, host = text.partition("@")
    return f"{_characters(name, move)}@{host}"


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _iban(text: str, move: Callable) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or _iban_check(country, account) != plain[2:4]:
        return None
    account = _characters(account, move)
    new = iter(country + _iban_check(country, account) + account)
    return "".join(c if c == " " else next(new) for c in text)


def _prefix(text: str, length: int, counted: Callable) -> str | None:
    """The beginning of ``text`` with ``length`` counted characters, if a value can end there."""
    ends = [i for i, c in enumerate(text, 1) if counted(c)]
    if len(ends) < length or text[ends[length - 1]:][:1].isalnum():
        return None
    return text[:ends[length - 1]]


def _readings(kind: str, text: str) -> Iterator[str]:
    """The values that ``text`` may begin with, the likeliest first."""
    first = None
    if kind == "iban" and text[:2] in IBAN_LENGTHS:
        first = _prefix(text, IBAN_LENGTHS[text[:2]], str.isalnum)
    elif kind == "card" and re.match(r"(?:\d{4}[ -]){4}", text):
        first = text[:19]
    elif kind == "phone":
        digits = re.sub(r"\D", "", text)
        code = next((digits[:n] for n in (1, 2, 3) if digits[:n] in PHONE_LENGTHS), None)
        if code:
            # A zero in brackets is dialled only inside the country.
            first = _prefix(text, len(code) + PHONE_LENGTHS[code] + ("(0)" in text), str.isdigit)
    if first:
        yield first
    yield text
    if kind == "phone":
        for end in reversed([m.start() for m in re.finditer(r"(?<=\d)[ .-]", text)]):
            if sum(map(str.isdigit, text[:end])) >= 7:
                yield text[:end]


CHANGES = {"email": _email, "iban": _iban, "phone": _phone, "date": _date, "ssn": _ssn, "ip": _ip, "card": _card}


class Pseudonyms:
    """Replaces the personal values in texts under one key."""

    def __init__(self, key: bytes):
        permutation = Permutation(key)

        @lru_cache(maxsize=100_000)
        def change(kind: str, text: str) -> str | None:
            return CHANGES[kind](text, lambda value, size: permutation(value, size, kind))
        self.change = change

    def replace(self, text: str | None) -> tuple[str | None, list[dict]]:
        """The text with pseudonyms, and what stood where (code points of the old text)."""
        if not text or not HINT.search(text):
            return text, []
        out, found, at = [], [], 0

        def put(kind: str, start: int, value: str, new: str) -> None:
            nonlocal at
            out.extend([text[at:start], new])
            at = start + len(value)
            found.append({"kind": kind, "start": start, "end": at})

        def put_loose_cards(end: int) -> None:
            for match in LOOSE_CARD.finditer(text, at, end):
                new = self.change("card", match.group())
                if new is not None:
                    put("card", match.start(), match.group(), new)

        place = 0
        while match := ANY_FORM.search(text, place):
            place = match.start() + 1
            for value in _readings(match.lastgroup, match.group()):
                new = self.change(match.lastgroup, value)
                if new is not None:
                    put_loose_cards(match.start())
                    put(match.lastgroup, match.start(), value, new)
                    place = at
                    break
        put_loose_cards(len(text))
        return "".join([*out, text[at:]]), found


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with pseudonyms, and found (kind, start, end) for each row of ``docs``."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = Pseudonyms(key).replace
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            done = [replace(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([f for _, f in done], kinds)],
                names=["doc_id", "text", "found"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(change, "doc_id long, text string, found array<struct<kind:string,start:int,end:int>>")


def document_pseudonyms(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Pseudonymise the whole ``documents`` table; without a key, under a new one for this run."""
    found = pseudonymise(read_table(spark, folder, "documents"), key or secrets.token_bytes(32))
    return found.select("doc_id", "text", F.size("found").cast("long").alias("n_values"), "found")
