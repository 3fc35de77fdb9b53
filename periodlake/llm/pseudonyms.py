"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A Feistel network permutes the values of each format among themselves, so
equal values get equal pseudonyms in all documents, different values stay
different, and only the key's holder can turn them back.
"""

from __future__ import annotations

import datetime
import hmac
import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.llm.common import python_ready, read_table

ROUNDS = 10
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
# Days that show whether the month or the day is written first.
LATE_DAYS = [n for n in range(DAYS) if datetime.date.fromordinal(FIRST_DAY + n).day > 12]
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

# One alternative per kind.  Digits next to a value would make it part of a longer number.
PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+-])\w[\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?P<secret>(?<=["'=:\ ])(?=[a-f]*\d)[0-9a-f]{32,64}(?![0-9A-Za-z]))
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![./-]?\d))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?:\ [A-Z0-9]{4}){2,7}(?:\ [A-Z0-9]{1,4})?)(?![A-Za-z0-9]))
  | (?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d))
  | (?P<phone>(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)
             |(?<![\d(])\(\d{3}\)\ ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![.-]?\d))
  | (?P<card>(?<![\d.,-])\d(?:[ -]?\d){12,18}(?![.,-]?\d))
""", re.VERBOSE)
_EVERY_VALUE_HAS = re.compile("[0-9@]")


class Permutation:
    """Keyed permutations of whole numbers below any bound."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, tweak: str, step: int, value: int) -> int:
        return int.from_bytes(hmac.digest(self.key, f"{tweak}|{step}|{value}".encode(), "sha256"), "big")

    def apply(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        """Image of ``value`` among 0..size-1, or with ``back`` the value whose image it is.

        The halves of an a*b grid take turns; results outside the range are
        permuted again until one falls inside.
        """
        if size < 2:
            return value
        b = math.isqrt(size - 1) + 1
        tweak = f"{tweak}|{size}"
        while True:
            left, right = divmod(value, b)
            for step in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
                sign = -1 if back else 1
                if step % 2:
                    right = (right + sign * self._round(tweak, step, left)) % b
                else:
                    left = (left + sign * self._round(tweak, step, right)) % b
            value = left * b + right
            if value < size:
                return value

    def digits(self, text: str, tweak: str, back: bool = False) -> str:
        return f"{self.apply(int(text), 10 ** len(text), tweak, back):0{len(text)}d}" if text else text


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` followed by it a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _fill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), text)


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(number) % 97:02d}"


def _classes(text: str, keys: Permutation, tweak: str, back: bool) -> str:
    """Permute the letters and digits of a text, each position among characters of its kind."""
    kinds = [(10, "0123456789") if "0" <= c <= "9" else (26, _LETTERS) for c in text if c.isalnum()]
    value, size = 0, 1
    for c, (n, chars) in zip([c for c in text if c.isalnum()], kinds, strict=True):
        value, size = value * n + max(chars.find(c.lower()), 0), size * n
    value, out = keys.apply(value, size, tweak, back), []
    for n, chars in reversed(kinds):
        value, at = divmod(value, n)
        out.append(chars[at])
    return "".join(out.pop() if c.isalnum() else c for c in text)


def pseudonym(kind: str, text: str, keys: Permutation, back: bool = False) -> str | None:
    """Pseudonym of a value in its own format, or None if it is not a valid value of the kind."""
    digits = re.sub(r"\D", "", text)
    if kind == "date":
        parts = re.split(r"[./-]", text)
        year_first = len(parts[0]) == 4
        y, m, d = map(int, parts if year_first else parts[::-1])
        month_first = not year_first and m > 12 >= d
        if month_first:
            m, d = d, m
        try:
            day = datetime.date(y, m, d).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= day < DAYS:
            return None
        if month_first:
            # Its pseudonym is such a day too, and so can be read in one way only.
            late = LATE_DAYS[keys.apply(bisect_left(LATE_DAYS, day), len(LATE_DAYS), "month first", back)]
            return _fill(text, f"{datetime.date.fromordinal(FIRST_DAY + late):%m%d%Y}")
        new = datetime.date.fromordinal(FIRST_DAY + keys.apply(day, DAYS, kind, back))
        return _fill(text, f"{new:%Y%m%d}" if year_first else f"{new:%d%m%Y}")
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        body = keys.digits(digits[:-1], kind, back)
        return _fill(text, body + luhn_digit(body))
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        new = keys.apply(int.from_bytes(bytes(parts), "big"), 2**32, kind, back)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "ssn":
        if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000":
            return None
        area = [a for a in range(1, 900) if a != 666]
        value = (area.index(int(digits[:3])) * 99 + int(digits[3:5]) - 1) * 9999 + int(digits[5:]) - 1
        value, serial = divmod(keys.apply(value, len(area) * 99 * 9999, kind, back), 9999)
        return f"{area[value // 99]:03d}-{value % 99 + 1:02d}-{serial + 1:04d}"
    if kind == "iban":
        plain = text.replace(" ", "")
        if len(plain) < 15 or _iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = _classes(plain[4:], keys, kind, back).upper()
        new = iter(plain[:2] + _iban_check(plain[:2], account) + account)
        return "".join(c if c == " " else next(new) for c in text)
    if kind == "phone":
        # The country code stays, so that the number remains one of its country.
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text)[0]
        return code + _fill(text[len(code):], keys.digits(re.sub(r"\D", "", text[len(code):]), f"phone{code}", back))
    if kind == "secret":
        return f"{keys.apply(int(text, 16), 16 ** len(text), kind, back):0{len(text)}x}"
    local, _, domain = text.partition("@")
    host, _, top = domain.rpartition(".")
    # Letters beyond a-z become letters of a-z; they also choose the permutation, which keeps addresses apart.
    other = "".join(c for c in local if not c.isascii())
    local = "".join(c if c.isascii() else _LETTERS[ord(c) % 26] for c in local)
    return f"{_classes(local, keys, f'local{other}', back)}@{_classes(host, keys, 'host', back)}.{top}"


def pseudonymize_text(text: str, keys: Permutation) -> tuple[str, list[dict]]:
    """The text with its personal values replaced, and where they were (kind, start, end) in the original."""
    found, out, at = [], [], 0
    if not _EVERY_VALUE_HAS.search(text):
        return text, found
    past = 0
    while match := PATTERN.search(text, past):
        kind, value = match.lastgroup, match[0]
        new = pseudonym(kind, value, keys)
        if kind == "iban" and " " in value:
            # Words in capitals may follow a printed IBAN; without one, its groups may be another value.
            while new is None and " " in value:
                value = value.rpartition(" ")[0]
                new = pseudonym(kind, value, keys)
            past = match.start() + (4 if new is None else len(value))
        else:
            past = match.end()
        if new is not None:
            out += [text[at : match.start()], new]
            at = past
            found.append({"kind": kind, "start": match.start(), "end": at})
    return "".join([*out, text[at:]]) if found else text, found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every whole ``text`` pseudonymized under ``key``, and ``values``: kind, start and end of each
    value in the original text (an existing column ``values`` is replaced).

    Null and empty texts stay; other columns pass unchanged.  Each row is
    treated by itself, so repeated rows stay equal.
    """
    python_ready(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "values")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = Permutation(key.encode())
        for batch in batches:
            done = [(None, []) if t is None else pseudonymize_text(t, keys) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([t for t, _ in done], pa.string()),
                 pa.array([v for _, v in done], _SPANS)], [*kept, "text", "values"])

    schema = docs.select(*kept, "text", F.expr("cast(null as array<struct<kind:string,start:long,end:long>>)").alias("values")).schema
    return docs.select(*kept, "text").mapInArrow(run, schema).select(*docs.columns, *["values"] * ("values" not in docs.columns))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced.  The key is the session's ``spark.periodlake.pseudonymKey``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key that a deployment sets; without one, pseudonyms are only as safe as a public key."""
    return spark.conf.get("spark.periodlake.pseudonymKey", "public")
