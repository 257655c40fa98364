"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone and social-security numbers, network addresses, mail
addresses and dates are checked for validity, then replaced by another valid value of the
same format. The replacement is a keyed permutation (a Feistel network), so the same value
gets the same pseudonym in every document, two values never share one, and without the key
the original cannot be found.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

#: Letters and digits that are exchanged among themselves in mail addresses.
_ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "0123456789", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß")

#: International calling codes of one and of two digits; all others have three.
COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

NUMBERS = re.compile(
    r"""(?<![\w.+-])(?:
    (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})
  | (?P<card>\d{13,19}|\d{4}(?P<s>[ -])\d{4}(?P=s)\d{4}(?P=s)\d{1,4}(?:(?P=s)\d{1,3})?|\d{4}(?P<t>[ -])\d{6}(?P=t)\d{5})
  | (?P<ssn>\d{3}-\d{2}-\d{4})
  | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
  | (?P<iso>\d{4}-\d{2}-\d{2})
  | (?P<day>\d{1,2}(?P<u>[./])\d{1,2}(?P=u)\d{4})
    )(?![\w-]|\.\d)""",
    re.VERBOSE | re.ASCII,
)
MAIL = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*(?=\.[A-Za-z]{2,})")


class Permutation:
    """Keyed permutations of 0..size-1 for any size. ``kind`` separates the value types."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def _mask(self, kind: str, size: int, step: int, half: int) -> int:
        message = f"{kind}:{size}:{step}:{half}".encode()
        return int.from_bytes(hashlib.shake_256(self.key + message).digest(size.bit_length() // 16 + 16), "big")

    def __call__(self, kind: str, value: int, size: int) -> int:
        """The number splits into two halves that are masked in turn by a keyed hash of the other;
        results outside the range are permuted again until one falls inside."""
        wide = isqrt(size - 1) + 1
        high = -(-size // wide)
        while True:
            left, right = divmod(value, wide)
            for step in range(0, ROUNDS, 2):
                left = (left + self._mask(kind, size, step, right)) % high
                right = (right + self._mask(kind, size, step + 1, left)) % wide
            value = left * wide + right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """Check digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an international account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _refill(pattern: str, characters: str) -> str:
    """Put characters into the places of letters and digits of ``pattern``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


class Pseudonymiser:
    """Replaces personal values in one text at a time."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)

    def _digits(self, kind: str, digits: str) -> str:
        return str(self.permute(kind, int(digits), 10 ** len(digits))).zfill(len(digits)) if digits else ""

    def _letters(self, kind: str, text: str) -> str:
        """Exchange letters for letters and digits for digits; case and all else stay."""
        places = [(c, next((a for a in _ALPHABETS if c.lower() in a), None)) for c in text]
        value, size = 0, 1
        for c, alphabet in places:
            if alphabet:
                value, size = value * len(alphabet) + alphabet.index(c.lower()), size * len(alphabet)
        if size == 1:
            return text
        value = self.permute(kind, value, size)
        out = []
        for c, alphabet in reversed(places):
            if alphabet:
                value, at = divmod(value, len(alphabet))
                c = alphabet[at].upper() if c.isupper() and alphabet[at] != "ß" else alphabet[at]
            out.append(c)
        return "".join(reversed(out))

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = digits[0] + self._digits("card", digits[1:-1])
        return _refill(text, body + luhn_digit(body))

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if iban_digits(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = self._letters("iban", plain[4:])
        return _refill(text, plain[:2] + iban_digits(plain[:2], account) + account)

    def phone(self, text: str) -> str | None:
        """The country code stays. The rest is replaced alike however the number is spaced."""
        digits = re.sub(r"\D", "", text)
        found = COUNTRY_CODE.match(digits) if text.startswith("+") else None
        code = found[0] if found else ""
        if not 7 <= len(digits) - len(code) <= 14:
            return None
        return _refill(text, code + self._digits("phone", digits[len(code) :]))

    def ssn(self, text: str) -> str | None:
        area, group, serial = map(int, text.split("-"))
        if not (0 < area < 900 and area != 666 and group and serial):
            return None
        index = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        rest, serial = divmod(self.permute("ssn", index, 898 * 99 * 9999), 9999)
        area, group = divmod(rest, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def ip(self, text: str) -> str | None:
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return None
        value = self.permute("ip", int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def _date(self, year: int, month: int, day: int) -> datetime.date | None:
        try:
            place = datetime.date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        return datetime.date.fromordinal(_FIRST_DAY + self.permute("date", place, _DAYS)) if 0 <= place < _DAYS else None

    def iso(self, text: str) -> str | None:
        date = self._date(*map(int, text.split("-")))
        return date and date.isoformat()

    def day(self, text: str) -> str | None:
        """Day first; month first only where the other reading is no date."""
        mark = "." if "." in text else "/"
        one, two, year = text.split(mark)
        width = 2 if len(one) == len(two) == 2 else 1
        if date := self._date(int(year), int(two), int(one)):
            return f"{date.day:0{width}d}{mark}{date.month:0{width}d}{mark}{date.year}"
        date = self._date(int(year), int(one), int(two))
        return date and f"{date.month:0{width}d}{mark}{date.day:0{width}d}{mark}{date.year}"

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many there are."""
        count = 0

        def number(match: re.Match) -> str:
            nonlocal count
            new = getattr(self, match.lastgroup)(match[0])
            count += new is not None
            return match[0] if new is None else new

        def mail(match: re.Match) -> str:
            nonlocal count
            count += 1
            return self._letters("mail", match[0])

        text = NUMBERS.sub(number, text)
        return (MAIL.sub(mail, text) if "@" in text else text), count


RESULT = "struct<text: string, n_replaced: int>"


def pseudonymise(documents: DataFrame, key: bytes | None = None, text_column: str = "text", count_column: str = "n_replaced") -> DataFrame:
    """The documents with personal values in ``text_column`` replaced, and the number of
    replacements in ``count_column``, which takes the place of a column of that name.

    Results with the same ``key`` can be joined on their pseudonyms. Without a key a random one
    is drawn, which links values within this result only. Numbers that fail their check (card and
    account check digits, calendar, address ranges) are no personal values and stay. A null text
    stays null with no replacements.
    """
    key = key or secrets.token_bytes(32)

    @F.arrow_udf(RESULT)
    def run(texts: pa.Array) -> pa.Array:
        replacer = Pseudonymiser(key)
        done = [(None, 0) if text is None else replacer.replace(text) for text in texts.to_pylist()]
        columns = [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int32())]
        return pa.StructArray.from_arrays(columns, ["text", "n_replaced"])

    result = "__pseudonymised"
    replaced = documents.withColumn(result, run.asNondeterministic()(F.col(text_column)))
    changed = {text_column: F.col(f"{result}.text"), count_column: F.col(f"{result}.n_replaced")}
    return replaced.withColumns(changed).drop(result)
