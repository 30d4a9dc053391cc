"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Card numbers, telephone numbers, dates, mail addresses and credentials are found by pattern and
checked. The value behind each becomes a number in the range its format allows; a Feistel network
under the caller's key permutes that range, and the result is written back in the same format.
Equal values get equal pseudonyms in every document, whatever their punctuation, different
values get different ones, and whoever holds the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import map_batches, slices
from salesline.sources.tables import read_table

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # to 2099-12-31

_PATTERN = re.compile(r"""
    (?P<mail>(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<secret>(?:(?<=password=)|(?<=password:\ )|(?<=secret=)|(?<=api_key=)|(?<=token=)|(?<=token\ =\ ")|(?<=secret\ =\ ")|(?<=key\ =\ "))[A-Za-z0-9_+/-]{8,}
      |\b(?:AKIA|ghp_|sk-|xox[abp]-)[A-Za-z0-9_-]{12,})
  | (?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\d-]))
  | (?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]))
  | (?P<account>\b[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?\b)
  | (?P<insured>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
  | (?P<card>(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d))
  | (?P<phone>(?<![\w+])\+\d{10,14}\b
      |(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\b\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}\b
      |(?<![\d-])\d{3}-\d{4}(?![\d-]))
""", re.VERBOSE)
#: Every match holds a digit or an @ or follows one of these words; most texts need one quick look.
_HINT = re.compile(r"\d|@|password|secret|token|key|ghp_|sk-|xox|AKIA")


#: Digits that a card number may be part of, and how the digits of one are usually grouped.
_RUN, _GROUP = re.compile(r"\d(?:[ -]?\d)*"), re.compile(r"\d+")
_LONGEST = 64  # characters that are permuted as one number
_GROUPED = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3)}


class Permutation:
    """A keyed permutation of 0 .. size-1 for any size, and its inverse."""

    ROUNDS = 8

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _noise(self, kind: str, size: int, turn: int, half: int, below: int) -> int:
        data = f"{kind}/{size:x}/{turn}/{half:x}".encode()
        length = below.bit_length() // 8 + 9
        digest = hashlib.shake_256(self.key + data).digest(length)
        return int.from_bytes(digest, "big") % below

    def apply(self, value: int, size: int, kind: str = "", inverse: bool = False) -> int:
        """The place of ``value``; ``kind`` keeps formats of equal size apart."""
        if size < 2:
            return value
        width = 1 << (((size - 1).bit_length() + 1) // 2)
        turns = range(self.ROUNDS)
        while True:  # a result outside the range is permuted again, which keeps the map one to one
            left, right = divmod(value, width)
            for turn in reversed(turns) if inverse else turns:
                if inverse:
                    left, right = (right - self._noise(kind, size, turn, left, width)) % width, left
                else:
                    left, right = right, (left + self._noise(kind, size, turn, right, width)) % width
            value = left * width + right
            if value < size:
                return value


def _letters(text: str, permutation: Permutation, kind: str, inverse: bool) -> str:
    """Permute all texts with digits, capitals, small letters and other characters in the same places.

    Long texts are permuted in blocks, so that the numbers behind them stay short.
    """
    if len(text) > _LONGEST:
        return "".join(_letters(text[i:i + _LONGEST], permutation, f"{kind}/{i}", inverse) for i in range(0, len(text), _LONGEST))
    sets = [next((s for s in (_DIGITS, _LOWER, _UPPER) if c in s), None) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permutation.apply(value, size, kind, inverse), []
    for c, s in zip(reversed(text), reversed(sets)):
        if s:
            value, i = divmod(value, len(s))
            c = s[i]
        out.append(c)
    return "".join(reversed(out))


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _luhn(payload: str) -> str:
    """The check digit that card numbers end in."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _iban_check(text: str) -> str:
    """The two check digits of an account number without its own."""
    number = int("".join(str(int(c, 36)) for c in text[4:] + text[:2] + "00"))
    return f"{98 - number % 97:02d}"


def _date(text: str, permutation: Permutation, inverse: bool) -> str | None:
    """A date in the same notation; one that is only valid with the month first becomes another of that sort."""
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    widths = [len(x) for x in parts]
    order = next((o for o in ([(0, 1, 2)] if mark == "-" else [(2, 1, 0), (2, 0, 1)]) if _day(parts, o) is not None), None)
    if order is None:
        return None
    day = _day(parts, order)
    while True:  # a date that this notation cannot show is permuted again
        day = permutation.apply(day, _DAYS, "date", inverse)
        new = datetime.date.fromordinal(_FIRST_DAY + day)
        numbers = dict(zip(order, (new.year, new.month, new.day)))
        out = [f"{numbers[i]:0{widths[i]}d}" for i in range(3)]
        if [len(x) for x in out] == widths and (order != (2, 0, 1) or new.day > 12):
            return mark.join(out)


def _day(parts: list[str], order: tuple[int, int, int]) -> int | None:
    """The number of a date whose year, month and day stand at the places of ``order``; None if there is no such day."""
    try:
        day = datetime.date(*(int(parts[i]) for i in order)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    return day if 0 <= day < _DAYS else None


def pseudonym(kind: str, text: str, permutation: Permutation, inverse: bool = False) -> str | None:
    """The pseudonym of one match; None if the value is not valid for its kind."""
    digits = "".join(c for c in text if c.isdigit())
    if kind == "mail":
        name, host = text.split("@", 1)
        return _letters(name, permutation, "mail" + host.lower(), inverse) + "@" + host
    if kind == "secret":
        return _letters(text, permutation, kind, inverse)
    if kind == "date":
        return _date(text, permutation, inverse)
    if kind == "address":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255 or any(str(x) != y for x, y in zip(parts, text.split("."))):
            return None
        new = permutation.apply(int.from_bytes(bytes(parts), "big"), 1 << 32, kind, inverse)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "account":
        plain = text.replace(" ", "")
        if _iban_check(plain) != plain[2:4]:
            return None
        body = plain[:2] + "00" + _letters(plain[4:], permutation, kind + plain[:2], inverse)
        new = iter(body[:2] + _iban_check(body) + body[4:])
        return "".join(c if c == " " else next(new) for c in text)
    if kind == "card":
        if _luhn(digits[:-1]) != digits[-1]:
            return None
        payload = _letters(digits[:-1], permutation, kind, inverse)
        return _refill(text, payload + _luhn(payload))
    if kind == "phone":
        # The country code stays: the number behind it is what is permuted, with or without the code.
        code = re.match(r"\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)", text)
        start = code.end() if code else 0
        number = "".join(c for c in text[start:] if c.isdigit())
        if not 7 <= len(number) <= 12:
            return None
        return text[:start] + _refill(text[start:], _letters(number, permutation, kind, inverse))
    return _refill(text, _letters(digits, permutation, kind, inverse))


def _cards(text: str, match: re.Match) -> list[tuple[int, int]]:
    """Where a card number may stand that begins within ``match``, with other digits beside it; usual groupings first."""
    # No card number that begins within the match reaches farther than 40 characters behind it.
    run = _RUN.match(text, match.start(), match.end() + 40)
    groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
    found = []
    for i, (start, _) in enumerate(groups):
        sizes: tuple[int, ...] = ()
        for a, b in groups[i:]:
            sizes += (b - a,)
            if sum(sizes) > 19 or start >= match.end():
                break
            if sum(sizes) >= 13:
                found.append((len(sizes) > 1 and sizes not in _GROUPED, start, b))
    return [(a, b) for _, a, b in sorted(found)]


def replace_personal(text: str | None, permutation: Permutation, inverse: bool = False) -> tuple[str | None, list[str]]:
    """The text with pseudonyms for personal data, and the kinds replaced, in order."""
    kinds: list[str] = []
    if not text or not _HINT.search(text):
        return text, kinds

    out, at = [], 0
    while match := _PATTERN.search(text, at):
        kind, (start, end) = match.lastgroup, match.span()
        spans = _cards(text, match) if kind == "card" else [(start, end)]
        for start, end in spans:
            if (new := pseudonym(kind, text[start:end], permutation, inverse)) is not None:
                out += text[at:start], new
                kinds.append(kind)
                at = end
                break
        else:
            out.append(text[at:match.end()])
            at = match.end()
    return "".join([*out, text[at:]]), kinds


def pseudonymise(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``documents`` with personal data in ``column`` replaced; all other columns and all rows stay.

    A null text stays null and an empty one empty. Numbers that fail their check digit, and
    impossible dates, are no personal data and stay.
    """
    secret, names = key.encode(), documents.columns

    def run(batches):
        import pyarrow as pa

        permutation = Permutation(secret)
        at = names.index(column)
        for batch in chain.from_iterable(map(slices, batches)):
            texts = [replace_personal(t, permutation)[0] for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return documents.mapInArrow(run, documents.schema)


def session_key(spark: SparkSession) -> str:
    """The key that the session's setting ``spark.salesline.pseudonyms.secret`` holds.

    Where it is unset, the session gets a random one: its pseudonyms stay linked, and nobody can undo them later.
    """
    name = "spark.salesline.pseudonyms.secret"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms, the kinds of personal data found and their number."""
    key = key or session_key(spark)

    def make():
        permutation = Permutation(key.encode())

        def run(batch):
            done = [replace_personal(t, permutation) for t in batch.column("text").to_pylist()]
            return {"doc_id": batch.column("doc_id"), "text": [d[0] for d in done], "kinds": [d[1] for d in done]}
        return run

    found = map_batches(read_table(spark, folder, "documents").select("doc_id", "text"), make,
                        "doc_id bigint, text string, kinds array<string>")
    return found.withColumn("n_replaced", F.size("kinds").cast("long"))
