"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Each kind has a pattern that runs in linear time, a validator for what a
pattern can't say (Luhn for cards, mod-97 for bank accounts, number ranges), and
words that raise its score when they stand near. Kinds that are sure by
themselves are always returned; the others need context to reach ``min_score``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.arrow_text import id_and_text, text_slices
from marquee.tables import read_table
from marquee.workspace import ship_package

#: Characters on either side of a span in which context words count.
CONTEXT = 40
#: What one context word adds to a score; no score exceeds 1.
CONTEXT_SCORE = 0.3

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Characters of an account number by the country code it starts with.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}


def _iban_rest(length: int) -> re.Pattern:
    """What follows country code and check digits in a number of ``length`` characters, in groups of four or without spaces."""
    groups, last = divmod(length - 4, 4)
    return re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (rf" ?[A-Z0-9]{{{last}}}" if last else "") + r"\b")


_IBAN_RESTS = {country: _iban_rest(length) for country, length in _IBAN_LENGTHS.items()}
#: For countries without a known length.
_ANY_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: a run of local-part characters, ``@`` and a dotted domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country makes them, whatever words or numbers follow."""
    start = _IBAN_START.search(text)
    while start:
        rest = _IBAN_RESTS.get(start[0][:2], _ANY_IBAN_REST).match(text, start.end())
        end = start.end()
        if rest and mod_97(text[start.start():rest.end()]):
            end = rest.end()
            yield start.start(), end
        start = _IBAN_START.search(text, end)


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def _is_ip(span: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in span.split("."))


def _is_card(span: str) -> bool:
    return 14 <= len(digits := _digits(span)) <= 19 and luhn(digits)


class Kind(NamedTuple):
    name: str
    #: A character without which no span of the kind is in a text, or "".
    needs: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern


def _spans(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


def _words(*words: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(words) + r")\b", re.IGNORECASE)


#: In the order in which spans that start together are listed.
KINDS = (
    Kind("email", "@", emails, lambda s: True, 0.8, _words("e-?mail", "mail", "contact", "write")),
    Kind("ip", ".", _spans(_IP), _is_ip, 0.6, _words("ip", "address", "host", "server", "client")),
    Kind("card", "", _spans(_CARD), _is_card, 0.7, _words("card", "visa", "mastercard", "credit", "debit", "payment")),
    Kind("phone", "+", _spans(_PHONE), lambda s: 10 <= len(_digits(s)) <= 15, 0.7,
         _words("phone", "tel", "telephone", "call", "fax", "mobile")),
    Kind("iban", "", ibans, lambda s: True, 0.9, _words("iban", "account", "bank", "bic")),
    Kind("ssn", "-", _spans(_SSN), lambda s: True, 0.3, _words("ssn", "social security", "tax")),
)

_HAS_DIGITS = re.compile("[0-9]")


def find_spans(text: str, min_score: float = 0.6) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) of all personal data in ``text``, by start and then kind; ends are exclusive."""
    found = []
    numbers = _HAS_DIGITS.search(text) is not None
    for order, kind in enumerate(KINDS):
        if kind.needs not in text or not (numbers or kind.name in ("email", "ip")):
            continue
        for start, end in kind.propose(text):
            if kind.valid(text[start:end]):
                near = text[max(0, start - CONTEXT):start] + "\n" + text[end:end + CONTEXT]
                score = min(1.0, kind.score + CONTEXT_SCORE * len({w.lower() for w in kind.context.findall(near)}))
                if score >= min_score:
                    found.append((start, order, end, kind.name, round(score, 2)))
    return [(start, end, name, score) for start, _, end, name, score in sorted(found)]


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.6) -> DataFrame:
    """doc_id and ``spans`` (start, end, kind, score; offsets in code points) of every document.

    A null text counts as empty and has no spans. Repeated rows and null ids are
    returned as they come; an empty table gives no rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [[{"start": a, "end": b, "kind": k, "score": s} for a, b, k, s in find_spans(t, min_score)]
                    for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, SPANS)], names=["doc_id", "spans"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        search, "doc_id long, spans array<struct<start: long, end: long, kind: string, score: double>>")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in ``documents``: counts by kind, and all spans as kind:start:end.

    ``base_sha256`` is a checksum of the email, ip, card and phone spans alone,
    by which two runs can be compared without showing what they found.
    """
    base = ("email", "ip", "card", "phone")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(counted, base),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
