"""Personal data in whole texts: patterns propose spans, checks confirm them,
and nearby words adjust how sure the finding is.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers,
which are reported whenever their check passes, and bank accounts (IBAN) and
social security numbers, which must also reach ``least_score``.  Every pattern
runs in time linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import pieces

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: How sure a confirmed span is before its surroundings count.
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
#: Words near a span that make it likelier, and words that make it less likely.
_FOR = {
    "email": {"mail", "email", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "login"},
    "card": {"card", "credit", "visa", "payment", "expires", "cvv"},
    "phone": {"phone", "call", "tel", "mobile", "fax", "whatsapp"},
    "iban": {"iban", "account", "bank", "transfer", "bic"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
}
_AGAINST = {"ip": {"version", "release", "v"}, "card": {"isbn", "order", "tracking"},
            "ssn": {"part", "serial", "model"}}
_WORD = re.compile(r"[a-z]+")
_NEAR = 40


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for host in _MAIL_HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in _MAIL_NAME:
            start -= 1
        if start < host.start():
            free = host.end()
            yield start, free


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for found in _IBAN.finditer(text):
        account = found[0]
        while len(account) >= 15:
            if mod_97(account.replace(" ", "")):
                yield found.start(), found.start() + len(account)
                break
            account = account.rpartition(" ")[0]


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose check passes, kind by kind, each kind from left to right."""
    if "@" in text:
        yield from (("email", a, b) for a, b in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()
    yield from (("iban", a, b) for a, b in _ibans(text))
    yield from (("ssn", m.start(), m.end()) for m in _SSN.finditer(text))


def find_spans(text: str | None, least_score: float = 0.6) -> list[dict]:
    """Spans of personal data with ``kind``, ``start``, ``end`` (code points, exclusive) and ``score``."""
    out = []
    for kind, start, end in _proposed(text or ""):
        near = set(_WORD.findall((text[max(0, start - _NEAR):start] + " " + text[end:end + _NEAR]).lower()))
        score = _PRIOR[kind] + 0.3 * bool(near & _FOR[kind]) - 0.3 * bool(near & _AGAINST.get(kind, set()))
        if kind in KINDS[:4] or score >= least_score:
            out.append({"kind": kind, "start": start, "end": end, "score": round(min(1.0, max(0.0, score)), 2)})
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("score", pa.float64())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_score: float = 0.6) -> DataFrame:
    """``id_col`` and ``spans``, the personal data of each whole text.

    Spans are listed by kind, then by start.  One row comes back per row of
    ``docs``; a NULL or empty text has no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [find_spans(t, least_score) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, _SPANS)], ["id", "spans"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")
            .withColumnRenamed("id", id_col))
