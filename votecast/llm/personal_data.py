"""Find personal data: patterns propose spans, checksums confirm them, and nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.texts import text_slices
from votecast.session import read_table

#: Kinds in the order in which spans with the same start are listed. The first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])")
_WORD = re.compile(r"[a-z]+")

#: Countries by the length of their account numbers, those that use the form without being registered included.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GF GP GQ GR IT KM MC MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_CHARS = {country: chars for chars, countries in _IBAN_COUNTRIES.items() for country in countries.split()}

#: Words within ``CONTEXT_CHARS`` before a span that make its kind likelier, and words that speak against it.
CONTEXT = {
    "email": {"mail", "email", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "login"},
    "card": {"card", "credit", "visa", "mastercard", "payment"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax"},
    "iban": {"iban", "account", "bank", "transfer", "konto", "compte", "cuenta"},
    "local_phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon"},
}
AGAINST = {"version", "isbn", "order", "invoice", "example", "sample"}
CONTEXT_CHARS = 40
#: Score of a span before its context counts: a checksum makes a find surer than a form alone.
START_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
#: Spans of the kinds that are no base kinds need this score.
LEAST_SCORE = 0.5
BASE_KINDS = KINDS[:4]


def luhn(digits: str) -> bool:
    """Whether a number passes the check of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number passes the check of ISO 13616."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every match of a local part before each @ that a domain follows, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = _LOCAL_PART.match(text[done:at][::-1])
        domain = _DOMAIN.match(text, at) if local else None
        if domain:
            yield at - local.end(), domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, each as long as its country has them, whatever follows."""
    found = _IBAN.search(text)
    while found:
        chars = [at for at in range(*found.span()) if text[at] != " "][: IBAN_CHARS.get(found[0][:2], 0)]
        end = found.start() + 4
        if len(chars) == IBAN_CHARS.get(found[0][:2]) and mod97("".join(text[at] for at in chars)):
            end = chars[-1] + 1
            yield found.start(), end
        found = _IBAN.search(text, end)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that have the form of their kind and pass its check."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", m.start(), m.end()
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Personal data in a text as ``(kind, start, end, score)``, by start and then by kind.

    Spans of the base kinds always stay. Other kinds need ``LEAST_SCORE`` and must not overlap a base span.
    """
    found = []
    for kind, start, end in _proposals(text):
        near = set(_WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower()))
        score = START_SCORE[kind] + 0.2 * bool(near & CONTEXT[kind]) - 0.2 * bool(near & AGAINST)
        found.append((kind, start, end, round(score, 2)))
    base = sorted((s for s in found if s[0] in BASE_KINDS), key=lambda s: s[1])
    more = [
        s for s in found
        if s[0] not in BASE_KINDS and s[3] >= LEAST_SCORE and not any(b[1] < s[2] and s[1] < b[2] for b in base)
    ]
    return sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, with offsets in code points, end exclusive.

    Null and empty texts have no spans. Rows that repeat are searched each; an empty table gives no rows,
    and other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [
                [dict(zip(("kind", "start", "end", "score"), span)) for span in find_spans(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans {SPANS}")


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, to review or mask before training."""
    found = personal_data_spans(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).alias(kind) for kind in BASE_KINDS]
    counts = [(F.size("spans") - left).cast("long").alias(f"n_{kind}") for kind, left in zip(BASE_KINDS, counts)]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
