"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import id_and_text, read_documents, slices

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"

EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_DIGITS = re.compile(r"[0-9][0-9.]*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z]{2}(?<![A-Za-z0-9][A-Z]{2})[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
NATIONAL_ID = re.compile(r"[0-9]{3}(?<![0-9-][0-9]{3})-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a confirmed span before its surroundings are read.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
#: Words within ``REACH`` characters that speak for a kind; those under "not" speak against every kind.
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"), "national_id": ("ssn", "social", "security", "identity"),
    "not": ("version", "example", "invoice", "isbn", "serial")}
REACH, CONTEXT_WEIGHT, ACCEPTED = 40, 0.3, 0.5
#: Kinds that are reported whenever pattern and checksum agree, whatever their score.
ALWAYS = frozenset(("email", "ip", "card", "phone"))
Span = tuple[int, int]


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def mod_97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Looks left and right of each @ sign, so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(EMAIL_NAME))
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def ips(text: str) -> Iterator[Span]:
    """Four numbers in a row, taken from the left out of each stretch of digits and dots."""
    for stretch in DOTTED_DIGITS.finditer(text):
        if stretch[0].count(".") < 3:
            continue
        parts, start, k = stretch[0].split("."), stretch.start(), 0
        while k + 4 <= len(parts):
            four = parts[k:k + 4]
            if all(four):
                end = start + len(".".join(four))
                if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in four)):
                    yield start, end
                start, k = end + 1, k + 4
            else:
                start, k = start + len(parts[k]) + 1, k + 1


def cards(text: str) -> Iterator[Span]:
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield match.span()


def phones(text: str) -> Iterator[Span]:
    for match in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            yield match.span()


def ibans(text: str) -> Iterator[Span]:
    """The longest run of groups that passes the check; capitals that follow are left out."""
    for match in IBAN.finditer(text):
        end = match.end()
        while end - match.start() >= 15:
            if mod_97(text[match.start():end].replace(" ", "")):
                yield match.start(), end
                break
            end = text.rfind(" ", match.start(), end)


def national_ids(text: str) -> Iterator[Span]:
    return (match.span() for match in NATIONAL_ID.finditer(text))


FINDERS = dict(zip(KINDS, (emails, ips, cards, phones, ibans, national_ids), strict=True))
DIGIT = re.compile("[0-9]")


def score(text: str, kind: str, span: Span) -> float:
    near = text[max(0, span[0] - REACH):span[0]] + " " + text[span[1]:span[1] + REACH]
    words = set(re.findall("[a-z]+", near.lower()))
    value = BASE_SCORE[kind] + CONTEXT_WEIGHT * (any(w in words for w in CONTEXT[kind])
                                                 - any(w in words for w in CONTEXT["not"]))
    return round(min(1.0, max(0.0, value)), 3)


def find(text: str) -> list[dict]:
    """All spans of a text by kind, then start."""
    kinds = KINDS if DIGIT.search(text) else ("email",)
    spans = [{"kind": kind, "start": a, "end": b, "score": score(text, kind, (a, b))}
             for kind in kinds for a, b in FINDERS[kind](text)]
    return [x for x in spans if x["kind"] in ALWAYS or x["score"] >= ACCEPTED]


def redact(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind; of overlapping spans, the first one's."""
    out, free = [], 0
    for span in sorted(spans, key=lambda x: (x["start"], -x["end"])):
        if span["start"] >= free:
            out += [text[free:span["start"]], f"<{span['kind']}>"]
        free = max(free, span["end"])
    return "".join([*out, text[free:]])


def _spans_type() -> pa.DataType:
    return pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row's whole text.

    Returns ``doc_id`` and ``found``: kind, start, end (in code points, end
    exclusive) and score, ordered by kind, then start. A null or empty text has
    none. One row per input row, repeated or null ids included; other columns
    are not read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([find(text) for text in part["text"].to_pylist()], _spans_type())],
                ["doc_id", "found"])

    return id_and_text(docs).mapInArrow(search, f"doc_id long, found {SPANS}")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in angle
    brackets. Null texts stay null. A column ``n_chars`` is counted anew; every
    other column is passed through."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        # One text at a time is a Python string; a list of the batch would double its memory.
        each = (text.as_py() for text in texts)
        return pa.array((None if text is None else redact(text, find(text)) for text in each), pa.string())

    result = docs.withColumn("text", redacted("text"))
    return result.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else result


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and places of e-mail addresses, IP
    addresses, payment cards and phone numbers, and of the further kinds."""
    base = F.filter("found", lambda x: x.kind.isin(*ALWAYS))
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
        "found")
