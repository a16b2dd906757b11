"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Each detector's pattern proposes spans; its check (digit counts, Luhn, mod 97)
drops false ones; words near a span raise its score, on either side, or lower it,
if they stand before it.  Spans below the least score are left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.arrow_text import slices

CONTEXT_CHARS = 40
LEAST_SCORE = 0.5

# Patterns take whole runs of characters (``++``), so a text is read once.
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![+0-9A-Za-z])\(?0[0-9]{1,4}\)?(?:[ /-]?[0-9]{2,}){2,5}(?![0-9])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Checksum of payment card numbers."""
    doubled = (int(c) * 2 for c in number[-2::-2])
    return (sum(int(c) for c in number[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod_97(code: str) -> bool:
    """Checksum of international bank account numbers."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def small_parts(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """A name is all its characters before an ``@``, back to the last address."""
    last = 0
    for host in MAIL_HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > last and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < host.start():
            last = host.end()
            yield start, last


def matches(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


@dataclass(frozen=True)
class Detector:
    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    raised_by: str = ""
    lowered_by: str = ""


def card(text: str) -> bool:
    return 16 <= len(number := digits(text)) <= 19 and luhn(number)


def short_card(text: str) -> bool:
    return 13 <= len(number := digits(text)) <= 15 and luhn(number)


# Words of English, German, French and Spanish that tell what a number is.
PHONE_WORDS = (
    r"tel|phone|call|mobile|fax|telephone|cellphone|telefon\w*|telefax|handy\w*|mobil|mobilnummer|rufnummer|anruf\w*|"
    r"tél|téléphone\w*|portable|appel\w*|teléfono|telefono|móvil|movil|celular|llam\w+"
)
CARD_WORDS = r"card|credit|\w*karten?|kartennummer|kreditkartennummer|carte|crédit|tarjeta|crédito|credito"

# The first four stay above the least score in any context.
DETECTORS = (
    Detector("email", mail_spans, lambda _: True, 0.9),
    Detector("ip", matches(IP), small_parts, 0.8, r"ip|host|server|address|rechner|adresse|serveur|hôte|servidor|dirección", "version|release|section"),
    Detector("card", matches(DIGITS), card, 0.8, rf"{CARD_WORDS}|visa|payment|zahlung|paiement|pago", "order|serial|tracking"),
    Detector("phone", matches(PHONE), lambda s: 8 <= len(digits(s)) <= 15, 0.8, PHONE_WORDS),
    Detector("iban", matches(IBAN), lambda s: mod_97(s.replace(" ", "")), 0.8, r"iban|account|konto|bank|compte|banque|cuenta|banco"),
    Detector("short_card", matches(DIGITS), short_card, 0.3, rf"{CARD_WORDS}|amex|diners", "order|serial|tracking"),
    Detector("local_phone", matches(LOCAL_PHONE), lambda s: 8 <= len(digits(s)) <= 12, 0.3, PHONE_WORDS),
)
KINDS = tuple(d.kind for d in DETECTORS)
CONTEXT = {
    d.kind: tuple(re.compile(rf"\b(?:{words})\b", re.IGNORECASE) if words else None for words in (d.raised_by, d.lowered_by))
    for d in DETECTORS
}
FIRST_KINDS = 4
HAS_ANY = re.compile("[0-9@]")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by detector and start, in code points.  Spans
    of the later detectors that overlap an earlier one's are left out."""
    found: list[tuple[str, int, int, float]] = []
    if not HAS_ANY.search(text):
        return found
    for n, detector in enumerate(DETECTORS):
        before = found[:] if n >= FIRST_KINDS else ()
        raised, lowered = CONTEXT[detector.kind]
        for start, end in detector.propose(text):
            if not detector.confirm(text[start:end]) or any(s < end and start < e for _, s, e, _ in before):
                continue
            before_it, after_it = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
            more = raised and (raised.search(before_it) or raised.search(after_it))
            score = detector.score + 0.3 * bool(more) - 0.2 * bool(lowered and lowered.search(before_it))
            if score >= LEAST_SCORE:
                found.append((detector.kind, start, end, min(1.0, round(score, 2))))
    return found


def mask(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end, score) of each row; an empty
    array for a null or empty text.  Other columns are not read."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t or "")] for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found, type=span)], ["id", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long, score: double>>"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the spans in ``text_col`` replaced by their kinds; a null
    text stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text_col):
            masked = pa.array([t and mask(t) for t in rows.column(text_col).to_pylist()], type=pa.string())
            yield rows.set_column(rows.schema.get_field_index(text_col), text_col, masked)

    return docs.mapInArrow(run, docs.schema)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    first = KINDS[:FIRST_KINDS]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in first]
    base = F.filter("spans", lambda s: s["kind"].isin(*first))
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
