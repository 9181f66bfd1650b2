"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the standard forms. A character tagger (LSTM with CRF transitions), trained
on spans of every kind that they find across the corpus and on the same numbers written
in national form, adds what the patterns miss. Its e-mail addresses may have letters
beyond ASCII, its IP addresses have the standard form. It reads overlapping windows
around every digit and "@", without which no span of these kinds exists; per text, the
set of spans with the highest total score wins. Offsets count code points.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm.tables import documents
from riskspark.llm.tagger import Tagger, symbols, train_tagger
from riskspark.llm.words import text_slices

KINDS = ["email", "ip", "card", "phone"]
TRAINING_PARTS = 300  # of texts, for each kind and for signs outside any span
PART, BEFORE = 400, 100  # characters of a part, and those before what it shows
TRAINING_WINDOWS = 600
WINDOW, STRIDE, MARGIN = 96, 48, 24
BATCH_WINDOWS = 512

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
#: What the tagger's spans of these kinds must look like.
_FORMS = {"email": re.compile(r"[\w.%+'-]+@[\w-]+(?:\.[\w-]+)+"), "ip": _IP, "phone": re.compile(r"[0-9(][0-9()]*[ .-][0-9() .-]*[0-9]")}

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def luhn(digits: list[int]) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in text.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        digits = _digits(text)
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """The spans in standard form, by kind and then start: leftmost matches of each kind
    that don't overlap, without those that fail the kind's check."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at - len(text[last:at]) + len(text[last:at].rstrip(_LOCAL))
        domain = start < at and _DOMAIN.match(text, at + 1)
        if domain:
            spans.append(("email", start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return spans


def _windows(text: str) -> Iterator[int]:
    """Starts of the windows that together cover every digit and "@" with some context."""
    start = end = -1
    for found in _TRIGGER.finditer(text):
        at = found.start()
        if at + MARGIN <= end:
            continue
        start = max(at - MARGIN, 0) if at > end else start + STRIDE
        while True:
            yield start
            end = start + WINDOW
            if at + MARGIN <= end or end >= len(text):
                break
            start += STRIDE


def _tags(text: str, start: int, spans: list[Span]) -> np.ndarray:
    """0 outside; per kind one tag for a span's first character and one for the rest."""
    tags = np.zeros(WINDOW, int)
    for kind, begin, end in spans:
        if begin < start + WINDOW and end > start:
            tag = 1 + 2 * KINDS.index(kind)
            tags[max(begin - start, 0):max(end - start, 0)] = tag + 1
            if begin >= start:
                tags[begin - start] = tag
    return tags


def _shown(text: str) -> Iterator[tuple[str, int]]:
    """What a text can teach: each span's kind and start, and the first digit or "@" that
    is in none, as ``""``."""
    spans = pattern_spans(text)
    yield from ((kind, start) for kind, start, _ in spans)
    covered = sorted((start, end) for _, start, end in spans)
    at, number = _TRIGGER.search(text), 0
    while at:
        while number < len(covered) and covered[number][1] <= at.start():
            number += 1
        if number == len(covered) or at.start() < covered[number][0]:
            yield "", at.start()
            return
        at = _TRIGGER.search(text, covered[number][1])


def training_parts(docs: DataFrame) -> list[tuple[str, str]]:
    """Kinds and parts of texts that show them, drawn by hash from all texts: up to
    ``TRAINING_PARTS`` different ones of each kind, whatever the order of the rows."""
    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, dict[int, str]] = {kind: {} for kind in ["", *KINDS]}
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                for kind, start in _shown(text):
                    begin = max(start - BEFORE, 0)
                    part = text[begin:begin + PART]
                    place = hashlib.blake2b(part.encode(), digest_size=8).digest()
                    least[kind][int.from_bytes(place, signed=True)] = part
                    if len(least[kind]) > 2 * TRAINING_PARTS:
                        least[kind] = dict(sorted(least[kind].items())[:TRAINING_PARTS])
        rows = [(kind, *part) for kind, parts in least.items() for part in sorted(parts.items())[:TRAINING_PARTS]]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("kind", "place", "text"), row)) for row in rows],
            pa.schema([("kind", pa.string()), ("place", pa.int64()), ("text", pa.string())]))

    parts = docs.select("text").where("text rlike '[0-9@]'").mapInArrow(drawn, "kind string, place long, text string")
    order = F.row_number().over(Window.partitionBy("kind").orderBy("place"))
    parts = parts.dropDuplicates(["kind", "place"]).withColumn("number", order).where(F.col("number") <= TRAINING_PARTS)
    return [(r.kind, r.text) for r in sorted(parts.collect(), key=lambda r: (r.number, r.kind))]


def train(docs: DataFrame) -> Tagger | None:
    """A tagger for a corpus, from parts of its texts that show every kind in turn; None
    where no text has a span."""
    codes, tags = [], []
    for _, text in training_parts(docs):
        spans = pattern_spans(text)
        variants = [(text, spans)]
        for kind, begin, end in spans:
            if kind == "phone" and " " in text[begin:end]:  # the same number without its country code
                cut = text.index(" ", begin) + 1
                shift = cut - begin
                variants.append((text[:begin] + text[cut:], [
                    (k, a - shift * (a > begin), b - shift * (b > begin)) for k, a, b in spans]))
        for text, spans in variants:
            for start in _windows(text):
                codes.append(symbols(text[start:start + WINDOW], WINDOW))
                tags.append(_tags(text, start, spans))
        if len(codes) >= TRAINING_WINDOWS:
            break
    if not any(t.any() for t in tags):
        return None
    return train_tagger(np.array(codes), np.array(tags), 1 + 2 * len(KINDS))


def reconcile(spans: list[tuple[float, str, int, int]]) -> list[Span]:
    """The spans of all windows that overlap nowhere and score most together."""
    spans = sorted({(end, start, kind, score) for score, kind, start, end in spans})
    ends, best = [s[0] for s in spans], [(0.0, None, 0)]
    for number, (end, start, kind, score) in enumerate(spans):
        before = bisect_right(ends, start, hi=number)
        best.append(max((best[number][0], None, number),
                        (best[before][0] + score, (kind, start, end), before),
                        key=lambda choice: choice[0]))
    chosen, at = [], len(spans)
    while at:
        _, span, at = best[at]
        if span:
            chosen.append(span)
    return chosen[::-1]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    places = [(row, start) for row, text in enumerate(texts) for start in _windows(text)]
    found: list[list[tuple[float, str, int, int]]] = [[] for _ in texts]
    for first in range(0, len(places), BATCH_WINDOWS):
        part = places[first:first + BATCH_WINDOWS]
        scores = tagger.emissions(np.array(
            [symbols(texts[row][start:start + WINDOW], WINDOW) for row, start in part]))
        tags = tagger.decode(scores)
        for number in np.flatnonzero(tags.any(1)):
            (row, start), line = part[number], tags[number].tolist()
            begin = None
            for at, tag in enumerate([*line, 0]):
                if begin is not None and tag != line[begin] + 1:
                    gain = scores[np.arange(begin, at), number, line[begin:at]] - scores[begin:at, number, 0]
                    kind = KINDS[(line[begin] - 1) // 2]
                    if gain.sum() > 0:
                        found[row].append((float(gain.sum()), kind, start + begin, start + at))
                    begin = None
                if begin is None and tag % 2:
                    begin = at
    return [reconcile(spans) for spans in found]


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the pattern spans, and those with the tagger's. The tagger adds only whole
    spans that overlap none of the patterns' and pass the kind's check."""
    results = []
    for text, more in zip(texts, tagged_spans(texts, tagger) if tagger else [[] for _ in texts]):
        base = pattern_spans(text)
        added = []
        for kind, start, end in more:
            whole = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
            form = kind not in _FORMS or _FORMS[kind].fullmatch(text, start, end)
            if (whole and form and _valid(kind, text[start:end])
                    and all(e <= start or end <= s for _, s, e in base)):
                added.append((kind, start, end))
        results.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return results


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Per document: doc_id, counts of the pattern spans by kind, their checksum, and all
    spans. Null and empty texts have none."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = all_spans([t or "" for t in batch.column("text").to_pylist()], tagger)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64())
                      for k in KINDS]
            yield pa.record_batch([
                batch.column("doc_id"), *counts,
                pa.array([hashlib.sha256(joined(b).encode()).hexdigest() for b, _ in found], pa.string()),
                pa.array([joined(spans) for _, spans in found], pa.string())], names)

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
              "base_sha256 string, spans string")


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``; null stays null."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            found = all_spans([t or "" for t in texts], tagger)
            texts = [t and mask_text(t, spans) for t, (_, spans) in zip(texts, found)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(rows, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    docs = documents(spark, tables_dir)
    return find_personal_data(docs, train(docs))
