"""Secrets in texts: known forms, and literals that end up under a sensitive name.

Patterns find assignments to secret-like words, access keys and long hex strings. Texts
with assignments are also lexed as source or configuration into pairs of a name and the
literals or names assigned to it. Constants are followed from name to name, and a literal
counts as a secret by how sensitive the names are that it reaches. Offsets count code
points.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskspark.llm.tables import documents

KINDS = ["assign", "access", "hex", "literal"]
LEAST_SCORE = 0.5
LEAST_LITERAL = 8

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

_STATEMENT = re.compile(
    r"""(?<![\w.$-])(?P<quote>["']?)(?P<name>[A-Za-z_$][\w.$-]{0,99})(?P=quote)[ \t]*(?::=|=>|[:=])(?!=)[ \t]*""")
_TERM = re.compile(
    r"""(?P<quote>["'`])(?P<literal>(?:(?!(?P=quote))[^\\\n]|\\.)*)(?P=quote)"""
    r"""|\$?\{?(?P<name>[A-Za-z_$][\w.$]*)\}?(?![\w.$+/=!@#%^&*~-])|(?P<bare>[^\s"'`,;(){}\[\]]+)""")
_PLUS = re.compile(r"[ \t]*\+[ \t]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

#: Values that are as a whole a path of word-like parts, an address without a password, a
#: placeholder or masked.
_HARMLESS = re.compile(
    r"(?:~|\.{1,2})?(?:/\.?(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}|[A-Za-z])\d{0,3}"
    r"(?:[._ -](?:(?:[A-Z]?[a-z]+|[A-Z]+)\d{0,3}|\d+))*)+/?"
    r"|\.[a-z]+(?:[._-][a-z]+)*"
    r"|[A-Za-z][A-Za-z0-9+.-]*://[^\s@]*"
    r"|\$?\{[^{}]*\}|\{\{[^{}]*\}\}|\$\([^()]*\)|<[^<>]*>|%\w+%|%\(\w+\)s"
    r"|\$(?:[A-Za-z_]+|[A-Z][A-Z0-9]*(?:_[A-Z0-9]+)+)"
    r"|.{0,4}\*{3,}.{0,4}")

#: How much a part of a name says that its value is a secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "token": 0.8, "auth": 0.6, "private": 0.5, "access": 0.4,
    "signing": 0.5, "encryption": 0.5, "api": 0.4, "key": 0.4,
    "public": -0.8, "name": -0.6, "id": -0.5, "url": -0.6, "path": -0.6, "file": -0.6, "length": -0.8,
    "type": -0.6, "count": -0.8, "field": -0.5, "expiry": -0.8, "hint": -0.6,
    "label": -0.8, "prompt": -0.8, "message": -0.8, "error": -0.8, "placeholder": -0.8, "help": -0.8}

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """The spans in known form, by start and then kind: leftmost matches of each kind that
    don't overlap, without those that are too short."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1, by its parts."""
    parts = [part.lower() for part in _NAME_PART.findall(name.rpartition(".")[2])]
    return min(max(sum(_SENSITIVE.get(part, 0.0) for part in parts), 0.0), 1.0)


def literal_score(value: str, quoted: bool) -> float:
    """How much a literal looks like a secret and not like a word, path or placeholder."""
    if len(value) < LEAST_LITERAL or not value.strip() or _HARMLESS.fullmatch(value):
        return 0.0
    kinds = sum(bool(re.search(k, value)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    varied = min(len(set(value)) / LEAST_LITERAL, 1.0)
    return varied * (1.0 if kinds > 2 or kinds == 2 and re.search("[0-9]", value)
                     else 0.6 if quoted else 0.0)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int, bool]], dict[str, int]]]:
    """Each assignment's name, the places of its literals (and whether they are quoted), and
    the names in its value with their places."""
    for statement in _STATEMENT.finditer(text):
        at, literals, names = statement.end(), [], {}
        while term := _TERM.match(text, at):
            if term["name"]:
                names[term["name"]] = term.start("name")
            else:
                quoted = term["literal"] is not None
                literals.append((*term.span("literal" if quoted else "bare"), quoted))
            plus = _PLUS.match(text, term.end())
            if not plus:
                break
            at = plus.end()
        yield statement["name"], literals, names


def literal_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or over constants."""
    if "=" not in text and ":" not in text:
        return []
    stated = list(assignments(text))
    known = {name for name, _, _ in stated}
    for _, literals, names in stated:  # a word that nothing defines stands for itself
        literals += [(at, at + len(n), False) for n, at in names.items() if n not in known]
    reaches: dict[str, float] = {}
    sources: dict[str, set[str]] = {}
    for name, _, names in stated:
        reaches[name] = name_score(name)
        sources.setdefault(name, set()).update(names)
    queue = [name for name, score in reaches.items() if score >= LEAST_SCORE]
    while queue:  # a constant is as sensitive as what it is assigned to
        name = queue.pop()
        for source in sources.get(name, ()):
            if source in reaches and reaches[source] < reaches[name]:
                reaches[source] = reaches[name]
                queue.append(source)
    return [("literal", start, end) for name, literals, _ in stated for start, end, quoted in literals
            if reaches[name] * literal_score(text[start:end], quoted) >= LEAST_SCORE]


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those with the literals that overlap none of them."""
    base = pattern_spans(text)
    more = [s for s in literal_spans(text) if all(e <= s[1] or s[2] <= b for _, b, e in base)]
    return base, sorted({*base, *more}, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of the pattern spans by kind, their checksum, and all
    spans. Null and empty texts have none."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t or "") for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64())
                      for k in KINDS[:3]]
            yield pa.record_batch([
                batch.column("doc_id"), *counts,
                pa.array([hashlib.sha256(_joined(b).encode()).hexdigest() for b, _ in found], pa.string()),
                pa.array([_joined(spans) for _, spans in found], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(documents(spark, tables_dir))
