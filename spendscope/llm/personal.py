"""Personal data in texts, by weak supervision.

Four patterns with checks (e-mail and IP addresses, card and phone numbers) give
spans that always count. Further candidates (names, account numbers, numbers
near the four patterns' form, credentials) are judged by labelers that may be
wrong: a format, a list of words, and the words around the span each vote or
abstain. Expectation-maximisation over the counts of all vote patterns of a
corpus estimates how reliable each labeler is, and a logistic classifier fitted
to the resulting probabilities decides on every candidate.

Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column, other_columns

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("name", "account", "number", "credential")
KINDS = BASE_KINDS + MORE_KINDS
LABELERS = ("format", "word list", "context")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, as the whole run would have matched or failed before.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANY_DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Latin letters with all their accents, also where an accent is a character of its own.
LATIN = [chr(c) for c in (*range(0x250), *range(0x1E00, 0x1F00))]
UPPER, LOWER = "".join(filter(str.isupper, LATIN)), "".join(filter(str.islower, LATIN)) + "\u0300-\u036f"
TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herrn?|Frau|Mme|Monsieur|Madame|Señora?|Sra?)"
NAME_WORD = rf"(?!{TITLE}(?!\w))(?:[{UPPER}]['’])?[{UPPER}][{LOWER}]++(?:['’-]?[{UPPER}][{LOWER}]++)*+(?!\w)"
# A whole run of capitalised words. A title before it is no part of the name (the group), but one word is enough then.
NAME = re.compile(rf"(?=[{UPPER}])(?<!\w)(?:(?:{TITLE} )++({NAME_WORD}(?: {NAME_WORD})*+)|{NAME_WORD}(?: {NAME_WORD})++)")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
NUMBER = re.compile(r"(?<!\w)[0-9]{3}[0-9 -]{4,20}[0-9](?!\w)")
CREDENTIAL = re.compile(r"(?<![\w+/-])(?=[\w+/-]{0,60}[0-9])[A-Za-z0-9_+/-]{20,}(?![\w+/-])")

# Given names that are common in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    "Anna Anne Antonio Carlos Carmen Charles Christine Claire Claudia Daniel David Elena Elizabeth Emma Eva Francisco Hans"
    " Isabel James Jan Jean Jennifer Johann John José Juan Julia Karl Laura Linda Lucas Luis Manuel Maria María Marie Mark"
    " Martin Mary Michael Miguel Monika Nicolas Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sarah Sofia Sophie"
    " Stefan Susan Thomas Ursula William Wolfgang".split()
)
# Words that stand before personal data of each kind.
CONTEXT = {
    "name": re.compile(r"(?:\b(?:mrs?|ms|dr|prof|herrn?|frau|mme|monsieur|madame|señora?|sr|sra)\.?|\b(?:name|nom|nombre)\s*(?:is|:))\s*$", re.I),
    "account": re.compile(r"\b(?:iban|account|konto|compte|cuenta)\b\W{0,12}$", re.I),
    "number": re.compile(r"\b(?:card|phone|tel|call|fax|mobile|ssn|passport|karte|telefon|carte|téléphone|tarjeta|teléfono)\b\W{0,12}$", re.I),
    "credential": re.compile(r"\b(?:token|secret|passw(?:or)?d|api[ _-]?key|access[ _-]?key|bearer)\b\W{0,6}$", re.I),
}
CONTEXT_CHARS = 30

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
            at = text.find("@", free)
        else:
            at = text.find("@", at + 1)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The spans of the four checked patterns, by start and kind."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if ANY_DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups())]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = NOT_DIGIT.sub("", m[0])
                if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _valid_account(text: str) -> bool:
    """The check digits of an international bank account number."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _votes(kind: str, found: str) -> tuple[bool, bool]:
    """What the format and the word list say of a candidate."""
    if kind == "name":
        return len(found) <= 40, any(w in GIVEN_NAMES for w in found.replace("-", " ").split())
    if kind == "account":
        return _valid_account(found), False
    if kind == "number":
        return len(NOT_DIGIT.sub("", found)) in (9, 10, 11, 15, 16), False
    return sum(map(str.isdigit, found)) >= 4 and len(set(found)) >= 10, False


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Spans outside ``taken`` that may be personal data, each with its pattern: the kind, then one vote per labeler."""
    covered = sorted((s, e) for s, _, e in taken)
    patterns = [("name", NAME)]
    if ANY_DIGIT.search(text):
        patterns += [("account", ACCOUNT), ("number", NUMBER), ("credential", CREDENTIAL)]
    for kind, pattern in patterns:
        at = 0
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex or 0)
            while at < len(covered) and covered[at][1] <= start:
                at += 1
            if at < len(covered) and covered[at][0] < end:
                continue
            shape, listed = _votes(kind, text[start:end])
            near = CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS) : start]) is not None
            yield (start, KINDS.index(kind), end), (MORE_KINDS.index(kind), int(shape), int(listed), int(near))


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier and the estimated reliability of the labelers."""

    weights: np.ndarray
    reliability: dict[str, tuple[float, float]]  # labeler: how often it votes on personal data, and on other spans

    def accepts(self, pattern: tuple[int, ...]) -> bool:
        return float(_features([pattern])[0] @ self.weights) > 0


def _features(patterns: list[tuple[int, ...]]) -> np.ndarray:
    """One column per kind, then one per labeler."""
    rows = np.array(patterns, float).reshape(-1, 1 + len(LABELERS))
    return np.concatenate([rows[:, :1] == np.arange(len(MORE_KINDS)), rows[:, 1:]], axis=1).astype(float)


def estimate(counts: dict[tuple[int, ...], int], rounds: int = 50) -> SpanModel:
    """Reliabilities by expectation-maximisation over the vote patterns, and a classifier fitted to the result.

    The start says what the labelers are made for: each votes on most personal data and on
    little else. A few pseudo-counts hold that view where a corpus has no or few candidates.
    """
    start = np.array([[0.8, 0.3], [0.4, 0.01], [0.7, 0.01]])
    patterns = [(k, a, b, c) for k in range(len(MORE_KINDS)) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    n = np.array([counts.get(p, 0) for p in patterns], float)
    votes = np.array(patterns)[:, 1:].astype(float)
    kinds = np.array(patterns)[:, 0]
    rates, prior, pseudo = start.copy(), np.full(len(MORE_KINDS), 0.1), 20.0
    for _ in range(rounds):
        like = [np.where(votes, rates[:, y], 1 - rates[:, y]).prod(axis=1) for y in (0, 1)]
        p = prior[kinds] * like[0] / (prior[kinds] * like[0] + (1 - prior[kinds]) * like[1])
        for y, weight in enumerate((n * p, n * (1 - p))):
            rates[:, y] = (weight @ votes + pseudo * start[:, y]) / (weight.sum() + pseudo)
        prior = np.array([((n * p)[kinds == k].sum() + 0.1 * pseudo) / (n[kinds == k].sum() + pseudo) for k in range(len(MORE_KINDS))])
    # Every pattern counts a little, so that unseen ones are judged as well.
    x, w = _features(patterns), np.log1p(n) + 1
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        q = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (w * q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (w * (p - q)) - 0.1 * weights)
    return SpanModel(weights, {name: (float(a), float(b)) for name, (a, b) in zip(LABELERS, rates, strict=True)})


def train(docs: DataFrame, text: str = "text") -> SpanModel:
    """A model from the vote patterns of all candidates in all texts; tasks count patterns, of which there are 32."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch.column(0):
                if value := t.as_py():
                    seen.update(pattern for _, pattern in candidates(value, base_spans(value)))
        yield pa.RecordBatch.from_arrays([pa.array(map(list, seen), pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], ["pattern", "n"])

    found = docs.select(column(text)).mapInArrow(counted, "pattern array<int>, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    return estimate({tuple(r["pattern"]): r["n"] for r in found.collect()})


def find(text: str, accepted: frozenset[tuple[int, ...]]) -> list[Span]:
    """All spans of a text, by start and kind: the checked patterns and the accepted candidates."""
    base = base_spans(text)
    return sorted(base + [span for span, pattern in candidates(text, base) if pattern in accepted])


def _accepted(model: SpanModel) -> frozenset[tuple[int, ...]]:
    return frozenset(p for k in range(len(MORE_KINDS)) for a in (0, 1) for b in (0, 1) for c in (0, 1) if model.accepts(p := (k, a, b, c)))


def add_spans(docs: DataFrame, model: SpanModel, text: str = "text", out: str = "spans") -> DataFrame:
    """Add ``out``: the personal data in the whole text, as an array of (kind, start, end) by start and kind.

    NULL and empty texts have none. All rows are kept; an input column called ``out`` gives way.
    """
    accepted = _accepted(model)
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[(KINDS[kind], start, end) for start, kind, end in find(t.as_py() or "", accepted)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return docs.select(*other_columns(docs, [out]), spans(column(text)).alias(out))


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in brackets; overlapping spans become one. NULL stays NULL."""
    accepted = _accepted(model)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([_redacted(t.as_py(), accepted) for t in texts], pa.string())

    return docs.withColumn(text, redacted(column(text)))


def _redacted(text: str | None, accepted: frozenset[tuple[int, ...]]) -> str | None:
    parts, at = [], 0
    for start, kind, end in find(text or "", accepted):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text
