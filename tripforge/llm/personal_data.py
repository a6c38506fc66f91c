"""Finds and redacts personal data: fixed formats first, then candidates that boosted trees accept.

Mail addresses, IP addresses, payment cards and phone numbers in their usual
formats are always found. Generous patterns propose further, overlapping spans,
such as addresses written with "(at)" or numbers without a country code. Trees
trained on the corpus score each by its format and context; a span is accepted
from the score on that kept the wanted precision on held-out candidates.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.boosting import BoostedTrees, feature_matrix
from tripforge.llm.storage import written
from tripforge.llm.text import documents, row_key
from tripforge.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Share of accepted candidates that must be right on the held-out quarter.
PRECISION = 0.98
#: Steps of the scores at which a threshold can lie.
LEVELS = 10_000
CONTEXT = 24

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Generous patterns; each has an upper length, so a long run of digits costs no more than a short one.
_CANDIDATES = {
    "email": re.compile(r"[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![\w.])\d{1,3}(?:(?:\.|\[\.\]| \. )\d{1,3}){3}(?![\w.])"),
    "card": re.compile(r"(?<![\w])\d(?:[ .-]?\d){12,18}(?!\w)"),
    "phone": re.compile(r"(?<![\w])(?:\+|00|\()?\d(?:[ ()./-]{0,2}\d){6,14}(?!\w)"),
}
_CLUES = re.compile(r"mail|contact|phone|tel|call|fax|mobile|card|visa|address|server|host", re.IGNORECASE)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Local part, @ and a dotted domain, leftmost first; looks outward from each @, so long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, done := domain.end())
        at = text.find("@", max(at + 1, done))


def fixed_formats(text: str) -> list[Span]:
    """Spans in the usual formats, by kind and then by start; the kinds may overlap."""
    spans = list(_emails(text))
    if not re.search("[0-9]", text):
        return spans
    spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(Span("phone", *m.span()))
    return spans


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data, also where spans overlap."""
    kinds = [kind for kind, needed in (("email", "@|at[)\\]]"), ("ip", "[0-9]"), ("card", "[0-9]"), ("phone", "[0-9]")) if re.search(needed, text)]
    return [Span(kind, *m.span()) for kind in kinds for m in _CANDIDATES[kind].finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a span, as numbers."""
    inner, before, after = text[span.start:span.end], text[max(0, span.start - CONTEXT):span.start], text[span.end:span.end + CONTEXT]
    digits = re.sub("[^0-9]", "", inner)
    groups = re.findall("[0-9]+", inner)
    return [
        KINDS.index(span.kind), len(inner), len(digits), len(groups), max(map(len, groups), default=0), len(set(digits)),
        sum(c.isalpha() for c in inner), inner.count("."), inner.count(" "), inner.count("-"), inner[0] in "+(", "@" in inner,
        "at" in inner.lower(), float(bool(digits) and _luhn(digits)), max((min(int(g[:9]), 999) for g in groups), default=0),
        bool(_CLUES.search(before)), sum(c.isdigit() for c in before + after), before[-1:].isspace(), after[:1].isspace(),
    ]


def _rewritten(kind: str, value: str) -> list[str]:
    """Other ways in which people write a found value."""
    if kind == "email":
        return [value.replace("@", " (at) "), value.replace("@", "[at]").replace(".", "[dot]")]
    if kind == "ip":
        return [value.replace(".", "[.]")]
    if kind == "phone":
        return [re.sub(r"^\+", "00", value), re.sub("[ ().-]+", "-", value.lstrip("+"))]
    return [".".join(value[i:i + 4] for i in range(0, len(value), 4))]


class Taken:
    """Stretches of a text that are taken, in order, so that a span is compared with only one of them."""

    def __init__(self, spans: list[Span]):
        self._starts: list[int] = []
        self._ends: list[int] = []
        for span in sorted(spans, key=lambda span: span.start):
            if self._ends and span.start < self._ends[-1]:
                self._ends[-1] = max(self._ends[-1], span.end)
            else:
                self._starts.append(span.start)
                self._ends.append(span.end)

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self._starts, span.end)
        return before > 0 and self._ends[before - 1] > span.start

    def add(self, span: Span) -> None:
        """Take a span that overlaps no other."""
        at = bisect_left(self._starts, span.start)
        self._starts.insert(at, span.start)
        self._ends.insert(at, span.end)


def beside(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of `spans` that overlap none of the others."""
    taken = Taken(others)
    return [span for span in spans if not taken.overlaps(span)]


class Detector(NamedTuple):
    """Trees and, for each kind, the least score that is accepted; without training no candidate is."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def added(self, text: str, fixed: list[Span]) -> list[Span]:
        """Accepted candidates beside the fixed ones; of overlapping candidates the best stays."""
        free = beside(candidates(text), fixed)
        if not free or self.trees is None:
            return []
        scores = self.trees.scores(np.array([features(text, span) for span in free], float))
        chosen, taken = [], Taken([])
        for score, span in sorted(zip(scores, free), key=lambda pair: (-pair[0], pair[1])):
            if score >= self.thresholds[span.kind] and not taken.overlaps(span):
                chosen.append(span)
                taken.add(span)
        return chosen


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of all examples in the documents, counted by value and by whether they are held out."""
    for batch in batches:
        counts, positive = Counter(), Counter()
        for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text").to_pylist()):
            fixed = fixed_formats(text)
            for span in fixed:
                for value in [text[span.start:span.end], *_rewritten(span.kind, text[span.start:span.end])]:
                    changed = text[max(0, span.start - CONTEXT):span.start] + value + text[span.end:span.end + CONTEXT]
                    start = min(span.start, CONTEXT)
                    example = (key % 4 == 0, np.array(features(changed, Span(span.kind, start, start + len(value))), np.int32).tobytes())
                    counts[example] += 1
                    positive[example] += 1
            # After a word such as "phone", a number without a country code may well be one: it teaches neither answer.
            for span in beside(candidates(text), fixed):
                if not _CLUES.search(text[max(0, span.start - CONTEXT):span.start]):
                    counts[key % 4 == 0, np.array(features(text, span), np.int32).tobytes()] += 1
        yield pa.RecordBatch.from_arrays([
            pa.array([held_out for held_out, _ in counts], pa.bool_()), pa.array([values for _, values in counts], pa.binary()),
            pa.array([positive[example] for example in counts], pa.int64()), pa.array(counts.values(), pa.int64()),
        ], names=["held_out", "features", "positive", "n"])


def _thresholds(held_out: DataFrame, trees: BoostedTrees) -> dict[str, float]:
    """For each kind the least score from which on enough of the held-out examples are right."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = feature_matrix(batch)
                levels = np.floor(trees.scores(matrix) * LEVELS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(matrix[:, 0]), pa.array(levels), batch.column("positive"), batch.column("n")], names=["kind", "level", "positive", "n"])

    scored = held_out.mapInArrow(score, "kind int, level int, positive long, n long")
    levels = scored.groupBy("kind", "level").agg(F.sum("positive").alias("positive"), F.sum("n").alias("n")).toPandas().sort_values("level", ascending=False)
    thresholds = {}
    for i, kind in enumerate(KINDS):
        own = levels[levels["kind"] == i]
        good = np.flatnonzero(own["positive"].cumsum() >= PRECISION * own["n"].cumsum())
        thresholds[kind] = max(0.5, float(own["level"].iloc[good[-1]]) / LEVELS) if len(good) else 2.0
    return thresholds


def train_detector(docs: DataFrame) -> Detector:
    """Fit trees to values in fixed formats, also rewritten, against the other candidates of all documents.

    A quarter of the documents is held out, and sets the thresholds.
    """
    ship_package(docs.sparkSession)
    keyed = docs.where(F.col("text").rlike("[0-9@]")).select(row_key().alias("row_key"), "text")
    counted = keyed.mapInArrow(_examples, "held_out boolean, features binary, positive long, n long")
    examples = written(counted.groupBy("held_out", "features").agg(F.sum("positive").alias("positive"), F.sum("n").alias("n")))
    training = examples.where("not held_out")
    if training.where("positive > 0").isEmpty() or training.where("positive < n").isEmpty():
        return Detector(None, {})
    trees = BoostedTrees(training)
    return Detector(trees, _thresholds(examples.where("held_out"), trees))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start)))


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Spans of every row: counts by kind and a digest of the fixed formats, and all spans as text.

    Positions are code points, ends exclusive. A null text has no span.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column("text").to_pylist():
                fixed = fixed_formats(text or "")
                counts.append([sum(span.kind == kind for span in fixed) for kind in KINDS])
                digests.append(hashlib.sha256(_joined(fixed).encode()).hexdigest())
                spans.append(_joined(fixed + shared.value.added(text or "", fixed)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *[pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))], pa.array(digests, pa.string()), pa.array(spans, pa.string()),
            ], names=["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    counted = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, {counted}, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """`text` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += [text[at:span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, detector: Detector) -> DataFrame:
    """`docs` with personal data in `text` redacted and all other columns as they were."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def clean(texts: pd.Series) -> pd.Series:
        def one(text):
            fixed = fixed_formats(text)
            return redact(text, fixed + shared.value.added(text, fixed))

        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return find_personal_data(docs, train_detector(docs))
