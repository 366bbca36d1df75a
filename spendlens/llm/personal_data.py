"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks (:func:`strict_spans`) are always reported.  Wider
patterns propose further candidates, such as addresses spelled out or phone
numbers without a country code.  Boosted trees judge these by format and context,
and a threshold calibrated on documents they were not fitted on decides which are added.

The trees learn from the strict patterns: checked spans rewritten in a wider format
(:func:`in_wide_form`) are positive examples and candidates that fail a check
(:func:`fails_check`) negative ones.  Other candidates have no part in the fit, as
nothing tells what they are.  Nothing in the features repeats the check itself.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import checkpointed, ship_package

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
_STEPS = 1000  # the threshold is a multiple of one over this
_CONTEXT = 24

Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the first digit of a run, and runs are never given back.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_WIDE = (
    (0, re.compile(r"\b[\w.+-]{1,64} ?(?:@|[\[(]at[\])]) ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64}){1,8}")),
    (1, re.compile(r"\b[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}\b")),
    (2, re.compile(r"\b[0-9](?:[ .-]?[0-9]){12,18}\b")),
    (3, re.compile(r"(?<![\w.])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,5}){2,4}\b")),
)
_CUES = (
    re.compile(r"mail|contact|write", re.I),
    re.compile(r"\bip\b|host|server|address", re.I),
    re.compile(r"card|visa|account|iban", re.I),
    re.compile(r"tel|phone|call|fax|mobil", re.I),
    re.compile(r"version|licen[cs]e|release|token|key|isbn", re.I),
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Found from each @, as looking for the part before it first would try every word.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _small(number: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = number.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """Spans that match a strict pattern and pass its check, by start and kind.

    Matches of one kind never overlap; a match that fails its check is skipped whole.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(_small(part) for part in m.group().split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m.group())) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Everything that may be personal data, overlaps included."""
    if "@" not in text and not _DIGIT.search(text) and "at)" not in text and "at]" not in text:
        return []
    return sorted((m.start(), kind, m.end()) for kind, pattern in _WIDE for m in pattern.finditer(text))


_COUNTRY = re.compile(r"\+(?:[0-9]{1,3}[ .-]+|[0-9]{1,2})")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([ ./-]?)[01][0-9]\1[0-3][0-9]|[0-3]?[0-9]([ ./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}")
_SPELLED = ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."), ("(at)", "."), (" [at] ", " [dot] "))


def fails_check(text: str, span: Span) -> bool:
    """Whether a candidate surely is not what its kind says."""
    start, kind, end = span
    own = text[start:end]
    digits = "".join(_DIGIT.findall(own))
    if kind == 0:
        return not re.search(r"[^\W\d_]{2,}$", own)
    if kind == 1:
        return not all(_small(part) for part in re.findall("[0-9]+", own))
    if kind == 2:
        return not (14 <= len(digits) <= 19 and luhn(digits))
    return not 7 <= len(digits) <= 15 or bool(_DATE.fullmatch(own) or _IP.fullmatch(own))


def in_wide_form(text: str, strict: list[Span]) -> tuple[str, list[Span]]:
    """The text with its e-mail addresses spelled out and its phone numbers without
    country code, and where these now are."""
    parts, spans, at, size = [], [], 0, 0
    for start, kind, end in strict:
        if kind not in (0, 3) or start < at:
            continue
        own = text[start:end]
        if kind == 0:
            sign, dot = _SPELLED[start % len(_SPELLED)]
            local, _, domain = own.partition("@")
            own = local + sign + domain.replace(".", dot)
        else:
            own = _COUNTRY.sub("", own, count=1)
        size += start - at
        parts += [text[at:start], own]
        spans.append((size, kind, size + len(own)))
        size, at = size + len(own), end
    return "".join([*parts, text[at:]]), spans


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(0, start - _CONTEXT) : start], text[end : end + _CONTEXT]
    digits = len(_DIGIT.findall(own))
    return [
        kind,
        len(own),
        digits,
        digits / len(own),
        own.count("."),
        own.count(" "),
        own.count("-") + own.count("/"),
        own.count("("),
        own.count("@"),
        own[0] == "0",
        before[-1:] == "+",
        before[-1:].isalnum(),
        after[:1].isalnum(),
        len(_DIGIT.findall(before + after)),
        *[bool(cue.search(before)) for cue in _CUES],
    ]


@dataclass
class BoostedTrees:
    """Trees of two levels: three conditions and four leaves each."""

    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def logit(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.start)
        for columns, cuts, leaves in self.trees:
            right = rows[:, columns[0]] > cuts[0]
            second = np.where(right, rows[:, columns[2]] > cuts[2], rows[:, columns[1]] > cuts[1])
            out += leaves[2 * right + second]
        return out


def fit_trees(examples: DataFrame, trees: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Gradient boosting of the logistic loss on all rows of ``examples``: ``truth``,
    the numbers ``x`` and the weight ``n``."""
    # MLlib looks for conditions in as many rows as the square of the bins, or 10,000.
    bins = max(32, math.isqrt(examples.count()) + 1)
    rows = examples.select(F.col("truth").cast("double").alias("label"), array_to_vector("x").alias("features"), F.col("n").cast("double").alias("n"))
    model = GBTClassifier(weightCol="n", maxIter=trees, maxDepth=2, maxBins=bins, stepSize=rate, seed=13).fit(rows)
    # The classifier's sum of trees is half the logit.
    return BoostedTrees(0.0, [_two_levels(tree, 2 * weight) for tree, weight in zip(model.trees, model.treeWeights)])


def _two_levels(tree: DecisionTreeRegressionModel, weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A fitted tree with three conditions and four leaves; where it has fewer, none passes the condition."""
    def parts(node):
        if node.subtreeDepth() == 0:
            return 0, np.inf, node, node
        return node.split().featureIndex(), node.split().threshold(), node.leftChild(), node.rightChild()

    top = parts(tree._call_java("rootNode"))
    left, right = parts(top[2]), parts(top[3])
    conditions = (top, left, right)
    leaves = [leaf.prediction() * weight for leaf in (*left[2:], *right[2:])]
    return np.array([c[0] for c in conditions]), np.array([c[1] for c in conditions]), np.array(leaves)


class Taken:
    """Spans by their start, to tell in logarithmic time whether another one overlaps them."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [start for start, _, _ in spans]
        self.reach = list(accumulate((end for _, _, end in spans), max))  # the furthest end so far

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.reach[before - 1] > span[0]

    def add(self, span: Span) -> None:
        """Takes a span that overlaps none, where none overlap each other."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.reach.insert(at, span[2])


@dataclass
class SpanModel:
    trees: BoostedTrees
    threshold: float  # of the logit

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """Candidates above the threshold that fail no check and overlap no strict span nor a better candidate."""
        taken = Taken(strict)
        free = [c for c in candidates(text) if not taken.overlaps(c) and not fails_check(text, c)]
        if not free:
            return []
        logits = self.trees.logit(np.array([describe(text, c) for c in free], dtype=float))
        kept: list[Span] = []
        better = Taken([])
        for i in np.argsort(-logits, kind="stable"):
            if logits[i] >= self.threshold and not better.overlaps(free[i]):
                better.add(free[i])
                kept.append(free[i])
        return kept


def calibrated_threshold(logits: np.ndarray, right: np.ndarray, total: np.ndarray, precision: float = PRECISION) -> float:
    """The lowest threshold from which on candidates have the wanted precision; infinite if none has.

    ``logits`` are distinct, with the number of candidates and how many of them are right.
    """
    order = np.argsort(-logits)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.cumsum(total[order]))
    return float(logits[order][good[-1]]) if len(good) else float("inf")


def fit_span_model(docs: DataFrame) -> SpanModel | None:
    """Fits both trees and threshold on the candidates of all documents with an id.

    For the threshold, either half of the documents is judged by trees fitted on the
    other half.  Candidates that look alike are counted, and the trees are fitted on the counts.
    """
    ship_package(docs.sparkSession)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd, truth, rows = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = candidates(text or "")
                strict = strict_spans(text) if found else []
                wide, rewritten = in_wide_form(text or "", strict)
                own = [Taken([r for r in rewritten if r[1] == kind]) for kind in range(len(KINDS))]
                right = [c for c in candidates(wide) if own[c[1]].overlaps(c)] if rewritten else []
                taken = Taken(strict)
                wrong = [c for c in found if not taken.overlaps(c) and fails_check(text, c)]
                for source, spans, label in ((wide, right, True), (text, wrong, False)):
                    for span in spans:
                        odd.append(doc.bit_count() % 2 == 1)  # halves the usual runs of ids, also even ones
                        truth.append(label)
                        rows.append([float(x) for x in describe(source, span)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(odd, pa.bool_()), pa.array(truth, pa.bool_()), pa.array(rows, pa.list_(pa.float64()))], ["odd", "truth", "x"]
            )

    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    found = texts.mapInArrow(examples, "odd boolean, truth boolean, x array<double>")
    # Sorted, so that the same documents always give the same trees.
    found = checkpointed(found.groupBy("odd", "truth", "x").agg(F.count("*").alias("n")).sortWithinPartitions("odd", "truth", "x"))
    if found.select("odd", "truth").distinct().count() < 4:
        return None  # both halves need examples of either kind

    def judged(rows: DataFrame, trees: BoostedTrees) -> DataFrame:
        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    logits = trees.logit(np.array(batch.column(0).to_pylist()))
                    steps = pa.array(np.floor(logits * _STEPS).astype(np.int64))
                    yield pa.RecordBatch.from_arrays([steps, batch.column(1), batch.column(2)], ["step", "truth", "n"])

        return rows.select("x", "truth", "n").mapInArrow(judge, "step long, truth boolean, n long")

    odd, even = found.filter("odd"), found.filter("not odd")
    with ThreadPoolExecutor(3) as pool:  # many small jobs, which overlap
        trees, of_odd, of_even = pool.map(fit_trees, (found, odd, even))
    both = judged(odd, of_even).unionByName(judged(even, of_odd))
    # As many rows as there are steps between the extreme logits, at most.
    counts = both.groupBy("step").agg(F.sum(F.when(F.col("truth"), F.col("n")).otherwise(0)).alias("right"), F.sum("n").alias("total")).collect()
    steps, right, total = np.array(counts, dtype=float).T
    return SpanModel(trees, calibrated_threshold(steps / _STEPS, right, total))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every text.

    Returns ``doc_id``; ``n_email, n_ip, n_card, n_phone`` and ``base_sha256``, the
    numbers and a digest of the strict spans; and ``spans``, all spans as
    ``kind:start:end`` in characters, the end exclusive.

    A null text counts as empty.  Every row gets a row, also repeated ones and
    those without an id; other columns are ignored.  An empty table gives an empty result.
    """
    model = fit_span_model(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                strict = strict_spans(text)
                counts.append([sum(kind == k for _, kind, _ in strict) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(_written(strict).encode()).hexdigest())
                spans.append(_written(strict + (model.added(text, strict) if model else [])))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return rows.mapInArrow(find, f"doc_id long, {counts}, base_sha256 string, spans string")
