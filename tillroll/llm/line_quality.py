"""Document quality from a conditional random field over lines.

Every line is good or bad. What speaks for either are counts of its characters and repeats, and those of the lines
before and after it; a weight per change of label ties neighbours together. The forward-backward
algorithm gives each line's probability of being good. Their mean, weighted by the lines' lengths, is
turned into the document's score by a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.learning import labelled_sample
from tillroll.llm.textarrays import byte_codes, slices, words_of

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 3_000
STEPS, RATE, SHRINK = 150, 0.15, 1e-3

_LINES = byte_codes(b"\n")


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[[ord(c) for c in characters]] = 1
    return table


_CLASSES = [
    _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789"), _class("#*$%&|<>"), _class("!?"),
    _class(".,;:'\"()-"), _class(" \t"), _class("@/\\_=+~^{}[]`"),
]


@dataclass
class Lines:
    features: np.ndarray
    size: np.ndarray  #: bytes of each line
    first: np.ndarray  #: number of the first line of each text, and of all lines


def lines_of(texts: pa.Array) -> Lines:
    """The non-empty lines of all texts with their features and their neighbours'."""
    lines = words_of(texts, _LINES)
    n = len(lines.start)
    row = lines.row
    last = np.r_[row[1:] != row[:-1], True] if n else np.zeros(0, bool)
    end = np.r_[lines.start[1:], len(lines.data)]
    end[last] = lines.offsets[1:][row[last]]
    size = end - lines.start
    shares = [np.add.reduceat(table[lines.data], lines.start, dtype=np.int32) / size if n else np.zeros(0)
              for table in _CLASSES]
    words = words_of(texts)
    stutter = np.r_[False, (words.code[1:] == words.code[:-1])] & (len(words.code) > 0)
    line = np.searchsorted(lines.start, words.start, side="right") - 1
    shares.insert(0, np.bincount(line, stutter[: len(line)], n) / np.maximum(np.bincount(line, minlength=n), 1))
    again = np.zeros(n)
    order = np.lexsort((lines.code, row))
    again[order[1:]] = (row[order][1:] == row[order][:-1]) & (lines.code[order][1:] == lines.code[order][:-1])
    own = np.column_stack([*shares, *(np.minimum(s * 5, 1) for s in shares[:4]), again,
                           np.log1p(size) / 10, 1 / (shares[6] * 20 + 1)]) if n else np.zeros((0, 15))
    before, after = np.zeros_like(own), np.zeros_like(own)
    if n:
        before[1:] = own[:-1] * ~last[:-1, None]
        after[:-1] = own[1:] * ~last[:-1, None]
    return Lines(np.column_stack([np.ones(n), own, before, after]), size, lines.first)


def forward_backward(odds: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of each pair of neighbouring labels.

    ``odds`` are the log-odds from a line's own features, ``change`` the 2 x 2 weights of neighbours.
    All chains advance together, the longest first.
    """
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    own = np.column_stack([1 - good, good])
    links, sizes = np.exp(change), np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = first[:-1][order], sizes[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    ahead, behind = own.copy(), np.ones_like(own)
    for t in range(longest):
        at = starts[: active[t]] + t
        if t:
            ahead[at] *= ahead[at - 1] @ links
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        back = (own[at] * behind[at]) @ links.T
        behind[at - 1] = back / back.sum(1, keepdims=True)
    both = ahead * behind
    both /= both.sum(1, keepdims=True)
    inner = np.ones(len(odds), bool)
    inner[first[:-1][sizes > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * links * (own[at] * behind[at])[:, None, :]
    return both[:, 1], (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineField:
    weights: np.ndarray
    change: np.ndarray
    slope: float
    shift: float

    def good_share(self, lines: Lines) -> np.ndarray:
        """Per text, the mean probability of its lines being good, by length; 0 without lines."""
        good, _ = forward_backward(lines.features @ self.weights, lines.first, self.change)
        row = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
        size = np.bincount(row, lines.size, len(lines.first) - 1)
        return np.bincount(row, good * lines.size, len(size)) / np.maximum(size, 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.good_share(lines_of(texts)) + self.shift)))


def _adam(start: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Follow a gradient uphill."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g**2
        x += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def fit_line_field(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> LineField:
    """Fit a model on at most ``sample`` labelled documents; every line takes its document's label.

    Without any labelled document every text gets a score of one half.
    """
    rows = labelled_sample(docs, labels, label, sample).toArrow()
    texts, good = rows["text"].combine_chunks(), rows["label"].to_numpy().astype(float)
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    lines = lines_of(texts)
    sizes, width = np.diff(lines.first), lines.features.shape[1]
    truth = np.repeat(good, sizes)
    inner = np.maximum(sizes - 1, 0)
    seen = np.diag([(inner * (1 - good)).sum(), (inner * good).sum()])
    n = max(1, len(truth))

    def uphill(x: np.ndarray) -> np.ndarray:
        change = x[width:].reshape(2, 2)
        share, pairs = forward_backward(lines.features @ x[:width], lines.first, change)
        return np.r_[(truth - share) @ lines.features, (seen - pairs).ravel()] / n - SHRINK * x

    x = _adam(np.zeros(width + 4), uphill, STEPS if len(truth) else 0, RATE)
    model = LineField(x[:width], x[width:].reshape(2, 2), 0.0, 0.0)
    if len(good):
        share = model.good_share(lines)
        columns = np.column_stack([share, np.ones(len(share))])
        model.slope, model.shift = map(float, _adam(
            np.zeros(2), lambda w: (good - 1 / (1 + np.exp(-columns @ w))) @ columns / len(good) - 1e-4 * w, 500, 0.1))
    return model


def score_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """Add ``quality``, from 0 to 1, to every document. Null and empty texts count as all bad."""
    docs = docs.drop("quality")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.append_column("quality", pa.array(shared.value.score(part["text"])))

    return docs.mapInArrow(run, docs.withColumn("quality", F.lit(0.0)).schema)
