"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and the beginnings of longer words, known only by a 64-bit hash. Besides a weight per term, every term has a
short vector, and the product of two terms' vectors is the weight of their meeting in one text: an
insult beside the mention of a group counts for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.learning import labelled_sample
from tillroll.llm.textarrays import beginnings, byte_codes, slices, words_of

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 8_000
FACTORS = 4
#: Sampled documents that must hold a term before it is learned, and by how many standard
#: deviations their labels must differ from the average. Other terms would only be memorised.
LEAST_DOCUMENTS = 5
APART = 4.0
EPOCHS, BATCH, RATE, SHRINK = 12, 256, 0.1, 1e-4
#: Insults are inflected, so the first bytes of longer words are terms too.
BEGINNINGS = (5, 6, 7, 8)

_LETTERS = byte_codes(bytes(i for i in range(128) if not chr(i).isalpha()), fold_case=True)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which text each distinct term of a text is in, and its hash."""
    words = words_of(texts, _LETTERS)
    parts = [(words.code, words.row), *(beginnings(words, _LETTERS, n) for n in BEGINNINGS)]
    code, row = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (code[1:] != code[:-1])] if len(row) else np.zeros(0, bool)
    return row[new], code[new]


@dataclass
class FactorizationMachine:
    terms: np.ndarray  #: hashes of the known terms, ascending
    bias: float
    weights: np.ndarray  #: one per term
    vectors: np.ndarray  #: FACTORS per term

    def known(self, row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.terms):
            return row[:0], row[:0]
        place = np.minimum(np.searchsorted(self.terms, code), len(self.terms) - 1)
        found = self.terms[place] == code
        return row[found], place[found]

    def sums(self, row: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the log-odds of being toxic and the sum of its terms' vectors."""
        total = np.stack([np.bincount(row, v[term], n) for v in self.vectors.T], axis=1)
        own = np.bincount(row, (self.vectors**2).sum(1)[term] / 2 - self.weights[term], n)
        return self.bias + (total**2).sum(1) / 2 - own, total

    def score(self, texts: pa.Array) -> np.ndarray:
        odds, _ = self.sums(*self.known(*_terms(texts)), len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit(rows: np.ndarray, codes: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
    n = len(labels)
    rate = (labels.sum() + 0.5) / (n + 1)
    terms, term, seen = np.unique(codes, return_inverse=True, return_counts=True)
    toxic = np.bincount(term, labels[rows], len(terms))
    apart = np.abs(toxic - seen * rate) / np.sqrt(seen * rate * (1 - rate))
    terms = terms[(apart >= APART) & (seen >= LEAST_DOCUMENTS)]
    rng = np.random.default_rng(0)
    model = FactorizationMachine(terms, float(np.log(rate / (1 - rate))), np.zeros(len(terms)),
                                 rng.normal(0, 0.01, (len(terms), FACTORS)))
    row, term = model.known(rows, codes)
    first = np.searchsorted(row, np.arange(n + 1))
    past_w, past_v = np.full(len(terms), 1e-2), np.full(model.vectors.shape, 1e-2)
    for _ in range(EPOCHS if len(terms) else 0):
        order = rng.permutation(n)
        for begin in range(0, n, BATCH):
            chosen = order[begin : begin + BATCH]
            own = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
            at, t = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen]), term[own]
            odds, total = model.sums(at, t, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]) / len(chosen) ** 0.5
            touched, place = np.unique(t, return_inverse=True)
            grad = np.bincount(place, error[at], len(touched)) + SHRINK * model.weights[touched]
            past_w[touched] += grad**2
            model.weights[touched] -= RATE * grad / np.sqrt(past_w[touched])
            old = model.vectors[t]
            push = error[at][:, None] * (total[at] - old)
            grad = np.stack([np.bincount(place, p, len(touched)) for p in push.T], axis=1)
            grad += SHRINK * model.vectors[touched]
            past_v[touched] += grad**2
            model.vectors[touched] -= RATE / 10 * grad / np.sqrt(past_v[touched])
            model.bias -= RATE / 10 * float(error.mean())
    return model


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            row, code = _terms(part["text"])
            ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.record_batch({"codes": pa.ListArray.from_arrays(pa.array(ends), pa.array(code.view(np.int64))),
                                   "label": part["label"].cast(pa.int32())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> FactorizationMachine:
    """Fit a model on at most ``sample`` labelled documents.

    ``labels`` has doc_id and the label, 0 or 1. Without any labelled document the model gives every
    text the same score of one half.
    """
    rows = (labelled_sample(docs, labels, label, sample)
            .mapInArrow(_term_rows, "codes array<long>, label int").toArrow().combine_chunks())
    codes = rows["codes"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int64()))
    sizes = np.array([len(c) for c in codes], int)
    # A fixed order, whichever task came first.
    values = codes.flatten().to_numpy().view(np.uint64) if len(codes) else np.zeros(0, np.uint64)
    return _fit(np.repeat(np.arange(len(sizes)), sizes), values, rows["label"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document; null and empty texts get the model's bias."""
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.append_column("toxicity", pa.array(shared.value.score(part["text"])))

    return docs.mapInArrow(run, docs.withColumn("toxicity", F.lit(0.0)).schema)
