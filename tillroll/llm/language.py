"""Language identification by unigram models over all segmentations of a word.

The vocabulary is that of a public tokenizer; it stays fixed. A language is a probability for every
piece. A word's probability in a language is the sum, over every way to cut the word into pieces, of
the product of their probabilities, which the forward algorithm finds without listing the ways. The
probabilities are fitted by expectation maximisation on texts of known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.learning import labelled_sample
from tillroll.llm.textarrays import byte_codes, mix, slices, words_of

#: Documents of known language that the models are fitted on, at most.
SAMPLE = 3_000
ROUNDS = 4
#: Probability of a byte that no piece covers, and what a piece never seen in a language counts.
UNKNOWN, UNSEEN = 1e-7, 0.1

_LETTERS = byte_codes(bytes(i for i in range(128) if not chr(i).isalpha()))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(path: str) -> list[bytes]:
    """The letter-only pieces of a SentencePiece model, without case and word marks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p.encode() for p in pieces if p.isalpha())


class PieceTable:
    """Finds pieces by the hash of their bytes, for many substrings at a time."""

    BITS = 17

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        codes = np.array([self._code(p) for p in pieces], np.uint64)
        self.slots = np.full(1 << self.BITS, -1, np.int32)
        self.codes = np.r_[codes, np.uint64(0)]
        self.next = np.full(self.size + 1, -1, np.int32)
        for i, slot in enumerate((mix(codes) >> np.uint64(64 - self.BITS)).astype(int)):
            self.next[i], self.slots[slot] = self.slots[slot], i

    @staticmethod
    def _code(piece: bytes) -> int:
        code = 0
        for byte in piece:
            code = (code * int(_BASE) + int(_LETTERS[byte])) % (1 << 64)
        return code

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The number of the piece with each code, -1 if there is none."""
        at = self.slots[mix(codes) >> np.uint64(64 - self.BITS)]
        while len(wrong := np.flatnonzero((at >= 0) & (self.codes[at] != codes))):
            at[wrong] = self.next[at[wrong]]
        return at


@dataclass
class Lattice:
    """Every piece at every place of some words, which come longest first.

    A node is a number of bytes read of a word. Nodes are numbered by these bytes, then by word, so
    that ``level[i]`` is the node of the first word after i bytes. Probabilities are logarithms:
    those of long words are too small for a float.
    """

    length: np.ndarray
    level: np.ndarray
    begin: np.ndarray  #: the node that each piece starts from, in the order of the nodes it ends in
    end: np.ndarray
    piece: np.ndarray

    def forward(self, logs: np.ndarray) -> np.ndarray:
        """Per node and language, the summed probability of all ways to cut the bytes before it."""
        ways = np.zeros((self.level[-1], logs.shape[1]))
        first = np.searchsorted(self.end, np.arange(self.level[-1] + 1))
        for low, high in zip(self.level[1:-1], self.level[2:]):
            ways[low:high] = self._summed(ways, logs, self.begin, self.piece, first[low : high + 1])
        return ways

    @staticmethod
    def _summed(ways: np.ndarray, logs: np.ndarray, other: np.ndarray, piece: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Add up the pieces of each node; those of node i begin at ``first[i]``."""
        own = slice(first[0], first[-1])
        terms = ways.take(other[own], 0) + logs.take(piece[own], 0)
        at = first[:-1] - first[0]
        most = np.maximum.reduceat(terms, at)
        terms -= np.repeat(most, np.diff(first), 0)
        return most + np.log(np.add.reduceat(np.exp(terms), at))

    def total(self, ways: np.ndarray) -> np.ndarray:
        return ways[self.level[self.length] + np.arange(len(self.length))]

    def expected(self, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used in each language, over words seen ``times`` often."""
        logs = np.log(chance)
        ways = self.forward(logs)
        # What is left of a word after a node, by the same sums from the other side.
        rest = np.zeros_like(ways)
        order = np.argsort(self.begin, kind="stable")
        end, piece = self.end[order], self.piece[order]
        first = np.searchsorted(self.begin[order], np.arange(self.level[-1] + 1))
        for i in range(len(self.level) - 3, -1, -1):
            low, n = self.level[i], self.level[i + 2] - self.level[i + 1]
            rest[low : low + n] = self._summed(rest, logs, end, piece, first[low : low + n + 1])
        word = self.end - self.level[np.searchsorted(self.level, self.end, side="right") - 1]
        whole, counts = self.total(ways), np.zeros_like(chance)
        for k in range(chance.shape[1]):
            share = np.exp(ways[self.begin, k] + logs[self.piece, k] + rest[self.end, k] - whole[word, k])
            counts[:, k] = np.bincount(self.piece, share * times[word, 0], len(chance))
        return counts


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct word its first bytes' place and length; per word its text and distinct word."""
    words = words_of(texts, _LETTERS)
    inside = np.r_[0, np.cumsum(_LETTERS[words.data] != 0)]
    bound = np.minimum(np.r_[words.start[1:], len(words.data)], words.offsets[1:][words.row])
    length = inside[bound] - inside[words.start]
    _, first, which = np.unique(words.code, return_index=True, return_inverse=True)
    return words.data, words.start[first], length[first], words.row, which


def lattice(data: np.ndarray, start: np.ndarray, length: np.ndarray, table: PieceTable) -> Lattice:
    """All pieces in some words, whatever their length. Words must come longest first."""
    longest = int(length.max(initial=0))
    alive = np.searchsorted(-length, -np.arange(longest + 1), side="right")
    level = np.r_[0, np.cumsum(alive)]
    word = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    code, found = np.zeros(len(word), np.uint64), []
    for size in range(1, min(longest, table.longest) + 1):
        inside = at + size <= length[word]
        word, at, code = word[inside], at[inside], code[inside]
        code = code * _BASE + _LETTERS[data[start[word] + at + size - 1]]
        piece = table.find(code)
        if size == 1:
            piece[piece < 0] = table.size
        some = np.flatnonzero(piece >= 0)
        found.append((level[at[some]] + word[some], level[at[some] + size] + word[some], piece[some]))
    begin, end, piece = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), int)
    order = np.argsort(end, kind="stable")
    return Lattice(length, level, begin[order], end[order], piece[order])


@dataclass
class LanguageModel:
    languages: list[str]
    table: PieceTable
    chance: np.ndarray  #: per piece, and last for an unknown byte, a probability in each language

    def _distinct(self, texts: pa.Array) -> tuple[Lattice, np.ndarray, np.ndarray]:
        """The lattice of all distinct words, and per word its text and its place in the lattice."""
        data, start, length, row, which = _words(texts)
        order = np.argsort(-length, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return lattice(data, start[order], length[order], self.table), row, place[which]

    def odds(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the log-probability of all its words."""
        grid, row, which = self._distinct(texts)
        own = grid.total(grid.forward(np.log(self.chance)))
        return np.stack([np.bincount(row, x[which], len(texts)) for x in own.T], axis=1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` without letters."""
        named, score = ["und"] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return named, score
        odds = self.odds(pc.utf8_lower(texts))
        best = odds.argmax(1)
        score = 1 / np.exp(odds - odds.max(1, keepdims=True)).sum(1)
        plain = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
        return [self.languages[b] if p else "und" for b, p in zip(best, plain)], np.where(plain, score, 0.0)


def fit_languages(docs: DataFrame, vocabulary_path: str, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model per value of ``lang`` on at most ``sample`` documents that have one.

    Without any such document every prediction is ``und``.
    """
    rows = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", sample).toArrow()
    texts, langs = rows["text"].to_pylist(), rows["label"].to_pylist()
    names, table = sorted(set(langs)), PieceTable(vocabulary(vocabulary_path))
    model = LanguageModel(names, table, np.full((table.size + 1, 1), 1 / (table.size + 1)))
    columns = []
    for name in names:
        own = pa.array(" ".join(t or "" for t, x in zip(texts, langs) if x == name).split(" "), pa.string())
        grid, _, which = model._distinct(pc.utf8_lower(own))
        times = np.bincount(which, minlength=len(grid.length))[:, None]
        chance = model.chance.copy()
        for _ in range(ROUNDS if len(which) else 0):
            counts = grid.expected(chance, times) + UNSEEN
            chance = counts / counts.sum()
            chance[-1] = UNKNOWN
        columns.append(chance[:, 0])
    if names:
        model.chance = np.column_stack(columns)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, score = shared.value.predict(part["text"])
                yield part.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                    "lang_score", pa.array(score))

    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema)
