"""Token alignment: which tokens of two vocabularies cover the same bytes of a text.

Vocabulary A is a byte-level BPE, vocabulary B a SentencePiece BPE with byte fallback. Both split a
space followed by the text. Wherever a token of each ends at the same byte, the tokens before are cut
off as a group; all tokens of a group are linked. The texts of a chunk are merged in lockstep: one
state vector holds the next A and B token of every text, and each step advances all of them.

Every pair of linked tokens is counted once per document over the whole corpus. A chunk asks for the
count of each of its distinct pairs only once, so a corpus moves far fewer rows than it has links.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.graph import stored
from tillroll.llm.textarrays import slices

#: Bytes of text that are merged together, unless a single text is longer.
CHUNK_BYTES = 2 << 20
#: About how many tokens of a long text are merged one after the other.
STRETCH = 256
#: Groups with more links than this are counted by distinct tokens instead of being written out.
WIDE = 4096

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows of documents, and one row for each chunk with its distinct pairs.
_PART = pa.schema(
    [(name, pa.int64()) for name in ("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("link", pa.binary()), ("times", pa.binary()),
       ("pairs", pa.list_(pa.int64())), ("pair_docs", pa.list_(pa.int64()))])
_DOCUMENT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
             "groups_sha256 string")


class TokenPair:
    """The two tokenizers and the bytes of each of their tokens.

    ``ranks`` is a file of merge ranks, ``pieces`` a SentencePiece model.
    """

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as file:
            known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=known, special_tokens={})
        self.a_bytes = {i: token for token, i in known.items()}
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.b_bytes = [
            bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())]
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The A and B ids of every text; none where they don't give back its bytes."""
        a_ids, b_ids = [], []
        for text in texts:
            a, b = (self.bpe.encode_ordinary(" " + text), self.model.encode(text)) if text else ([], [])
            # Byte-level tokens are stretches of the text itself; the model may normalise what it reads.
            if text and b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
                a, b = [], []
            # Lists of numbers take nine times as much memory.
            a_ids.append(np.array(a, np.int32))
            b_ids.append(np.array(b, np.int32))
        return a_ids, b_ids


def common_cuts(a_ends: np.ndarray, a_first: np.ndarray, b_ends: np.ndarray,
                b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of both kinds end together, as numbers of A and B tokens up to there.

    ``a_ends`` holds the byte at which each token ends, counted over all texts, ``a_first`` the first
    token of every text and the number of all tokens; the same for B. A long text is merged in several
    stretches at once, which begin at some of its cuts.
    """
    marks = np.arange(STRETCH, len(a_ends), STRETCH)
    found = np.searchsorted(b_ends, a_ends[marks - 1])
    common = b_ends[found] == a_ends[marks - 1]
    a, once = np.unique(np.r_[a_first, marks[common]], return_index=True)
    b = np.r_[b_first, found[common] + 1][once]
    a, b, stop = a[:-1], b[:-1], a[1:]
    a_cuts, b_cuts = [a[:0]], [b[:0]]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        a_cuts.append(a[cut])
        b_cuts.append(b[cut])
        more = a < stop
        if not more.all():
            a, b, stop = a[more], b[more], stop[more]
    return np.sort(np.concatenate(a_cuts)), np.sort(np.concatenate(b_cuts))


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _links(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
           row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text and distinct pair of linked ids: the text, the pair and its number of links.

    ``row`` is the text of each group. A pair is its A id times 2**32 plus its B id.
    """
    a_from, b_from = np.r_[0, a_cuts[:-1]], np.r_[0, b_cuts[:-1]]
    wide = (a_cuts - a_from) * (b_cuts - b_from) > WIDE
    of, n_b = np.flatnonzero(~wide), (b_cuts - b_from)[~wide]
    n = (a_cuts - a_from)[~wide] * n_b
    step, of, n_b = _steps(n), np.repeat(of, n), np.repeat(n_b, n)
    rows = [row[of]]
    pairs = [a[a_from[of] + step // n_b] << 32 | b[b_from[of] + step % n_b]]
    times = [np.ones(len(of), np.int64)]
    for g in np.flatnonzero(wide):
        left, n_left = np.unique(a[a_from[g]:a_cuts[g]], return_counts=True)
        right, n_right = np.unique(b[b_from[g]:b_cuts[g]], return_counts=True)
        pairs.append((left[:, None] << 32 | right).ravel())
        times.append((n_left[:, None] * n_right).ravel())
        rows.append(np.full(len(pairs[-1]), row[g]))
    row, pair, times = map(np.concatenate, (rows, pairs, times))
    # Fewer than 2**14 texts and ids below 2**17 fit one number, which sorts several times as fast.
    narrow = row.max(initial=0) < 1 << 14 and (pair >> 32).max(initial=0) < 1 << 17 and (pair & 0xFFFFFFFF).max(initial=0) < 1 << 17
    order = np.argsort(row << 34 | pair >> 32 << 17 | pair & 0xFFFFFFFF) if narrow else np.lexsort((pair, row))
    row, pair = row[order], pair[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])]) if len(row) else order
    return row[first], pair[first], np.add.reduceat(times[order], first) if len(row) else times


def _spelled(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
             a_first: np.ndarray, b_first: np.ndarray) -> list[bytes]:
    """The groups of every text, as ``a1,a2|b1;a3|b2,b3`` in decimal ids."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a
    ids[np.arange(len(b)) + np.repeat(a_cuts, b_sizes)] = b
    signs[a_cuts + b_cuts - b_sizes - 1] = ord("|")
    signs[a_cuts + b_cuts - 1] = ord(";")
    # Decimal digits of every id, filled with zero bytes, then the sign that follows it.
    known = np.arange(ids.max(initial=0) + 1).astype("S")
    width = known.itemsize
    letters = np.column_stack([known.view(np.uint8).reshape(-1, width)[ids], signs])
    shown = letters != 0
    ends = np.r_[0, np.cumsum(np.count_nonzero(shown, axis=1))][a_first + b_first]
    line = letters[shown].tobytes()
    return [line[begin:max(begin, end - 1)] for begin, end in zip(ends[:-1], ends[1:])]


def align(tokens: TokenPair, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Align the texts of a chunk: columns with a row per text, then its distinct pairs and their texts.

    Columns ``link`` and ``times`` hold, as 32-bit integers, which of the distinct pairs a text has
    and how many links of each.
    """
    sides = []
    for ids, sizes in zip(tokens.encode(texts), (tokens.a_sizes, tokens.b_sizes)):
        first = np.r_[0, np.cumsum([len(x) for x in ids], dtype=np.int64)]
        flat = np.concatenate([np.zeros(0, np.int64), *ids])
        sides += [flat, first, np.cumsum(sizes[flat])]
    a, a_first, a_ends, b, b_first, b_ends = sides
    a_cuts, b_cuts = common_cuts(a_ends, a_first, b_ends, b_first)
    groups = np.searchsorted(a_cuts, a_first, side="right")
    group_row = np.repeat(np.arange(len(texts)), np.diff(groups))
    links = np.diff(a_cuts, prepend=0) * np.diff(b_cuts, prepend=0)
    row, pair, times = _links(a, b, a_cuts, b_cuts, group_row)
    distinct, docs = np.unique(pair, return_counts=True)
    link, at = np.searchsorted(distinct, pair).astype(np.int32), np.searchsorted(row, np.arange(len(texts) + 1))
    spelled = _spelled(a, b, a_cuts, b_cuts, a_first, b_first)
    return {
        "n_a": np.diff(a_first), "n_b": np.diff(b_first), "n_groups": np.diff(groups),
        "n_links": np.diff(np.r_[0, np.cumsum(links)][groups]),
        "groups_sha256": [hashlib.sha256(x).hexdigest() if x else "" for x in spelled],
        "link": [link[i:j].tobytes() for i, j in zip(at[:-1], at[1:])],
        "times": [times[i:j].astype(np.int32).tobytes() for i, j in zip(at[:-1], at[1:])],
    }, distinct, docs


def _parts(ranks: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, chunk = TokenPair(ranks, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", CHUNK_BYTES):
                columns, pairs, docs = align(tokens, part["text"].to_pylist())
                columns |= {"chunk": np.full(len(part), chunk), "doc_id": part["doc_id"]}
                yield pa.record_batch([
                    pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(part), f.type)
                    for f in _PART], schema=_PART)
                if len(pairs):
                    row = {"chunk": chunk, "pairs": pairs, "pair_docs": docs}
                    yield pa.record_batch([pa.array([row.get(f.name)], f.type) for f in _PART], schema=_PART)
                chunk += 1

    return run


def _summed(parts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add what the corpus-wide counts say about the links of each document of a chunk."""
    counts = counts.sort_by("pair")
    often, best = counts["docs"].to_numpy(), counts["best"].to_numpy().astype(np.int64)
    count_sum, n_best = [], []
    for link, times in zip(parts["link"], parts["times"]):
        link, times = np.frombuffer(link.as_py(), np.int32), np.frombuffer(times.as_py(), np.int32).astype(np.int64)
        count_sum.append(int(often[link] @ times) if len(link) else 0)
        n_best.append(int(best[link] @ times) if len(link) else 0)
    columns = {"n_best": n_best, "count_sum": count_sum}
    names = [field.split()[0] for field in _DOCUMENT.split(", ")]
    return pa.table({n: pa.array(columns[n], pa.int64()) if n in columns else parts[n] for n in names})


def align_tokens(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """How the A and B tokens of every document correspond; a row per row of ``docs``.

    Returns doc_id, the numbers of tokens (n_a, n_b), groups and links, and groups_sha256, the hash of
    the groups written as ``a1,a2|b1;a3|b2,b3``. A pair of ids counts the documents that link it:
    ``count_sum`` adds the counts of a document's links, ``n_best`` is how many of them have the highest
    count of their A id. Texts that are null or empty, or that either vocabulary can't give back byte
    by byte, have no tokens: all numbers are 0 and the hash is empty. Repeated rows count each.
    """
    parts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_parts(ranks, pieces), from_arrow_schema(_PART)), "aligned")
    asked = parts.where("pairs is not null").select("chunk", F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
    asked = asked.select(F.col("chunk").alias("asker"), F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("docs"))
    # An A id has at most as many partners as vocabulary B has tokens.
    counts = (asked.groupBy("pair").agg(F.sum("docs").alias("docs"))
              .withColumn("best", F.expr("docs = max(docs) over (partition by shiftright(pair, 32))")))
    answers = asked.select("asker", "pair").join(counts, "pair")
    return (parts.where("pairs is null").drop("pairs", "pair_docs").groupBy("chunk")
            .cogroup(answers.groupBy("asker")).applyInArrow(_summed, _DOCUMENT))
