"""Best-fit packing: place whole documents into as few fixed-length token sequences as possible.

Texts become token ids; documents longer than a sequence are cut so that all pieces but the first are
full. Pieces are then dealt to tasks at random and packed there: best fit first, then a local search
that moves pieces between underfull sequences, or exchanges one for one or two for one, whenever the
fuller one gets fuller. That raises the sum of squared fills, so the emptiest sequences run empty.
What is shuffled is one narrow row per piece; token ids stay where they are made.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END = 0
#: Pieces packed together at most; more only save a fraction of a sequence per group.
GROUP = 50_000
CACHED = 200_000

_S = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Where byte-level BPE always separates tokens: before a single space that a word follows.
_CHUNK = re.compile(f" ?[^{_S}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of a byte-level BPE vocabulary, as little-endian unsigned 32-bit integers.

    ``path`` names a tokenizer's JSON file; the file of its merge ranks (``.tiktoken``) lies beside
    it. Most chunks of a text are words seen before, so their ids are kept. A text that holds a
    special token's string goes through the full tokenizer.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        added = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if self.special.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, out = self.known, []
        for chunk in _CHUNK.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = np.array(self.bpe.encode_ordinary(chunk), "<u4").tobytes()
                if len(chunk) < 40:
                    if len(known) >= CACHED:
                        known.clear()
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)


def _pieces(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(path)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part, rows = batch.slice(begin, 256), []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = encode(text or "") + END.to_bytes(4, "little")
                    n, at, piece = len(ids) // 4, 0, 0
                    while at < n:
                        length = (n - 1) % capacity + 1 if not at else capacity
                        own = ids[4 * at : 4 * (at + length)]
                        rows.append((doc, piece, at, length, zlib.crc32(own), own if with_ids else None))
                        at, piece = at + length, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every document's token ids, ended by id 0, in pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length, ids_crc32 and ids (the piece's
    ids as little-endian unsigned 32-bit integers, or null unless asked for). A null or empty text
    is the ending id alone. Rows that repeat are documents of their own.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(tokenizer, capacity, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


class Bins:
    """Bins of equal capacity that pieces, known by their length, are packed into."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity, self.lengths = capacity, lengths
        self.items: list[list[int]] = []
        self.fill: list[int] = []
        self._best_fit()
        self._search()

    def _best_fit(self) -> None:
        """Longest first, each into the fullest bin that has room."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms: list[int] = []  # those that some bin has, ascending
        for item in np.argsort(-self.lengths, kind="stable").tolist():
            size = int(self.lengths[item])
            k = bisect.bisect_left(rooms, size)
            if k < len(rooms):
                room = rooms[k]
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(k)
            else:
                b, room = len(self.items), self.capacity
                self.items.append([])
                self.fill.append(0)
            self.items[b].append(item)
            self.fill[b] += size
            left = room - size
            if left:
                if not by_room[left]:
                    bisect.insort(rooms, left)
                by_room[left].append(b)

    def _search(self) -> None:
        """Empty the emptiest bin into fuller ones while that is possible and can save a bin."""
        need = -(-int(self.lengths.sum()) // self.capacity)
        while len(self.items) > need:
            open_bins = sorted((b for b in range(len(self.items)) if self.fill[b] < self.capacity),
                               key=lambda b: self.fill[b])
            if len(open_bins) < 2:
                return
            donor, others = open_bins[0], open_bins[:0:-1]
            while self.items[donor] and any(self._improve(donor, b) for b in others):
                others = [b for b in others if self.fill[b] < self.capacity]
            if self.items[donor]:
                return
            last = len(self.items) - 1
            self.items[donor], self.fill[donor] = self.items[last], self.fill[last]
            self.items.pop()
            self.fill.pop()

    def _improve(self, donor: int, other: int) -> bool:
        """Make ``other`` fuller at the donor's cost: move a piece, or exchange it for one or two."""
        room = self.capacity - self.fill[other]
        if not room or self.fill[other] < self.fill[donor]:
            return False
        size = self.lengths
        theirs = sorted(self.items[other], key=lambda i: size[i])
        sums = sorted([(0, ())] + [(int(size[i]), (i,)) for i in theirs]
                      + [(int(size[i] + size[j]), (i, j)) for k, i in enumerate(theirs) for j in theirs[:k]])
        best = (0, None, ())
        for give in self.items[donor]:
            # The exchange that comes closest to filling the room: the least sum taken back.
            k = bisect.bisect_left(sums, (int(size[give]) - room,))
            if k < len(sums) and (gain := int(size[give]) - sums[k][0]) > best[0]:
                best = (gain, give, sums[k][1])
        gain, give, back = best
        if not gain:
            return False
        self.items[donor].remove(give)
        self.items[donor].extend(back)
        self.items[other] = [i for i in self.items[other] if i not in back] + [give]
        self.fill[donor] -= gain
        self.fill[other] += gain
        return True


def _pack(capacity: int):
    def packed(table: pa.Table, task: int, group: int) -> pa.RecordBatch:
        lengths = table["length"].to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for b, items in enumerate(Bins(lengths, capacity).items):
            ends = np.cumsum(lengths[items])
            sequence[items] = b
            offset[items] = ends - lengths[items]
        sequence += (task << 40) + group * GROUP
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        return table.combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, group, held, n = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            while len(batch):
                held.append(batch.slice(0, GROUP - n))
                n, batch = n + len(held[-1]), batch.slice(GROUP - n)
                if n == GROUP:
                    yield packed(pa.Table.from_batches(held), task, group)
                    group, held, n = group + 1, [], 0
        if n:
            yield packed(pa.Table.from_batches(held), task, group)

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    A sequence holds at most ``capacity`` ids without gaps. Pieces are grouped by a hash of their
    columns, up to 50,000 at a time; each group wastes less than about one sequence. Adaptive
    execution sizes the groups by the amount of pieces, whatever the number of shuffle partitions.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return pieces.repartition("doc_id", "piece").mapInArrow(_pack(capacity), schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack all documents; one row per piece, see the two functions above."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity).drop("ids"), capacity)
