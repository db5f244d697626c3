"""Substring deduplication: remove passages that an earlier document already holds.

Two documents that share 50 consecutive words also share one of the fixed, non-overlapping blocks of
25 words into which either is cut. So the blocks of all documents are indexed and probed with every
rolling window of 25 words; only around blocks that some other window equals are the 50-word windows
compared. Runs of equal windows make up the maximal repeats, and every word in them goes, except in
the document with the smallest id.

What is shuffled: four bytes a word for the probes, the texts once, and the 50-word windows around
repeated blocks. A passage that very many documents hold is first resolved inside each task, so a task
passes on one row for each of its windows at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textarrays import Words, slices, windows, words_of

WINDOW = 50
BLOCK = 25
#: Windows that a task gathers before it passes them on.
GATHERED = 4_000_000
LAST = (1 << 63) - 1

_REF = np.dtype([("code", "<u4"), ("block", "<u4"), ("row", "<i8")])


def _lists(flat: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), flat)


def _split(table: np.ndarray, cell: np.ndarray) -> dict[int, bytes]:
    """The rows of ``table``, which is sorted by ``cell``, as bytes for each cell."""
    at = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, int)
    return {int(cell[i]): table[i:j].tobytes() for i, j in zip(at, np.r_[at[1:], len(cell)])}


def _index_and_probe(cells: int):
    """Per cell of the hash space: codes of all rolling windows, and of blocks with their place."""

    def packed(probes: list, refs: list) -> pa.RecordBatch:
        codes, times = np.unique(np.concatenate(probes), return_counts=True)
        codes = np.repeat(codes, np.minimum(times, 2))
        blocks, block_cells = np.concatenate([r for r, _ in refs]), np.concatenate([c for _, c in refs])
        order = np.argsort(block_cells, kind="stable")
        left = _split(codes.astype(np.uint32), codes >> np.uint64(32))
        right = _split(blocks[order], block_cells[order])
        keys = sorted(left.keys() | right.keys())
        return pa.record_batch({
            "cell": pa.array(keys, pa.int32()),
            "probes": pa.array([left.get(k, b"") for k in keys], pa.binary()),
            "blocks": pa.array([right.get(k, b"") for k in keys], pa.binary()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, refs, n = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"])
                code, whole = windows(words, BLOCK)
                # The low half of a code, below the number of its cell.
                place = ((code >> np.uint64(32)) % np.uint64(cells) << np.uint64(32)) | (code & np.uint64(0xFFFFFFFF))
                row = words.row[: len(code)]
                at = np.arange(len(code)) - words.first[row]
                starts = np.flatnonzero(whole & (at % BLOCK == 0))
                ref = np.zeros(len(starts), _REF)
                ref["code"], ref["block"] = place[starts].astype(np.uint32), at[starts] // BLOCK
                ref["row"] = part["row"].to_numpy()[row[starts]]
                probes.append(place[whole])
                refs.append((ref, (place[starts] >> np.uint64(32)).astype(np.int64)))
                n += len(code)
                if n >= GATHERED:
                    yield packed(probes, refs)
                    probes, refs, n = [], [], 0
        if n:
            yield packed(probes, refs)

    return run


def _repeated_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the blocks of some cells, those whose code two or more windows have."""
    probes, refs, cells = [np.zeros(0, np.uint64)], [np.zeros(0, _REF)], [np.zeros(0, np.uint64)]
    for batch in batches:
        for cell, codes, blocks in zip(*(batch[c].to_pylist() for c in ("cell", "probes", "blocks"))):
            high = np.uint64(cell) << np.uint64(32)
            probes.append(np.frombuffer(codes, np.uint32) | high)
            refs.append(np.frombuffer(blocks, _REF))
            cells.append(refs[-1]["code"] | high)
    codes = np.sort(np.concatenate(probes))
    repeated = np.unique(codes[1:][codes[1:] == codes[:-1]])
    refs, codes = np.concatenate(refs), np.concatenate(cells)
    if len(repeated):
        found = repeated[np.minimum(np.searchsorted(repeated, codes), len(repeated) - 1)] == codes
        refs = refs[found]
        yield pa.record_batch({"row": pa.array(refs["row"]), "block": pa.array(refs["block"].astype(np.int32))})


def _near_blocks(words: Words, blocks: pa.ListArray, n: int) -> np.ndarray:
    """Which of ``n`` windows of 50 words hold one of the given blocks of their own text."""
    texts = np.repeat(np.arange(len(blocks)), pc.list_value_length(blocks).to_numpy(zero_copy_only=False))
    at = words.first[texts] + blocks.flatten().to_numpy() * BLOCK
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.minimum(np.maximum(at - (WINDOW - BLOCK), words.first[texts]), n), 1)
    np.subtract.at(steps, np.minimum(at + 1, n), 1)
    return np.cumsum(steps[:n]) > 0


def _first_holder(code: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by code and document, and for each place in it the smallest document of the code."""
    order = np.lexsort((doc, code))
    new = np.r_[True, code[order][1:] != code[order][:-1]]
    return order, doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]


_WINDOW_SCHEMA = "code long, doc long, row long, at int, known boolean"


def _windows_near_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 50-word windows around repeated blocks.

    ``known`` marks those that this task already saw in a document with a smaller id; they need no
    comparison elsewhere and are spread by their row.
    """

    def decided(parts: list) -> pa.RecordBatch:
        code, doc, row, at = (np.concatenate(x) for x in zip(*parts))
        order, first = _first_holder(code, doc)
        code, doc, row, at = code[order], doc[order], row[order], at[order]
        known = doc > first
        return pa.record_batch({
            "code": pa.array(np.where(known, row, code.view(np.int64))), "doc": pa.array(doc),
            "row": pa.array(row), "at": pa.array(at.astype(np.int32)), "known": pa.array(known)})

    parts, n = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part["text"])
            code, whole = windows(words, WINDOW)
            if not len(code):
                continue
            take = np.flatnonzero(whole & _near_blocks(words, part["blocks"], len(code)))
            text = words.row[take]
            parts.append((code[take], part["doc"].to_numpy()[text], part["row"].to_numpy()[text],
                          take - words.first[text]))
            n += len(take)
            if n >= GATHERED // 4:
                yield decided(parts)
                parts, n = [], 0
    if n:
        yield decided(parts)


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all windows with the codes of this task, those that a document with a smaller id has too."""
    columns = [[], [], [], []]
    for batch in batches:
        known = batch["known"].to_numpy(zero_copy_only=False)
        if known.any():
            yield batch.filter(batch["known"]).select(["row", "at"])
        for values, name in zip(columns, ("code", "doc", "row", "at")):
            values.append(batch[name].to_numpy()[~known])
    if columns[0]:
        code, doc, row, at = (np.concatenate(x) for x in columns)
        order, first = _first_holder(code, doc)
        order = order[doc[order] > first]
        yield pa.record_batch({"row": pa.array(row[order]), "at": pa.array(at[order])})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by what is left of it, and count its words."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part["text"])
            hits = part["_at"].fill_null(pa.scalar([], part["_at"].type)) if part["_at"].null_count else part["_at"]
            sizes = pc.list_value_length(hits).to_numpy(zero_copy_only=False)
            at = words.first[np.repeat(np.arange(len(hits)), sizes)] + hits.flatten().to_numpy()
            steps = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(steps, at, 1)
            np.subtract.at(steps, at + WINDOW, 1)
            gone = np.cumsum(steps[:-1]) > 0
            texts = part["text"].to_pylist()
            for i in np.flatnonzero(sizes):
                low, high, end = words.first[i], words.first[i + 1], words.offsets[i + 1]
                edges = np.r_[words.start[low:high], end]
                turns = np.flatnonzero(np.diff(np.r_[True, gone[low:high], True]))
                lead = words.data[words.offsets[i] : edges[0]].tobytes()
                kept = [words.data[edges[a] : edges[b]].tobytes() for a, b in zip(turns[::2], turns[1::2])]
                texts[i] = (lead + b"".join(kept)).decode()
            total = np.r_[0, np.cumsum(gone)]
            new = {"text": pa.array(texts, part["text"].type), "n_words": pa.array(np.diff(words.first)),
                   "n_removed": pa.array(np.diff(total[words.first]))}
            yield pa.record_batch({c: new.get(c, part[c]) for c in part.schema.names if c != "_at"}
                                  | {c: new[c] for c in ("n_words", "n_removed")})


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text the words of every 50-word window that a smaller ``doc_id`` also has.

    Words are separated by white space. Windows are judged on the texts as given, not on what is
    left. Adds ``n_words`` (before) and ``n_removed``. A removed word takes the white space after it
    along; all else stays as it was. Null texts stay null and have no words. Rows with one id never
    remove each other's words; a null id counts as the largest. Columns of ``docs`` with the names
    of added ones are replaced.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("n_words", "n_removed", "_at")
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = rows.select(F.col("_row").alias("row"), "text")
    live = (
        texts.mapInArrow(_index_and_probe(16 * parts), "cell int, probes binary, blocks binary")
        .repartition(parts, "cell")
        .mapInArrow(_repeated_blocks, "row long, block int")
        .groupBy(F.col("row").alias("_live")).agg(F.collect_set("block").alias("blocks"))
    )
    hits = (
        rows.join(live.hint("shuffle_hash"), F.col("_row") == F.col("_live"))
        .select(F.col("_row").alias("row"), F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text", "blocks")
        .mapInArrow(_windows_near_blocks, _WINDOW_SCHEMA)
        .repartition(parts, "code")
        .mapInArrow(_later_windows, "row long, at int")
        .groupBy(F.col("row").alias("_hit")).agg(F.collect_set("at").alias("_at"))
    )
    joined = rows.join(hits.hint("shuffle_hash"), F.col("_row") == F.col("_hit"), "left").drop("_row", "_hit")
    schema = joined.drop("_at").withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(_cut, schema)
