"""Vector code compression: each quarter of a vector becomes the number of its nearest codebook entry.

The codebooks start from the first vectors and improve in rounds. A round visits the distinct parts of
the vectors as a trie over their components: parts that begin alike share one running vector of
distances to all entries, which grows by a component per level. What differs is finished by one matrix
product per subtree, whose leaves take the nearest entry and add their weight to it. Tasks return sums
per entry, so a round moves a few thousand numbers whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import stored
from tillroll.llm.vectors import is_vector, size_of, whole_numbers

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Subtrees of at most this many leaves are finished at once.
LEAVES = 64


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and the place of every given row among them."""
    order = np.lexsort(parts.T[::-1])
    new = np.r_[True, (parts[order[1:]] != parts[order[:-1]]).any(axis=1)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return parts[order[new]], place


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance; the first entry wins ties.

    ``parts`` must be distinct and in lexicographic order: neighbours are then leaves of one subtree.
    """
    nearest, distance = np.empty(len(parts), np.int64), np.empty(len(parts))
    # A distance without the part's own square, which is the same for all entries.
    subtrees = [(0, len(parts), 0, (entries**2).sum(axis=1))]
    while subtrees:
        begin, end, depth, shared = subtrees.pop()
        if end - begin <= LEAVES or depth == parts.shape[1]:
            far = shared - 2 * parts[begin:end, depth:] @ entries[:, depth:].T
            nearest[begin:end], distance[begin:end] = far.argmin(axis=1), far.min(axis=1)
            continue
        cuts = begin + 1 + np.flatnonzero(np.diff(parts[begin:end, depth]))
        if len(cuts) * LEAVES > end - begin:
            # Hardly any sharing below: finish runs of neighbouring children together.
            subtrees += [(i, min(i + LEAVES, end), depth, shared) for i in range(begin, end, LEAVES)]
            continue
        for i, j in zip(np.r_[begin, cuts], np.r_[cuts, end]):
            subtrees.append((i, j, depth + 1, shared - 2 * parts[i, depth] * entries[:, depth]))
    return nearest, distance + (parts**2).sum(axis=1)


def _sums(codebooks: np.ndarray):
    """Per part position and entry: how many parts chose it, and the sum of each of their components."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            numbers = whole_numbers(batch["vector"], SCALE, n_parts * width)
            for p, entries in enumerate(codebooks):
                leaves, place = distinct_parts(numbers[:, p * width:(p + 1) * width])
                chosen, _ = nearest_entries(leaves, entries)
                weight = np.bincount(place)[:, None]
                np.add.at(sums[p], chosen, np.hstack([weight, weight * leaves]).astype(np.int64))
        at = np.flatnonzero(sums)
        yield pa.record_batch({"at": pa.array(at), "n": pa.array(sums.ravel()[at])})

    return run


def fit_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """The codebooks of column ``vector``, an array of (part position, entry, component).

    They begin as the parts of the vectors with the smallest ids, at most 256. In each of four rounds
    an entry moves to the floored mean of the parts nearest to it, and stays if there are none.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()
    begin = whole_numbers(first["vector"], SCALE, PARTS * width)
    codebooks = begin.reshape(len(begin), PARTS, width).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        sums = np.zeros((PARTS, len(begin), width + 1), np.int64)
        found = (vectors.select("vector").mapInArrow(_sums(codebooks), "at long, n long")
                 .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
        sums.ravel()[found["at"].to_numpy()] = found["n"].to_numpy()
        used = sums[..., :1] > 0
        codebooks = np.where(used, sums[..., 1:] // np.maximum(sums[..., :1], 1), codebooks)
    return codebooks


def _encode(codebooks: np.ndarray):
    n_parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["vector"], SCALE, n_parts * width)
            codes, error = np.empty((len(batch), n_parts), np.uint8), np.zeros(len(batch))
            for p, entries in enumerate(codebooks):
                leaves, place = distinct_parts(numbers[:, p * width:(p + 1) * width])
                chosen, distance = nearest_entries(leaves, entries)
                codes[:, p] = chosen[place]
                error += distance[place]
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"],
                                   "code": pa.array([code.tobytes().hex() for code in codes], pa.string()),
                                   "error": pa.array(error.astype(np.int64))})

    return run


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Replace every vector by the codes of its four equal parts; a row per usable vector.

    ``vectors`` has columns vec_id, vector and label. Components count as the floor of 1024 times
    their value. Returns vec_id, code (two hexadecimal digits a part), error (the squared distance to
    the chosen entries), label_error (the error summed over all vectors of that label, nulls being a
    label too) and codebooks_sha256, the hash of all entries' components in decimal, joined by commas.
    Rows whose vector is null or has a null or non-finite component are left out. Vectors shorter than
    the longest one end in zeros. Sums are exact as long as squared distances stay below 2**53.
    """
    vectors = vectors.where(is_vector(F.col("vector"))).select("vec_id", "vector", "label")
    width = -(-size_of(vectors, "vector")[1] // PARTS)
    codebooks = fit_codebooks(vectors, width)
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = stored(vectors.mapInArrow(
        _encode(codebooks), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "codes")
    # Stored first, so that the planner knows how small the sums are.
    sums = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "errors")
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
