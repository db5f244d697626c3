"""Near-duplicate documents by consistent weighted sampling of their word shingles.

A document is a weighted set: its runs of five words, each weighing how often it occurs there times an
inverse document frequency. Improved consistent weighted sampling draws shingles so that two
documents draw the same one with a probability equal to their weighted Jaccard similarity. To look at a
shingle few times, each of several passes deals the shingles to bins and draws one sample per bin. Every
occurrence of a shingle is dealt by itself: this leaves the similarity as it is and fills all bins alike,
also where a text repeats a few shingles many times. Samples are combined into bands; documents that agree on a band are compared exactly.

Equal texts are merged before anything else. Within a band no pairs are listed: all members are first
compared with one leader, the text that most others resemble. Members that stay outside its class are
strays. Their samples are laid beside those of the other members, in blocks, and each stray is compared
exactly with the members that share most samples with it, more of them in every round, until it joins the
leader's class or nobody is left who could be similar. Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import components, stored
from tillroll.llm.lookup import mark_likely
from tillroll.llm.textarrays import mix, slices, windows, words_of

SHINGLE = 5
SIMILAR = 0.8
PASSES, BINS, ROWS = 10, 12, 6
BANDS = PASSES * BINS // ROWS
#: Hash cells that document frequencies are kept for.
CELLS = 1 << 16
#: About how many members of a band are laid beside each other at once.
BLOCK = 256
#: To how many tasks the blocks of a band are dealt at most.
SPREAD = 32
#: How many members a stray is compared with in the first round, and how many times more in each later one.
NEAREST, GROWTH = 16, 256
#: Passes that choose these members. More samples than bands need tell who can be similar.
SKETCH_PASSES = 80


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text and distinct shingle: the text, the shingle's hash and how often it occurs.

    A text of one to four words is a single shingle.
    """
    words = words_of(texts)
    code, whole = windows(words, SHINGLE)
    row, code = words.row[: len(code)][whole], code[whole]
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for i in range(SHINGLE - 1):
            more = sizes[short] > i
            own[more] = mix(own[more] + words.code[words.first[short[more]] + i])
        row, code = np.r_[row, short], np.r_[code, own]
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (code[1:] != code[:-1])]) if len(row) else order
    return row[first], code[first], np.diff(np.r_[first, len(row)])


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task a shingle of each hash cell occurs; cell -1 counts the texts."""
    counts, n = np.zeros(CELLS, np.int64), 0
    for batch in batches:
        n += len(batch)
        for part in slices(batch, "text"):
            _, code, _ = _shingles(part["text"])
            counts += np.bincount((code & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": pa.array(np.r_[-1, cells].astype(np.int32)), "n": pa.array(np.r_[n, counts[cells]])})


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per hash cell of shingles: 1 - half the share of documents with it.

    The linear form only needs shares of documents, which a table of fixed size gives equally well
    for any corpus, and it keeps the copies of a much copied text similar to each other.
    """
    counts = docs.select("text").mapInArrow(_cell_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    n = {r["cell"]: r["n"] for r in counts.collect()}
    seen = np.array([n.get(i, 0) for i in range(CELLS)])
    return 1 - np.minimum(seen / max(1, n.get(-1, 1)), 1) / 2


def _weigh(code: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return times * weights[(code & np.uint64(CELLS - 1)).astype(np.int64)]


def _occurrences(row: np.ndarray, code: np.ndarray, times: np.ndarray,
                 weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of the shingles as an element of its own: its text, its hash and its weight."""
    number = (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)).astype(np.uint64)
    weight = np.repeat(_weigh(code, 1, weights), times)
    return np.repeat(row, times), mix(np.repeat(code, times) + mix(number)), weight


def _uniform(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent numbers in (0, 1) from the halves of each hash."""
    scale = 2.0**-32
    return ((x >> np.uint64(32)).astype(float) + 0.5) * scale, ((x & np.uint64(0xFFFFFFFF)).astype(float) + 0.5) * scale


def _samples(row: np.ndarray, code: np.ndarray, weight: np.ndarray, n: int, passes: int = PASSES) -> np.ndarray:
    """``passes`` x BINS consistent weighted samples of each of ``n`` sets; 0 where a set is empty."""
    out = np.zeros((n, passes, BINS), np.uint64)
    logs = np.log(weight)
    for k in range(passes):
        seed = mix(code + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = row * BINS + (seed % np.uint64(BINS)).astype(np.int64)
        shift, _ = _uniform(seed)
        draw = mix(seed)
        a, b = _uniform(draw)
        rate = -np.log(a * b)
        a, b = _uniform(mix(draw))
        level = np.floor(logs / rate + shift)
        value = np.log(-np.log(a * b)) - rate * (level - shift + 1)
        least = np.full(n * BINS, np.inf)
        np.minimum.at(least, place, value)
        chosen = value == least[place]
        own = np.zeros(n * BINS, np.uint64)
        own[place[chosen]] = mix(code[chosen] + level[chosen].astype(np.int64).view(np.uint64)) | np.uint64(1)
        own = own.reshape(n, BINS)
        filled = own.copy()
        for step in range(1, BINS):  # an empty bin takes over the sample of the next one that has any
            empty = filled == 0
            if not empty.any():
                break
            filled[empty] = np.roll(own, -step, axis=1)[empty]
        out[:, k] = filled
    return out


def _bands(weights) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                samples = _samples(*_occurrences(*_shingles(part["text"]), weights.value), len(part))
                # Samples of a band come from different bins and passes.
                grid = samples.reshape(len(part), ROWS, BANDS)
                band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(part), BANDS))
                for i in range(ROWS):
                    band = mix(band * np.uint64(31) + grid[:, i])
                some = np.flatnonzero(samples[:, 0, 0] != 0)
                yield pa.record_batch({
                    "node": part["node"].take(pa.array(some)),
                    "bands": pa.FixedSizeListArray.from_arrays(
                        pa.array(band[some].ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))})

    return run


def _sketches(weights) -> object:
    """One byte of every sample of each text, and how many of its samples are independent.

    Bins that no shingle falls into repeat another bin's sample, which matters for short texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, code, weight = _occurrences(*_shingles(part["text"]), weights.value)
                samples = _samples(row, code, weight, len(part), SKETCH_PASSES)
                filled = BINS * (1 - (1 - 1 / BINS) ** np.bincount(row, minlength=len(part)))
                data = pa.py_buffer((samples >> np.uint64(32)).astype(np.uint8).tobytes())
                sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH_PASSES * BINS), len(part), [None, data])
                yield pa.record_batch({"node": part["node"], "sketch": sketch.cast(pa.binary()),
                                       "independent": pa.array(SKETCH_PASSES * filled)})

    return run


def _nearest(similar: float, most: int) -> object:
    """For each stray of a block, the ``most`` members of another class that share most samples with it.

    ``place`` orders the members of one stray: by shared samples, then by node. Only places below the
    stray's ``floor`` are looked at; those above it were compared in earlier rounds. Members that share
    four standard deviations fewer samples than similar texts do are left out.
    """
    n = SKETCH_PASSES * BINS

    def block(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([r["node"] for r in rows], np.int64), np.array([r["class"] for r in rows], np.int64),
                np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint8).reshape(len(rows), n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strays, members in zip(batch["strays"], batch["members"]):
                strays = strays.as_py()
                node, own, sketch = block(strays)
                other, kind, theirs = block(members.as_py())
                shared = np.stack([np.count_nonzero(theirs == one, axis=1) for one in sketch])
                doubt = np.sqrt(similar * (1 - similar) / np.array([r["independent"] for r in strays]))
                least = n * (similar - 4 * doubt)[:, None]
                place = (shared << 53) | (other & ((1 << 53) - 1))
                floor = np.array([r["floor"] for r in strays], np.int64)
                place[(shared < least) | (own[:, None] == kind) | (place >= floor[:, None])] = -1
                best = np.argsort(-place, axis=1)[:, :most]
                found = np.take_along_axis(place, best, 1)
                a, k = np.nonzero(found >= 0)
                yield pa.record_batch({"a": node[a], "b": other[best[a, k]], "place": found[a, k]})

    return run


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of two texts, for each row; 0 for empty texts."""
    sides = []
    for sign, texts in ((0, left), (1, right)):
        row, code, times = _shingles(texts)
        sides.append((row, code, _weigh(code, times, weights)))
    row, code, weight = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((code, row))
    row, code, weight = row[order], code[order], weight[order]
    same = np.flatnonzero((row[1:] == row[:-1]) & (code[1:] == code[:-1]))
    shared = np.bincount(row[same], np.minimum(weight[same], weight[same + 1]), len(left))
    return shared / np.maximum(np.bincount(row, weight, len(left)) - shared, 1e-12)


def _verify(weights, similar: float) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for some in slices(part, "other_text"):
                    close = weighted_jaccard(some["text"], some["other_text"], weights.value) >= similar
                    yield some.select(["a", "b"]).filter(pa.array(close))

    return run


def _node(text: str = "text"):
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _classes_of_texts(docs: DataFrame, similar: float) -> DataFrame:
    """The class of every distinct text: node, class_id and the class's ``head``.

    The head is the text that stands for the class: of those with the smallest doc_id, that with the
    least node.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(shingle_weights(docs))
    keyed = docs.select("doc_id", "text", _node().alias("node"))
    nodes = keyed.groupBy("node").agg(F.min("doc_id").alias("first"))
    bands = (keyed.select("node", "text").mapInArrow(_bands(weights), "node long, bands array<long>")
             .groupBy("node").agg(F.first("bands").alias("bands"))
             .select("node", F.explode("bands").alias("band")))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(sizes, "band"), "bands")
    # The text that others are copies of agrees with most of them, so it is in the largest bands.
    known = members.groupBy("node").agg(F.sum("size").alias("known"))
    members = members.drop("size").join(known, "node")
    leaders = members.groupBy("band").agg(F.max(F.struct("known", "node"))["node"].alias("leader"))
    members = stored(members.join(leaders, "band"), "bands")

    # One text per member, whichever of its copies has the smallest id; any copy if none has an id.
    chosen = members.select("node").distinct().join(nodes, "node")
    named = chosen.where("first is not null").select(F.col("node").alias("_node"), F.col("first").alias("_first"))
    nameless = chosen.where("first is null").select("node")
    texts = stored(
        keyed.join(named, (F.col("doc_id") == F.col("_first")) & (F.col("node") == F.col("_node")))
        .select("node", "text").dropDuplicates(["node"])
        .union(keyed.where("doc_id is null").select("node", "text").dropDuplicates(["node"])
               .join(nameless, "node", "left_semi")), "texts")
    other = texts.select(F.col("node").alias("_node"), F.col("text").alias("other_text"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        both = (pairs.join(texts, F.col("b") == F.col("node")).drop("node")
                .join(other, F.col("a") == F.col("_node")).drop("_node"))
        return both.mapInArrow(_verify(weights, similar), "a long, b long")

    links = stored(linked(members.select(F.col("leader").alias("a"), F.col("node").alias("b"))), "links")
    found = components(links)

    # The leader was compared with everyone; the others may still be linked to each other.
    def divided() -> DataFrame:
        """Members, but for leaders, of bands that several classes meet in, dealt to blocks."""
        own = found.select(F.col("node").alias("_n"), "component")
        now = (members.join(own, F.col("node") == F.col("_n"), "left")
               .select("band", "node", "leader", F.coalesce("component", "node").alias("class")))
        crowds = (now.groupBy("band")
                  .agg(F.max(F.expr("if(node = leader, class, null)")).alias("main"), F.count("*").alias("size"),
                       F.min("class").alias("low"), F.max("class").alias("high"))
                  .where("size > 2 and low <> high"))
        return (now.where("node <> leader").join(crowds, "band")
                .select("band", "node", "class", F.expr("class <> main").alias("stray"),
                        F.ceil(F.col("size") / BLOCK).alias("blocks"),
                        F.pmod(F.xxhash64("node", "band"), F.ceil(F.col("size") / BLOCK)).alias("block")))

    first = divided()
    sketches = stored(texts.join(first.select("node"), "node", "left_semi").select("node", "text")
                      .mapInArrow(_sketches(weights), "node long, sketch binary, independent double"), "sketches")
    laid, most = first.withColumn("floor", F.lit(2**63 - 1)), NEAREST
    while True:
        blocks = (laid.join(sketches, "node").groupBy("band", "block", F.least("blocks", F.lit(SPREAD)).alias("spread"))
                  .agg(F.collect_list(F.struct("node", "class", "stray", "sketch", "independent", "floor")).alias("members")))
        strays = blocks.select("band", "spread", F.filter("members", lambda m: m["stray"]).alias("strays")).where(F.size("strays") > 0)
        # The blocks of a large band are dealt to several tasks, and its strays go to each of them.
        strays = strays.select("band", F.explode(F.sequence(F.lit(0), F.col("spread") - 1)).alias("part"), "strays")
        near = (blocks.withColumn("part", F.pmod("block", "spread")).join(strays, ["band", "part"]).select("strays", "members")
                .mapInArrow(_nearest(similar, most), "a long, b long, place long")
                .groupBy("a").agg(F.sort_array(F.collect_set(F.struct("place", "b")), asc=False).alias("near")))
        near = stored(near.select("a", F.slice("near", 1, most).alias("near")), "near")
        if near.isEmpty():
            break
        more = stored(linked(near.select("a", F.explode("near.b").alias("b"))), "links")
        if not more.isEmpty():
            links = links.union(more)
            found = components(links)
        # Whoever met fewer than it could has met all; the others go on below the last one they met.
        floors = (near.where(F.size("near") == most)
                  .select(F.col("a").alias("node"), F.element_at("near.place", -1).alias("floor")))
        if floors.isEmpty():
            break
        laid = divided().join(floors, "node", "left").withColumn("stray", F.expr("stray and floor is not null"))
        most *= GROWTH
    classes = (nodes.join(found.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left")
               .select("node", "first", F.coalesce("component", "node").alias("component")))
    least = classes.groupBy("component").agg(F.min(F.struct(F.col("first").isNull(), "first", "node")).alias("least"))
    return classes.join(least, "component").select(
        "node", F.col("least.first").alias("class_id"), F.col("least.node").alias("head"))


def find_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns a row per row of ``docs``: doc_id, node (a hash of the text) and class_id, the smallest
    doc_id of the class. Documents are linked if their texts are equal or their weighted Jaccard
    similarity is at least ``similar``; classes are connected by links. Null and empty texts, and
    texts of white space alone, are equal to their like only. A null doc_id never names a class
    unless all its members lack an id.
    """
    classes = _classes_of_texts(docs, similar).select("node", "class_id")
    return docs.select("doc_id", _node().alias("node")).join(classes, "node").select("doc_id", "node", "class_id")


def drop_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Keep exactly one row of every class, one with the smallest doc_id, and all columns.

    Rows without an id are compared like others and stay only if no row of their class has one.
    Documents without words are no duplicates: all stay.
    """
    keyed = docs.withColumn("_text_node", _node())
    rows = keyed.groupBy("doc_id", F.col("_text_node").alias("node")).agg(F.count("*").alias("n"))
    # Most rows are alone in their class; only the others are named here.
    head = F.expr("node = head and doc_id <=> class_id")
    named = stored(rows.join(_classes_of_texts(docs, similar), "node").where(~head | (F.col("n") > 1))
                   .select(F.col("doc_id").alias("_id"), F.col("node").alias("_node"), head.alias("_head")), "copies")
    # Texts that surely have no copy stay where they are; only the others are shuffled.
    marked = mark_likely(keyed, ["doc_id", "_text_node"], named, ["_id", "_node"])
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_node") == F.col("_node"))
    looked_up = marked.where(F.col("_likely") & ~wordless).join(named.hint("shuffle_hash"), same, "left")
    alone = marked.where(~F.col("_likely") | wordless).select(*docs.columns).union(
        looked_up.where(F.col("_node").isNull()).select(*docs.columns))
    repeated = looked_up.where("_head").dropDuplicates(["_text_node"])
    return alone.union(repeated.select(*docs.columns))
