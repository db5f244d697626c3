"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A logistic classifier over a block's length, links and punctuation
gives the cost of calling it boilerplate or content; these costs are the capacities from the source
and to the sink. Elements whose tag, role or class tells what they hold are tied to one of the two.
Edges join blocks that follow each other, blocks with the same parent, and blocks with the telling
element around them, so that splitting them costs too. The minimum cut is the cheapest labelling of the
whole page: it keeps an article's short captions and drops an advert's well-formed sentences.

The classifier is fitted on the blocks of telling elements, whose labels are known, in a sample of the
pages, and held near general weights.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
SILENT = set("script style noscript template title svg math canvas iframe object audio video map".split())
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
ENDS_PARAGRAPH = BLOCKS - {"br"}
#: Which open element a new one closes, and which elements shield it.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
          "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}

CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = set("nav footer aside form menu dialog button select textarea label fieldset".split())
CONTENT_ROLES = {"main", "article"}
BOILERPLATE_ROLES = set("navigation contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
CONTENT_NAMES = set("article content story post entry main body text".split())
BOILERPLATE_NAMES = set(
    "ad ads adbox adslot adsense adunit adwrap advert adverts advertisement advertising sponsor sponsored "
    "sponsors promo promos promotion promoted banner nav navbar navigation menu menubar breadcrumb "
    "breadcrumbs footer sidebar aside comment comments commentlist disqus respond replies reply cookie "
    "cookies consent gdpr notice notices notification alert disclaimer popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended recommendations widget "
    "widgets toolbar pagination pager search skip paywall".split())
#: Names of page headers; inside an article they head the article and stay.
HEADERS = {"header", "masthead", "topbar"}

#: What the classifier knows about a block: 1, length up to 100 characters, share of linked text,
#: whether it is a paragraph or page title, whether it ends like a sentence. And its general weights.
GENERAL = (-1.0, 1.5, -4.0, 1.0, 0.5)
#: How much the general weights count against the sampled blocks when fitting. Pages that mark their
#: parts are often tidier than those that don't, so the sample must not have the whole say.
TRUST = 0.1
#: Pages that the classifier is fitted on, at most.
SAMPLE = 2_000
#: A block's own costs reach up to MOST; edges cost FOLLOWS, SAME_PARENT and, to the telling element
#: around a block, AROUND: more than its own costs and its other edges together.
MOST, FOLLOWS, SAME_PARENT, AROUND = 2.0, 0.5, 1.0, 6.0


class _Blocks(HTMLParser):
    """Cuts a page into blocks: (text, what the classifier knows, parent element, telling element).

    Elements are known by numbers. That of a telling element is negative if it holds boilerplate; 0
    stands for none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[float, ...], int, int]] = []
        # Open elements: tag, number, telling element around, silent.
        self.open = [("", 0, 0, False)]
        self.count = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed; counting them takes a tenth of the time."""
        return j

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, number, around, _ = self.open[-1]
            # Tenths are enough, and let equal blocks be counted together.
            known = (1.0, round(min(len(text) / 100, 1), 1), round(min(1, self.linked / len(text)), 1),
                     float(tag in ("p", "pre", "blockquote", "h1")), float(text[-1] in ".!?…:;\"”»"))
            # A paragraph's parent is what holds it, so that paragraphs side by side share one.
            self.blocks.append((text, known, self.open[-2][1] if tag == "p" else number, around))
        self.parts, self.linked = [], 0

    def close_until(self, tags: set[str], shields: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in shields:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if tag in ENDS_PARAGRAPH:
                self.close_until({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self.close_until(*(set(x.split()) for x in CLOSES[tag]))
        if tag in VOID:
            return
        if tag == "a":
            self.links += 1
            return
        _, _, around, silent = self.open[-1]
        content = around > 0
        own_boilerplate = tag in BOILERPLATE_TAGS or tag in HEADERS and not content
        own_content = tag in CONTENT_TAGS
        if attrs and tag not in ("html", "body"):
            named = {k: v or "" for k, v in attrs}
            role = named.get("role", "").lower()
            names = set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ",
                                                    f"{named.get('class', '')} {named.get('id', '')}").lower()))
            own_boilerplate |= (
                bool(names & BOILERPLATE_NAMES) or role in BOILERPLATE_ROLES
                or not content and (bool(names & HEADERS) or role == "banner")
                or "hidden" in named or named.get("aria-hidden") == "true"
                or "display:none" in named.get("style", "").replace(" ", ""))
            own_content |= role in CONTENT_ROLES or bool(names & CONTENT_NAMES)
        if tag in BLOCKS or own_boilerplate or tag in SILENT:
            if tag not in BLOCKS:
                self.flush()
            self.count += 1
            if around >= 0 and own_boilerplate:
                around = -self.count
            elif not around and own_content:
                around = self.count
            self.open.append((tag, self.count, around, silent or tag in SILENT))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
            return
        if tag in BLOCKS:
            self.flush()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.flush()
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def minimum_cut(gains: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling that loses least: ``gains`` of true over false labels, minus split edges.

    A node whose gain outweighs all its edges has its label for certain and passes its edges on to
    the gains of its neighbours. Maximum flow decides the others.
    """
    gains, near = list(gains), [{} for _ in gains]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    label: list[bool | None] = [None] * len(gains)
    queue = deque(range(len(gains)))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(gains[a]) >= sum(near[a].values()):
            label[a] = gains[a] > 0
            for b, weight in near[a].items():
                gains[b] += weight if label[a] else -weight
                del near[b][a]
                queue.append(b)
    left = [a for a, x in enumerate(label) if x is None]
    for a in left:  # push flow from gains to losses along shortest paths, until none is left
        while gains[a] > 1e-9:
            came, queue, end = {a: a}, deque([a]), None
            while queue and end is None:
                x = queue.popleft()
                for y, room in near[x].items():
                    if room > 1e-9 and y not in came:
                        came[y] = x
                        if gains[y] < -1e-9:
                            end = y
                            break
                        queue.append(y)
            if end is None:
                break
            path, y = [], end
            while y != a:
                path.append((came[y], y))
                y = came[y]
            flow = min(gains[a], -gains[end], *(near[x][y] for x, y in path))
            gains[a] -= flow
            gains[end] += flow
            for x, y in path:
                near[x][y] -= flow
                near[y][x] = near[y].get(x, 0) + flow
    queue = deque(a for a in left if gains[a] > 1e-9)
    for a in queue:
        label[a] = True
    while queue:
        for y, room in near[queue.popleft()].items():
            if room > 1e-9 and not label[y]:
                label[y] = True
                queue.append(y)
    return [bool(x) for x in label]


def _blocks(html: str | None) -> list[tuple[str, tuple[float, ...], int, int]]:
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    return page.blocks


def label_blocks(html: str | None, weights: tuple[float, ...] = GENERAL) -> list[tuple[str, float, bool]]:
    """Every block of the page: its text, its own score (above 0: content) and whether the cut keeps it."""
    blocks = _blocks(html)
    scores = [max(-MOST, min(MOST, sum(w * x for w, x in zip(weights, known)))) for _, known, _, _ in blocks]
    gains, edges = list(scores), {}
    last: dict[int, int] = {}
    telling: dict[int, int] = {}
    for i, (_, _, parent, around) in enumerate(blocks):
        if i:
            edges[i - 1, i] = FOLLOWS
        if parent in last:
            edges[last[parent], i] = edges.get((last[parent], i), 0) + SAME_PARENT
        last[parent] = i
        if around:
            if around not in telling:
                telling[around] = len(gains)
                gains.append(float("inf") if around > 0 else float("-inf"))
            edges[i, telling[around]] = AROUND
    labels = minimum_cut(gains, edges)
    return [(block[0], score, keep) for block, score, keep in zip(blocks, scores, labels)]


def main_text(html: str | None, weights: tuple[float, ...] = GENERAL) -> str:
    """The text of the page's article; empty if there is none."""
    return " ".join(text for text, _, keep in label_blocks(html, weights) if keep)


def _known_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch["html"]:
            rows = [(*known[1:], around > 0) for _, known, _, around in _blocks(html.as_py()) if around]
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)],
                                      ["length", "linked", "paragraph", "sentence", "content"])


def fit_blocks(pages: DataFrame, key: str = "page_id", sample: int = SAMPLE) -> tuple[float, ...]:
    """The classifier's weights, fitted on the blocks of telling elements in at most ``sample`` pages.

    Pages with the lowest hashes of their ``key`` are taken. Equal blocks are counted together on the
    executors, so only a table of fixed size is collected, however long the pages are.
    """
    chosen = pages.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(sample)
    known = ["length", "linked", "paragraph", "sentence", "content"]
    rows = (pages.select(key, "html").join(F.broadcast(chosen), key).select("html")
            .mapInArrow(_known_blocks, "length double, linked double, paragraph double, sentence double, content boolean")
            .groupBy(*known).count().orderBy(*known).collect())
    weights = np.array(GENERAL)
    if not rows:
        return GENERAL
    x = np.array([[1.0, *r[:4]] for r in rows])
    y, n = np.array([float(r["content"]) for r in rows]), np.array([float(r["count"]) for r in rows])
    n /= n.sum()
    for _ in range(50):  # Newton's method, held near the general weights
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + TRUST * (weights - GENERAL)
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + TRUST * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return tuple(map(float, weights))


def extract_main_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Replace ``html`` by ``text``, the article without menus, adverts, notices, comments and markup.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order. Null, empty and textless pages have an empty text. A column
    ``text`` of ``pages`` is replaced; every other column stays. ``key`` chooses the pages that the
    classifier is fitted on; keys may be null or repeated.
    """
    pages = pages.drop("text")
    weights = fit_blocks(pages, key)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                found = [main_text(x.as_py(), weights) for x in part["html"]]
                columns = {c: part[c] for c in part.schema.names if c != "html"}
                yield pa.record_batch(columns | {"text": pa.array(found, pa.string())})

    return pages.mapInArrow(texts, pages.drop("html").withColumn("text", F.lit("")).schema)
