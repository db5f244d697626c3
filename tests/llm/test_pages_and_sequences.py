"""Main text, archives and packing: cut against enumeration, and exact round trips."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from tillroll.llm import archives, jobs, main_text, packing

# A made-up page with the usual surroundings of an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
<header id="top"><h2>Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to improve this long and friendly site.</p></div>
<article><header><h1>Head&amp;line</h1></header><p>First <b>par</b>agraph,&nbsp;with
 a <a href=x>link</a>.<p>Second.<aside>Related things</aside><div class="ad">Buy this now.</div>
<form><input><label>Name</label></form><script>var x = "</p>";</script><p>Last one</article>
<section id="comments"><article><p>A reader wrote this long comment about it.</p></article></section>
<footer>&copy; 2020</footer></body></html>"""


def test_only_the_article_is_left(spark):
    text = "Head&line First paragraph, with a link. Second. Last one"
    assert main_text.main_text(PAGE) == text
    assert main_text.main_text("<div><p>" + "A long plain sentence follows here. " * 6 + "<p>Short</div><ul><li><a>x</a></ul>") == (
        "A long plain sentence follows here. " * 6 + "Short")
    pages = spark.createDataFrame([(1, PAGE, "u"), (1, None, "u"), (None, "<p", None)], "page_id long, html string, text string")
    assert sorted(r.text for r in main_text.extract_main_text(pages).collect())[-1] == text


def test_minimum_cut_is_the_best_labelling():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 7)
        gains = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): rng.random() * 1.5 for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def worth(labels):
            return sum(g for g, x in zip(gains, labels) if x) - sum(w for (i, j), w in edges.items() if labels[i] != labels[j])

        best = max(map(worth, itertools.product((False, True), repeat=n)))
        assert worth(main_text.minimum_cut(gains, edges)) == pytest.approx(best)


def test_cut_overrules_a_blocks_own_score():
    """Made-up page: neighbours alone tell a caption from a label, and an advert from an article."""
    sentence = "A long plain sentence that reads like any other sentence of a well written article does. "
    page = (f"<div><p>{sentence}<div>Caption</div><p>{sentence * 2}</div>"
            f"<aside><p>{sentence}Buy it now.</aside><article><h2>Part</h2><ul><li><a href=x>Linked</a></ul></article>")
    labels = {text.split()[0]: (score > 0, keep) for text, score, keep in main_text.label_blocks(page)}
    assert labels["Caption"] == (False, True)
    assert labels["Part"] == labels["Linked"] == (False, True)
    assert main_text.label_blocks(f"<aside><p>{sentence}</aside>")[0][1:] == (pytest.approx(1.85), False)
    assert "Buy" not in main_text.main_text(page)


def test_block_classifier_learns_from_marked_pages(spark):
    """Made-up pages whose articles are lists of links, which the general weights call boilerplate."""
    html = "<article>" + "<li><a href=x>Entry</a>" * 9 + "</article><nav><p>Some words of no use.</nav>"
    pages = spark.createDataFrame([(i if i else None, html if i % 9 else None) for i in range(60)],
                                  "page_id long, html string")
    length, linked, paragraph = main_text.fit_blocks(pages)[1:4]
    assert linked > main_text.GENERAL[2] and paragraph < main_text.GENERAL[3]
    assert main_text.fit_blocks(pages.limit(0)) == main_text.GENERAL
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_archives_give_every_page_back(spark, scratch):
    long = "é" * 60
    rows = [(3, "http://a b", long), (1, None, long), (2, "u", "short"), (5, "u", "short"), (7, "u", None),
            (8, "u", "z" * 3_000_000), (9, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archives.write_archives(pages, scratch)
    got = {r.page_id: r for r in archives.read_archives(index).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page in (3, 9) else ("response", None))
        assert r.payload is None or bytes(r.payload) == payload
    # Any Zstandard reader sees one plain WARC file.
    with open(index.first().file.removeprefix("file:"), "rb") as file:
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read(9) == b"WARC/1.1\r"


def test_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(jobs.default_tokenizer())
    rng = random.Random(3)
    alphabet = " \n\t'sab1!é\x1c\u0085漢​　"
    texts = [None, "", "<|endoftext|> it's", "word " * 5000] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(packing.pack_documents(docs, jobs.default_tokenizer()).collect(), key=lambda r: (r.doc_id, r.piece))
    for doc, own in itertools.groupby(rows, key=lambda r: r.doc_id):
        ids, at = full.encode(texts[doc] or "", add_special_tokens=False).ids + [0], 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            assert r.length == 2048 or r.piece == 0
            at += r.length
        assert at == len(ids)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 2048) + 2


def test_packing_is_as_tight_with_many_partitions(spark):
    lengths = [random.Random(i).randint(1, 900) for i in range(3000)]
    pieces = spark.createDataFrame([(i, 0, n, None) for i, n in enumerate(lengths)], "doc_id long, piece int, length long, offset string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 200):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            packed = packing.pack_pieces(pieces).select("sequence_id").distinct().count()
            assert packed <= -(-sum(lengths) // 2048) + 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
