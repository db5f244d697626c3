"""Token alignment against a plain version that compares all token ends."""

import collections
import hashlib
import os
import random

import pytest

from tillroll.llm import token_alignment
from tillroll.llm.token_alignment import TokenPair

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def aligned(tokens, rows):
    """Every document's numbers, by sets of token ends."""
    linked, documents, out = [], collections.Counter(), []
    for doc, text in rows:
        a, b = (ids[0].tolist() for ids in tokens.encode([text]))
        a_ends = [sum(len(tokens.a_bytes[x]) for x in a[:i + 1]) for i in range(len(a))]
        b_ends = [sum(len(tokens.b_bytes[x]) for x in b[:i + 1]) for i in range(len(b))]
        groups, begin = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(([x for x, e in zip(a, a_ends) if begin < e <= end],
                           [x for x, e in zip(b, b_ends) if begin < e <= end]))
            begin = end
        linked.append([(x, y) for left, right in groups for x in left for y in right])
        documents.update(set(linked[-1]))
        line = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out.append((doc, len(a), len(b), len(groups), len(linked[-1]), hashlib.sha256(line.encode()).hexdigest() if a else ""))
    highest = collections.Counter()
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    return [row[:5] + (sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links)) + row[5:]
            for row, links in zip(out, linked)]


@pytest.mark.parametrize("wide, stretch, chunk", [(4096, 256, 4 << 20), (3, 7, 50)])
def test_alignment_equals_plain_version(spark, monkeypatch, wide, stretch, chunk):
    for name, value in (("WIDE", wide), ("STRETCH", stretch), ("CHUNK_BYTES", chunk)):
        monkeypatch.setattr(token_alignment, name, value)
    rng = random.Random(5)
    # Made-up texts: special strings, characters that can't be given back, other scripts and noise.
    texts = [None, "", " ", "<|endoftext|> <s> it's", "can't give ▁ back", "the river " * 60, "漢字とかな", "=" * 300] + [
        "".join(rng.choice(" \n\t'sthe1!é\x00漢​　Ａ🙂") for _ in range(rng.randint(1, 300))) for _ in range(30)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "the river")]
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, chunk string")
    found = token_alignment.align_tokens(docs, *FILES)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(aligned(TokenPair(*FILES), rows), key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, *FILES).count() == 0
