"""Exact search, hard negatives and tokenizer alignment against brute force. All rows are made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from inkgraph.llm import alignment, negatives, search, tiles
from tests.conftest import rows

ODD = [None, [], [0.0] * 12, [float("nan")] * 12, [1.0] * 11 + [None], [float("inf")] * 12, [1e30] * 12, [0.5] * 3]


def vectors(labels=False):
    """Clustered vectors with copies and ties, odd ones, a repeated id and a row without an id."""
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((6, 12))[rng.integers(0, 6, 300)] + rng.normal(0, 0.4, (300, 12))).astype(np.float32)
    x[200:230] = x[0]
    data = [[i, v.tolist(), int(rng.integers(0, 3))] for i, v in enumerate(x)]
    data += [[300 + i, v, i % 3] for i, v in enumerate(ODD)]
    data += [[5, data[5][1], data[5][2]], [None, data[5][1], 1]]
    if labels:
        data[7][2] = None
    return data


def whole(data, scale):
    """Ids, labels and whole numbers of the rows that take part."""
    kept = {}
    for i, v, label in data:
        if i is not None and label is not None and v is not None and all(c is not None and np.isfinite(c) and abs(c) < 1e20 for c in v):
            kept[i] = label, np.floor(np.pad(np.array(v, float), (0, 12 - len(v))) * scale).astype(int)
    return kept


def test_search(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS", 64)
    monkeypatch.setattr(tiles, "QUERIES", 8)
    data = vectors()
    kept = whole(data, 64)
    want = []
    for q in (i for i in kept if i % 10 == 0):
        order = sorted((-int(kept[q][1] @ v), i) for i, (_, v) in kept.items() if i != q)[:7]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, score int")
    assert rows(search.nearest_vectors(df, 10, 7)) == sorted(want)
    assert len(rows(search.nearest_vectors(df.where("vec_id in (1, 2, 10)"), 10, 7))) == 2
    assert rows(search.nearest_vectors(df.limit(0), 10, 7)) == []


def test_search_of_sparse_rows(spark):
    q = spark.createDataFrame([(1, [70_000, 3], [2, 5]), (9, [], [])], "query_id long, terms array<int>, weights array<long>")
    r = spark.createDataFrame([(1, [3], [9]), (2, [3, 4], [1, 8]), (3, [70_000], [-1]), (4, [8], [1])], "vec_id long, terms array<int>, weights array<long>")
    assert rows(search.top_rows(q, r, 2)) == [(1, 1, 2, 5), (1, 2, 4, 0), (9, 1, 1, 0), (9, 2, 2, 0)]


def test_negatives(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS", 64)
    monkeypatch.setattr(tiles, "QUERIES", 8)
    monkeypatch.setattr(negatives, "PORTION", 4)
    data = vectors(labels=True)
    kept = whole(data, 256)
    want = []
    for a in (i for i in kept if i % 10 == 0):
        label = kept[a][0]
        ranked = sorted((-int(kept[a][1] @ v), i, l) for i, (l, v) in kept.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            want += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(near)]
    assert len(want) > 300
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    assert rows(negatives.hard_negatives(df, every=10)) == sorted(want)
    assert rows(negatives.hard_negatives(df.limit(0))) == []


def test_index_skips_what_cannot_count():
    """Two far groups: an anchor in one never has the other scored."""
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.integers(90, 110, (500, 8)), rng.integers(-110, -90, (500, 8))])
    index = negatives.MultiIndex(x, [negatives._fit(h.astype(float)) for h in np.split(x, 2, axis=1)])
    seen = []
    for part, bound in index.visit(x[0]):
        assert len(seen) + len(part) == len(x) or bound >= max((x @ x[0])[np.setdiff1d(np.arange(len(x)), [*seen, *part])])
        seen += part.tolist()
    assert sorted(seen) == list(range(len(x)))
    assert next(bound for part, bound in index.visit(x[0]) if len(part) >= 512) < 0


TEXTS = ["It's a test.", "Ärger, naïve café", None, "", "你好 world", "a  b\n\n\tc ", "<|endoftext|> </s> <unk>", "▁ block", "🎉 party\r\n",
         "The the the the", "x" * 3000, "It's a test."]


def test_alignment(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PORTION", 40)
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0]), (None, "The end")]
    found, documents = [], defaultdict(int)
    for i, text in docs:
        whole = " " + (text or "")
        a = [(t, first.decode([t]).encode()) for t in first.encode(whole, add_special_tokens=False).ids]
        spans, groups, links = [[], []], [], Counter()
        at = 0  # characters of A's tokens may be cut, so their bytes are found by decoding ever longer prefixes
        ids = [t for t, _ in a]
        byte_of = alignment._byte_characters()
        for t in ids:
            size = len([byte_of[c] for c in first.id_to_token(t)])
            spans[0].append((t, at, at + size))
            at += size
        at = 0
        for t in second.encode(text or ""):
            piece = second.id_to_piece(t)
            size = 1 if second.is_byte(t) else len(piece.replace("▁", " ").encode())
            spans[1].append((t, at, at + size))
            at += size
        if not text or "▁" in text:
            spans = [[], []]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(t) for t, s, e in side if start <= s and e <= end) for side in spans))
        for t, s, e in spans[0]:
            for u, v, w in spans[1]:
                if max(s, v) < min(e, w):
                    links[t, u] += 1
        for pair in links:
            documents[pair] += 1
        found.append((i, len(spans[0]), len(spans[1]), groups, links))
    most = defaultdict(int)
    for (t, _), n in documents.items():
        most[t] = max(most[t], n)
    want = [(i, a, b, len(g), sum(links.values()), sum(n for p, n in links.items() if documents[p] == most[p[0]]),
             sum(n * documents[p] for p, n in links.items()), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
            for i, a, b, g, links in found]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("links", alignment.F.lit("mine"))
    key = lambda r: (r[0] is None, r)
    for common in (alignment.COMMON, 3):  # with 3, most links are shuffled
        monkeypatch.setattr(alignment, "COMMON", common)
        assert sorted(map(tuple, alignment.alignment_report(df, *files).collect()), key=key) == sorted(want, key=key)
    assert rows(alignment.alignment_report(df.limit(0), *files)) == []
