"""Keywords, acronyms, core levels and road load against plain Python on small random input."""

import math
import random
from collections import Counter, defaultdict

from inkgraph.operators import vocabulary
from inkgraph.plans import road_jobs

LINES = "doc_id long, line_no long, text string"


def plain(df):
    return sorted(map(tuple, df.collect()))


def test_keywords_by_definition(spark):
    rng = random.Random(3)
    lines = [(rng.randrange(6), i, " ".join(rng.choice(["Cat", "dog", "DOG", "emu", "a1b", "-"]) for _ in range(rng.randrange(6)))) for i in range(30)]
    lines += [(9, 1, None), (10, 1, "only")]
    counts = defaultdict(Counter)
    for doc, _, text in lines:
        for word in "".join(c if c.isalpha() else " " for c in text or "").lower().split():
            counts[doc][word] += 1
    df = Counter(w for words in counts.values() for w in words)
    want = []
    for doc, words in counts.items():
        score = {w: n * math.log(len(counts) / df[w]) for w, n in words.items()}
        order = sorted(words, key=lambda w: (-round(score[w], 6), w))[:3]
        want += [(doc, i + 1, w, words[w], df[w], round(score[w], 9)) for i, w in enumerate(order)]
    got = vocabulary.document_keywords(spark.createDataFrame(lines, LINES), k=3)
    assert [(*r[:5], round(r[5], 9)) for r in plain(got)] == sorted(want)


def test_acronyms_by_definition(spark):
    rng = random.Random(5)
    some = ["alpha", "Beta", "beat", "AB", "ABBA", "ABABAB", "bar", "an", "b", "A"]
    lines = [(d, i, " ".join(rng.choice(some) for _ in range(rng.randrange(9)))) for d in range(4) for i in range(25)]
    lines += [(7, 1, "XYZ stands alone"), (8, 1, None), (9, 1, "alpha beta")]
    docs = defaultdict(list)
    for doc, _, text in lines:
        docs[doc] += (text or "").split()
    uses, phrases = Counter(), defaultdict(Counter)
    for words in docs.values():
        held = Counter(w for w in words if len(w) > 1 and w.isupper())
        uses += held
        for acronym in held:
            for i in range(len(words) - len(acronym) + 1):
                run = words[i:i + len(acronym)]
                if "".join(w[0] for w in run).upper() == acronym:
                    phrases[acronym][" ".join(run).lower()] += 1
    want = []
    for acronym, n in uses.items():
        found = phrases[acronym]
        best = min(found, key=lambda p: (-found[p], p), default=None)
        want.append((acronym, n, len(found), best, found[best] if best else 0))
    assert any(len(a) > vocabulary.HEAD and p for a, _, _, p, _ in want)
    assert plain(vocabulary.acronym_glossary(spark.createDataFrame(lines, LINES), block_size=4)) == sorted(want)


def routes_by_length(roads, source, weighted, cap):
    """Per vertex the least ``(cost, edges, path from its end)`` of at most ``cap`` edges."""
    used = [(a, b, w if weighted else 1) for a, b, w in roads if w is not None or not weighted]
    best = {source: (0, 0, (source,))} if any(source in e[:2] for e in used) else {}
    for _ in range(cap or 40):
        new = dict(best)
        for a, b, w in used:
            if a in best:
                cost, edges, path = best[a]
                new[b] = min(new.get(b, (math.inf,)), (cost + w, edges + 1, (b, *path)))
        best = new
    return best


def test_segment_load_with_and_without_caps(spark, tmp_path):
    rng = random.Random(11)
    roads = [(rng.randrange(12), rng.randrange(12), rng.choice([None, 0, 1, 1, 2, 4])) for _ in range(45)]
    schema = "request_id long, source long, target long, max_rounds int, mode string"
    for name, caps in (("capped", [None, 0, 2, 3, 4]), ("free", [None, -1]), ("unanswered", [1])):
        sources = [99] if name == "unanswered" else [0, 0, 3, 99]
        asked = [(i, rng.choice(sources), rng.randrange(12), rng.choice(caps), rng.choice(["weighted", "weighted ", None])) for i in range(40)]
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(roads, "src long, dst long, weight long").write.parquet(f"{folder}/road_edges.parquet")
        spark.createDataFrame(asked, schema).write.parquet(f"{folder}/route_requests.parquet")
        want = Counter()
        for _, source, target, cap, mode in asked:
            found = routes_by_length(roads, source, mode == "weighted", cap if cap and cap > 0 else None).get(target)
            path = found[2][::-1] if found else ()
            want.update(zip(path, path[1:]))
        assert plain(road_jobs.segment_load(spark, folder)) == sorted((*s, n) for s, n in want.items())
