"""Document operators against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import xxhash

from inkgraph.llm import lines, mixing, passages, quality, sharding, simhash
from tests.conftest import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key string"
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiourstlnè") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, passage = "  A Line that many documents share\t", say(70)
    texts = [say(rng.randint(1, 300)) + (f"\n{shared}\n" if i % 3 == 0 else "\n") + say(60) for i in range(40)]
    texts[7] = texts[3]
    texts[9] = say(30) + " " + passage + " " + say(20)
    texts[21] = passage + "\n" + say(9)
    texts[22] = texts[5].replace(" ", "  ", 3)
    texts += [None, "", " \n\t", "word", "same same " * 400, say(20000), "no break\x1fhere " * 20]
    out = [(i * 3, t, None, [None, "b", "a"][i % 3], None, 1, "k") for i, t in enumerate(texts)]
    return out


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA).repartition(5)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines(spark):
    data = corpus()
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    for i, t, *_ in data:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    want = []
    for i, t, *_ in data:
        given = (t or "").split("\n")
        left = [x for x in given if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want.append((i, len(given), len(given) - len(left), digest("\n".join(left))))
    assert sum(w[2] for w in want) > 5
    assert rows(lines.line_report(frame(spark, data))) == sorted(want)
    assert rows(lines.line_report(frame(spark, data), most_sent=0)) == sorted(want)
    assert lines.line_report(frame(spark, [])).count() == 0


def test_passages(spark):
    data = corpus()
    first = {}
    for i, t, *_ in data:
        w = words(t)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = []
    for i, t, *_ in data:
        w = words(t)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        want.append((i, len(w), len(gone), digest(" ".join(x for j, x in enumerate(w) if j not in gone))))
    assert sum(w[2] > 0 for w in want) >= 3
    assert rows(passages.passage_report(frame(spark, data))) == sorted(want)
    assert passages.passage_report(frame(spark, [])).count() == 0


def test_near_duplicates(spark):
    data = corpus()
    prints = {}
    for i, t, *_ in data:
        w = words((t or "").translate(LOWER))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    want = sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)
    assert rows(simhash.near_duplicate_groups(frame(spark, data))) == want
    kept = simhash.drop_near_duplicates(frame(spark, data + data[:3]))
    assert kept.columns == frame(spark, data).columns
    assert rows(kept, "doc_id") == sorted({(g,) for g in group.values()})


def test_linked_fingerprints(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    near = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for x in base for _ in range(4)]
    signed = [x - (1 << 64) if x >> 63 else x for x in {*base, *near}]
    want = sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    prints = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    assert rows(simhash.close_pairs(prints)) == want
    for most in (0, 1, 2, 4):
        close = sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most)
        assert rows(simhash.close_pairs(prints, most)) == close
    assert simhash.close_pairs(prints.limit(0)).count() == 0


def test_links_of_dense_fingerprints(spark):
    rng = random.Random(3)
    dense = sorted({sum(1 << b for b in rng.sample(range(20), 3)) for _ in range(300)} | {rng.getrandbits(63) for _ in range(50)})
    near = {(a, b) for a in dense for b in dense if a < b and (a ^ b).bit_count() <= 3}
    links = set(rows(simhash.close_pairs(spark.createDataFrame([(x,) for x in dense], "fingerprint long"), every=False)))
    assert links <= near

    def groups(pairs):
        group = {x: x for x in dense}
        for _ in range(12):
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group

    assert groups(links) == groups(near)


def test_quality(spark):
    data = corpus()
    got = {r["doc_id"]: r for r in quality.quality_report(frame(spark, data)).collect()}
    for i, t, *_ in data:
        w = words(t)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        seen = defaultdict(int)
        for x in windows:
            seen[x] += 1
        repeated = {j for k, x in enumerate(windows) if seen[x] > 1 for j in range(k, k + 3)}
        with_words = [x for x in (t or "").split("\n") if words(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(repeated), len(with_words) - len(set(with_words)))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r["base_failed"] and r["kept"])
    assert got[0]["kept"]
    bad = ["WHY SHOUT AT ALL THESE WORDS %d " % i for i in range(60)], ["| 12 | 34 a%d" % i for i in range(60)]
    judged = quality.quality_report(frame(spark, [(i, " ".join(t), None, None, None, 1, "k") for i, t in enumerate(bad)]))
    assert [r["kept"] for r in judged.collect()] == [False, False]


def test_sharding(spark):
    data = corpus() + [(None, "x", None, None, None, 1, "k")] * 3
    got = sharding.shard_documents(frame(spark, data), 8).collect()
    assert len(got) == len(data)
    for s in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in got)
    many = sharding.shard_documents(spark.range(9000).selectExpr("id doc_id", "'t' text"), 8).groupBy("shard").count()
    assert all(1000 < r["count"] < 1250 for r in many.collect())


def test_mixing(spark):
    data = corpus()
    docs = frame(spark, data)
    got = mixing.mixed_amounts(docs).collect()
    size = {i: len(words(t)) for i, t, *_ in data}
    source = {i: s for i, _, _, s, *_ in data}
    assert {r["doc_id"]: r["size"] for r in got} == size
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    target = {source[r["doc_id"]]: r["target"] for r in got}
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    for s in ("a", "b", None):
        taken = sum(r["taken"] for r in got if source[r["doc_id"]] == s)
        assert abs(taken - target[s]) <= 2 * mixing.BLOCK_WORDS + 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = defaultdict(int)
    for r in mixed.collect():
        counts[r["doc_id"]] += len(words(r["text"]))
    assert all(counts[r["doc_id"]] == r["taken"] for r in got)
    assert mixing.mixed_amounts(frame(spark, [])).count() == 0


def test_mixing_repeated_rows(spark):
    data = corpus()
    data += data[:4] * 3 + [(None, "words without an id " * 30, None, None, None, 1, "k")] * 5
    docs = frame(spark, data)
    want, got = defaultdict(int), defaultdict(int)
    for r in mixing.mixed_amounts(docs).collect():
        want[r["doc_id"]] += r["taken"]
    for r in mixing.mix_documents(docs).collect():
        got[r["doc_id"]] += len(words(r["text"]))
    assert {i: n for i, n in want.items() if n} == got


def test_mixing_keeps_neighbours(spark):
    data = [(i, " ".join(f"w{i}_{k}" for k in range(n)), None, f"s{i % 6}", None, 1, "k") for i, n in enumerate([900] * 11 + [5000])]
    docs = frame(spark, data)
    taken = {r["doc_id"]: r["taken"] for r in mixing.mixed_amounts(docs).collect()}
    assert any(n % len(words(data[i][1])) for i, n in taken.items())
    blocks = mixing.mix_blocks(docs).collect()
    for mixed in (mixing.mix_documents(docs).collect(), blocks):
        counts = defaultdict(int)
        for r in mixed:
            assert r["text"].strip() in data[r["doc_id"]][1]
            counts[r["doc_id"]] += len(words(r["text"]))
        assert counts == {i: n for i, n in taken.items() if n}
    slots = defaultdict(list)
    for r in blocks:
        slots[r["shard"], r["slot"]].append((r["at"], len(words(r["text"])), r["source"]))
    assert sorted(slots) == [(0, i) for i in range(len(slots))]
    for held in slots.values():
        assert len({s for *_, s in held}) == 1 and sum(n for _, n, _ in held) <= mixing.BLOCK_WORDS
        assert all(at == sum(n for a, n, _ in held if a < at) for at, *_ in held)


def test_mixing_small_sources(spark):
    data = [(i, "word " * (5 + i), None, f"s{i}", None, 1, "k") for i in range(9)] + [(9, "word " * 3000, None, "t", None, 1, "k")]
    for r in mixing.mixed_amounts(frame(spark, data)).where("source_size < 64").collect():
        assert r["taken"] == r["target"] == 2 * r["size"]


def test_lines_without_id(spark):
    line = "a line that is long enough to count"
    data = [(i, line, None, None, None, 1, "k") for i in (None, 1, 1, 2, 3, None)]
    for most_sent in (0, 100):
        got = lines.line_report(frame(spark, data), most_sent=most_sent).collect()
        assert sorted((str(r["doc_id"]), r["n_dropped"]) for r in got) == [
            ("1", 1), ("1", 1), ("2", 1), ("3", 0), ("None", 0), ("None", 0)]
