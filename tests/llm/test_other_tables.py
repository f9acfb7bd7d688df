"""Vectors, tokens, conversations and pages. All rows are made up for the tests."""

import os
import random

import numpy as np
import tiktoken

from inkgraph.llm import bpe, chat, embeddings, pages
from tests.conftest import rows


def test_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((150, 24))
    x = np.concatenate([x, x[:60] + rng.normal(0, 0.2, (60, 24)), x[:5], x[:5] * 1e-20]).astype(np.float32)
    data = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0] * 23 + [None], [float("inf")] * 24]
    data += [(1000 + i, v) for i, v in enumerate(odd)]
    u = x.astype(float)
    u /= np.linalg.norm(u, axis=1)[:, None]
    linked = (u @ u.T >= 0.95) & ~np.eye(len(u), dtype=bool)
    label = np.arange(len(u))
    for _ in u:
        label = np.array([min([label[i], *label[linked[i]]]) for i in range(len(u))])
    want = [(i, int(linked[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(len(u))]
    want += [(1000 + i, 0, 1000 + i, True) for i in range(len(odd))]
    assert linked.sum() > 40
    assert rows(embeddings.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"))) == want


def test_vectors_are_compared_in_parts_without_being_copied(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART", 300)
    rng = np.random.default_rng(5)
    x = rng.standard_normal((2000, 64))
    x[1000:1400] = x[:400] + 0.2 * rng.standard_normal((400, 64))
    x[1400:1500] = x[7]
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    written = lambda: spark.sparkContext._jsc.sc().statusStore().executorList(False).head().totalShuffleWrite()
    before = written()
    found = rows(embeddings.near_duplicate_vectors(table), "vec_id", "n_links")
    assert found == list(enumerate(links.tolist()))
    assert written() - before < 10 * x.size * 4


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_tokens(spark):
    v = bpe.Vocabulary(ranks())
    real = tiktoken.Encoding("same", pat_str=r"(?s).+", mergeable_ranks=v.ranks, special_tokens={})
    rng = random.Random(1)
    piece = lambda n: "".join(rng.choice("aeiothnrsdlé  -=1") for _ in range(n)).encode()
    for _ in range(2000):
        data = piece(rng.randint(1, 40)).decode()
        assert bpe.PrefixEncoder(v, data.encode()).encode() == real.encode_ordinary(data)
    grown = bpe.PrefixEncoder(v)
    for _ in range(20):
        grown.append(piece(11))
    assert grown.encode() == bpe.PrefixEncoder(v, grown.data).encode()
    long = bpe.PrefixEncoder(v, piece(3000))
    redone = long.replace(500, 510, b"something else")
    assert long.last == bpe.PrefixEncoder(v, long.data).last and redone < 1000
    texts = [(1, "It's  a test.\n\n 123 你好"), (2, None), (3, ""), (3, "<|endoftext|>" * 3)]
    coder = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = df.withColumn("ids", coder.encode(df["text"])).withColumn("back", coder.decode("ids")).collect()
    split = tiktoken.Encoding("split", pat_str=bpe.PATTERN, mergeable_ranks=v.ranks, special_tokens={})
    for r in got:
        assert np.frombuffer(r["ids"], "<u4").tolist() == split.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()


def test_conversations(spark):
    tricky = r"\### <|role|> <\|end|> <\\|text|> $1 |> <"
    data = [(1, 2, "assistant", tricky), (1, 1, "user", "hi\n"), (1, 3, "assistant", "more"), (1, 3, "assistant", "more"),
            (2, 1, None, None), (3, 1, "odd <|text|> role", ""), (3, None, "user", "|end|>\n")]
    df = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df)
    got = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["loss"]) for r in out.select(
        "conv_id", chat.read_turns(out["formatted"]).alias("t"),
        chat.read_trained_text(out["formatted"], out["loss_spans"]).alias("loss")).collect()}
    assert got == {
        1: ([("user", "hi\n"), ("assistant", tricky), ("assistant", "more"), ("assistant", "more")], tricky + "moremore"),
        2: ([("", "")], ""),
        3: ([("user", "|end|>\n"), ("odd <|text|> role", "")], "")}
    assert out.where("conv_id = 1").head()["formatted"].count("<|role|>assistant") == 1


def test_pages(spark):
    article = ("<head><title>T</title></head><nav><li>Menu</nav><header>Site</header><article><h1>A &amp; B</h1><p><b>One<br>two"
               "<p>Three</p><div class='comments'><p>Nice!</p></div><script>if (a < b) '</p>'</script><p hidden>no<p>Four</article>"
               "<footer>End</footer>")
    assert pages.main_text(article) == "A & B\n\nOne two\n\nThree\n\nFour"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<!-- only") == ""
    # no article is marked: what all pages of the site share at one place is furniture
    plain = "<body><div class=top><p>Welcome to our site</div><div class=text><p>Story {0}<p>It went on {0}</div>"
    data = [(i, f"http://Site.example/{i}", plain.format(i)) for i in range(20)]
    data += [(50, None, plain.format(50)), (51, "http://other.example", None)]
    got = dict(rows(pages.extract_main_text(spark.createDataFrame(data, "page_id long, url string, html string")), "page_id", "text"))
    assert all(got[i] == f"Story {i}\n\nIt went on {i}" for i in range(20))
    assert got[50] == "Welcome to our site\n\nStory 50\n\nIt went on 50" and got[51] == ""


def page_texts(spark, htmls):
    data = [(i, f"http://site.example/{i}", h) for i, h in enumerate(htmls)]
    return [t for _, t in rows(pages.extract_main_text(spark.createDataFrame(data, "page_id long, url string, html string")),
                               "page_id", "text")]


def test_pages_with_articles(spark):
    # furniture inside main goes, and a story beside short articles stays
    inside = "<main><div class=box><p>Read this site every day</div><div class=text><p>Story {0}<p>It went on {0}</div></main>"
    assert page_texts(spark, [inside.format(i) for i in range(20)]) == [f"Story {i}\n\nIt went on {i}" for i in range(20)]
    beside = "<div class=text><p>Story {0} went on and on and on</div><article>More {0}</article>"
    assert all(f"Story {i} went on" in t for i, t in enumerate(page_texts(spark, [beside.format(i) for i in range(20)])))
    assert "Story 1 went on" in pages.main_text(beside.format(1))


def test_pages_with_telling_classes():
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "comments-open"):
        for tag in ("article", "main", "div"):
            page = f"<body><div class='{name}'><{tag}><p>The story</{tag}></div><div class='sidebar'>Links</div>"
            assert pages.main_text(page) == "The story"
        assert pages.main_text(f"<main class='{name}'>The story</main>") == "The story"
    assert pages.main_text("<form><div>The story</div></form>") == "The story"


def test_pages_with_many_copies(spark):
    page = "<div class=top><p>Welcome to our site</div><div class=text><p>Story {0}<p>It went on {0}</div>"
    numbers = [*range(20), *[99] * 300]
    assert page_texts(spark, [page.format(i) for i in numbers]) == [f"Story {i}\n\nIt went on {i}" for i in numbers]


def test_pages_of_small_sites(spark):
    page = "<div class=top><p>Welcome to our site</div><div class=text><p>Story {0}<p>It went on and on {0}</div>"
    assert page_texts(spark, [page.format(i) for i in range(3)]) == [f"Story {i}\n\nIt went on and on {i}" for i in range(3)]
    # one story under three headlines is not furniture
    story = "<div class=top><p>Headline {0}</div><div class=text><p>The same story, told at some length</div>"
    assert all("The same story" in t for t in page_texts(spark, [story.format(i) for i in range(3)]))
