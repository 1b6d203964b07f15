"""Page extraction, web archives and vector search on small made-up rows."""

from __future__ import annotations

from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinledger.llm import archives, main_text, near_vectors, top_scores
from coinledger.session import new_run_dir


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", ""),
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Fish &amp;\n chips<br>now</article>"
     "<footer>&copy; us</footer>", "Title\nFish & chips now"),
    ("<main><p>One<p>Two <b>bold</b></main><aside><p>Three</p></aside>", "One\nTwo bold"),
    ("<article><p>Kept text</p><div class='comments'><p>First!</p></div><form>Name</form></article>", "Kept text"),
    ("<head><title>T</title><script>var t='</p>';</script><body><article><p>Body</p><style>p{}</style>", "Body"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div class='has-sidebar'><article><h1>Title</h1><p>Kept text</article></div>", "Title\nKept text"),
    ("<main><div class='elementor-widget'><article><p>Kept text</article></div></main>", "Kept text"),
    ("<body><form id=page><nav>Home</nav><main><p>Kept text</main><footer>us</footer></form>", "Kept text"),
    ("<article><header class='entry-header'><h1>Title</h1></header><p>Kept text</article>", "Title\nKept text"),
    ("<article><div class='entry-header'><h1>Title</h1></div><p>Kept text</article>", "Title\nKept text"),
    ("<article><p><span class='share'>Share</span> and share alike</article>", "Share and share alike"),
    (f"<form><div><p>{'word ' * 40}</p><p>{'next ' * 40}</div></form>",
     f"{' '.join(['word'] * 40)}\n{' '.join(['next'] * 40)}"),
    (f"<article><p>Kept<div class='social-history'><p>{'word ' * 90}</div></article>",
     f"Kept\n{' '.join(['word'] * 90)}"),
])
def test_names_of_wrappers_do_not_hide_the_article(html, text):
    assert main_text.main_text(html) == text


def words(count: int, word: str = "word") -> str:
    return " ".join([word] * count)


@pytest.mark.parametrize("html, text", [
    # An article element with long texts that are not its own.
    (f"<article><p>{words(100)}</p><aside><p>{words(80, 'side')}</p></aside><footer>{words(75, 'foot')}</footer>"
     f"<div class=comments><p>{words(90, 'reader')}</p></div></article>", words(100)),
    # An unnamed notice above the article.
    (f"<div><p>{words(40, 'notice')}</p></div><article><h1>Title</h1><p>{words(60)}</p></article>",
     f"Title\n{words(60)}"),
    # Pages without an article element: plain paragraphs, a short list, named boxes, a table.
    (f"<h1>Title here</h1><p>{words(12)}</p>", f"Title here\n{words(12)}"),
    ("<h1>Title</h1><ul><li>one thing<li>two things<li>three</ul>", "Title\none thing\ntwo things\nthree"),
    (f"<div class=top><a href=/>Home</a> <a>News</a></div><div class=content><h2>Head</h2><p>{words(50)}</p>"
     f"<p>{words(5)}</p></div><div class=footer>about us</div>", f"Head\n{words(50)}\n{words(5)}"),
    (f"<table><tr><td><a>Menu</a></td><td><p>{words(50)}</p><p>short one</td></tr></table>",
     f"{words(50)}\nshort one"),
    # The heading stands before the article element.
    (f"<div id=nav><a>x</a></div><h1>Head</h1><article><p>{words(50)}</article>", f"Head\n{words(50)}"),
    (f"<article><p>{words(300_000)}</p></article>", words(300_000)),
])
def test_main_text_of_other_layouts(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("beside", [
    "<div class='related'><article><p>Short teaser</article></div>",
    "<div id='comments'><article class='comment-body'><p>First!</article></div>",
    "<aside><article><p>Short teaser</article></aside>",
])
def test_articles_beside_the_article_are_left_out(beside):
    article = "<p>This is the long text of the page's own article."
    text = "This is the long text of the page's own article."
    assert main_text.main_text(f"<article>{article}</article>{beside}") == text
    assert main_text.main_text(f"<main>{article}{beside}</main>") == text


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<article><p>a b"), (1, "u", "<article><p>a b"), (None, None, None)],
                                  "page_id long, url string, html string")
    assert sorted(map(tuple, main_text.extract_main_text(pages).collect()), key=str) == [
        (1, "u", "a b"), (1, "u", "a b"), (None, None, "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 600
    rows = [(1, "http://a.example/x", long), (5, "http://b.example/", long), (3, None, long), (None, "http://c.example", long),
            (2, "http://a.example/x?q=1", "short"), (4, "http://a.example/y z\r\n", "short"), (6, "bad://[", None),
            (7, "http://a.example/x", "other" * 300)]
    run = new_run_dir(spark, "archive-test")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{run}/warc", 3)
    archives.index_archives(spark, f"{run}/warc", f"{run}/index", lines_per_block=2)
    urls = spark.createDataFrame([r[1:2] for r in rows], "url string")
    lines = archives.look_up(spark, f"{run}/index", archives.url_keys(urls))
    read_back = archives.read_captures(lines).collect()
    assert len(read_back) == len(rows)
    got = {r.page_id: tuple(r)[1:] for r in read_back}
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page_id != 5
        assert got[page_id] == (len(data), sha1(data).hexdigest(), "revisit" if revisit else "response",
                                5 if revisit else None)

    def found(url):
        wanted = spark.createDataFrame([(url,)], "url string")
        return sorted((r.page_id, bytes(r.payload).decode())
                      for r in archives.find_captures(spark, f"{run}/index", wanted).collect())

    assert found("http://a.example/x") == [(1, long), (7, "other" * 300)]  # page 1 revisits page 5
    assert found("http://a.example/y z\r\n") == [(4, "short")]
    assert found("http://nowhere.example") == []


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, near copies, equal ones, and rows that take no part."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i] + 0.05 * rng.standard_normal(16)).tolist(), i % 3) for i in range(20)]
    rows += [(200 + i, base[0].tolist(), 0) for i in range(5)] + [(300, base[0].tolist(), None)]
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1),
           (404, [float("inf")] * 16, 1), (405, [], 1)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)


def test_top_scores_equal_brute_force(vectors):
    rows, frame = vectors
    rows = [*rows, (401, [0.0] * 16, 0)]
    ids, numbers = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows]))
    expected = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = numbers @ numbers[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        expected |= {(int(ids[q]), n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(best)}
    got = top_scores.top_scores(frame, frame.where("vec_id % 20 = 0"), 5, block_rows=16, query_rows=3)
    assert set(map(tuple, got.collect())) == expected


def test_blocks_of_one_length_meet_queries_in_several_tasks(spark):
    queries = spark.createDataFrame([(16, "a"), (16, "b"), (8, "c")], "dims int, query string")
    blocks = spark.createDataFrame([(16, bytes([i])) for i in range(40)], "dims int, ids binary")
    got = top_scores.meet(queries, blocks).select("query", "ids", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.query, bytes(r.ids)) for r in got) == [(q, bytes([i])) for q in "ab" for i in range(40)]
    assert len({r.task for r in got}) > 1


def test_near_vectors_equal_brute_force(vectors):
    rows, frame = vectors
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows)])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    root = np.array([r[0] for r in rows])
    for _ in rows:
        root = np.array([root[near].min() for near in linked])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_vectors.link_vectors(frame, block_rows=7).collect()}
    assert len(got) == len(rows) + 6
    for r, near, component in zip(rows, linked, root, strict=True):
        assert got[r[0]] == (near.sum() - 1, component, r[0] == component)
    assert all(got[i] == (0, i, True) for i in range(400, 406))
    assert near_vectors.link_vectors(frame.limit(0)).count() == 0
