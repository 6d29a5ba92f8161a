"""Page texts and vector search against results worked out by hand or brute force."""

import numpy as np
from pyspark.sql import functions as F

from tracelake.llm import main_text, top_scores
from tracelake.llm.common import table


def test_article_and_marked_blocks():
    page = "<nav>Menu</nav><article><h1>T &amp; U</h1><p>a <b>b</b>c<br>d<p>e<div class='ad box'>buy</div><section id=comments>me</section></article><footer>f</footer>"
    assert main_text.blocks(page) == (["T & U", "a bc d", "e"], [])
    assert main_text.blocks("<p>a<script>if (a<b) '</p>'</script>b<!-- <p> --><p class=intro>c") == ([], ["ab", "c"])
    assert main_text.blocks(None) == ([], [])


def test_what_encloses_an_article_does_not_silence_it():
    article = lambda page: main_text.blocks(page)[0]
    assert article("<form><input name=q><article>Story</article><button>Go</button></form>") == ["Story"]
    assert article('<div class="page with-sidebar"><p>Menu</p><article>Story</article></div>') == ["Story"]
    assert article('<article><p class="search-results">Found</p><p class="ad">Buy</p><div class="share">Tell</div></article>') == ["Found"]
    assert article("<nav><a>Home</a><main><h1>Title</h1><p>Story</p></main>") == ["Title", "Story"]
    # Teasers and readers' comments are no articles, nor is what a wrapper holds beside the article of the page.
    assert article("<div class=comments><article>me</article></div><aside><article>next</article></aside><p>Story</p>") == []
    assert article("<div class=sidebar><article>next</article></div><article>Story</article>") == ["Story"]


def test_pages_of_odd_tables(spark):
    rows = [(1, "http://h.org/1", "<article>A</article>", "old", "k"), (1, "http://h.org/1", "<article>A</article>", "old", "k"), (None, None, "", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, kinds string")
    got = main_text.extract_main_text(pages)
    assert sorted(got.columns) == ["kinds", "page_id", "text", "url"]
    assert sorted(((r.page_id, r.text) for r in got.collect()), key=str) == [(1, "A"), (1, "A"), (None, "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_repeated_runs_of_a_host_go(spark):
    rows = [(i, f"http://h{i % 2}.org/{i}", f"<div>Home News Sport Travel About Contact</div><div>Story{i} number{i}</div>") for i in range(6)]
    rows += [(7, None, None), (8, "nowhere", "<p>Home News Sport Travel About Contact</p>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story{i} number{i}" for i in range(6)} | {7: "", 8: "Home News Sport Travel About Contact"}


def test_only_whole_blocks_that_many_pages_repeat_go(spark):
    menu = "Home News Sport Travel About Contact"
    story = "The old bridge over the river was closed for repairs on Monday"
    phrase = "closed for repairs on Monday morning"
    rows = [(i, f"http://h.org/story?utm_source={i}", f"<div>{menu}</div><p>{story}</p>") for i in range(4)]  # one page at four addresses
    rows += [(i, f"http://h.org/{i}", f"<div>{menu}</div><p>Road{i} is {phrase} says office{i}</p>") for i in range(4, 8)]
    rows += [(8, "http://h.org/8", f"<nav>{menu}</nav><article><p>{menu}</p></article><p>{menu}</p><p>Own note</p>")]
    # Other hosts: markup of two pages tells what the unmarked menu of the third is.
    rows += [(i, f"http://g.org/{i}", f"<nav>{menu}</nav><article>Text{i}</article>") for i in (9, 10)] + [(11, "http://g.org/11", f"<div>{menu}</div><p>Text11</p>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == (
        {i: story for i in range(4)}
        | {i: f"Road{i} is {phrase} says office{i}" for i in range(4, 8)}
        | {8: f"{menu}\nOwn note"}
        | {i: f"Text{i}" for i in (9, 10, 11)}
    )


def test_top_k_equals_brute_force(spark, sf001):
    # Vectors that tie, repeat or can't be used are made up for the test.
    odd = spark.createDataFrame([(900, None), (1000, []), (1100, [None]), (1200, [float("nan")]), (1300, [1.0, 2.0]), (1301, [1.0, 2.0]), (1302, [1.0, 2.0])], "vec_id long, embedding array<float>")
    vectors = top_scores.integer_vectors(table(spark, sf001, "embeddings").select("vec_id", "embedding").union(odd))
    held = {r.vec_id: np.array(r.v) for r in vectors.collect()}
    want = set()
    for q in (i for i in held if i % 100 == 0):
        scores = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q and len(v) == len(held[q]))[:10]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_scores.top_k(vectors, F.col("vec_id") % 100 == 0).collect()} == want
