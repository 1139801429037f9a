"""Main texts of pages; all pages are made up for the test."""

import random
import time

from samples import prose

from textenrich.llm import site_styles
from textenrich.llm.site_styles import main_texts

PAGE = """<html><head><title>t</title><style>p {{}}</style></head><body>
<nav><a href="/">Home</a></nav><div class="sidebar">Popular</div>
<article><h1>Title {0}</h1><p>First &amp; only &lt;{0}&gt;
  text.</p><script>var x = "</p>";</script><p>Second<br>line.</p></article>
<div id="comments"><p>Great post {0}</p></div><footer>Imprint</footer></body></html>"""


def texts(spark, pages):
    frame = spark.createDataFrame([(i, u, h, "own") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, frame string")
    return {r["page_id"]: r["text"] for r in main_texts(frame).collect()}


def test_article_without_frame(spark):
    got = texts(spark, [("http://a.example/1", PAGE.format(1)), (None, None), ("http://a.example/2", ""), (None, "plain < text")])
    assert got == {0: "Title 1\n\nFirst & only <1> text.\n\nSecond line.", 1: "", 2: "", 3: "plain < text"}


def test_branches_repeated_over_a_site_are_removed(spark):
    page = "<body><div class='x'><p>Same words on every page.</p></div><div class='y'><p>Story number {}.</p></div></body>"
    got = texts(spark, [(f"http://b.example/{i}", page.format(i)) for i in range(40)] + [("http://c.example/", page.format(99))])
    assert got.pop(40) == "Same words on every page.\n\nStory number 99."
    assert got == {i: f"Story number {i}." for i in range(40)}


def test_repeats_inside_the_article_are_removed(spark):
    page = "<body><article><div class='x'>Same words.</div><p>Story <b>number</b> {}.</p></article></body>"
    got = texts(spark, [(f"http://d.example/{i}", page.format(i)) for i in range(40)])
    assert got == {i: f"Story number {i}." for i in range(40)}


def test_repeats_inside_the_article_are_removed_on_small_sites_too(spark):
    page = "<body><article><div class='x'>Same words.</div><p>Story <b>number</b> {}.</p></article></body>"
    got = texts(spark, [(f"http://d.example/{i}", page.format(i)) for i in range(3)])
    assert got == {i: f"Story number {i}." for i in range(3)}


def test_story_outside_of_article_elements_stays(spark):
    page = "<body><div class='x'><p>A rather long story, number {0}.</p></div><article>Teaser {0}</article></body>"
    want = "A rather long story, number {0}.\n\nTeaser {0}"
    got = texts(spark, [(f"http://e.example/{i}", page.format(i)) for i in range(3)] + [("http://f.example/", page.format(3))])
    assert got == {i: want.format(i) for i in range(4)}


def test_copied_pages_keep_their_story(spark):
    page = "<body><div id='post-{0}'><p>Story number {0}.</p></div></body>"
    got = texts(spark, [(f"http://g.example/{i}", page.format(i // 2)) for i in range(8)])
    assert got == {i: f"Story number {i // 2}." for i in range(8)}


def test_names_alone_never_hide_the_story(spark):
    story = "<h1>Title {0}</h1><p>Story number {0}.</p>"
    pages = [
        "<div class='content with-sidebar'>" + story + "</div>",
        "<div class='site has-sidebar'><article>" + story + "</article></div>",
        "<div class='sidebar-left'><div><main>" + story + "</main><div class='comments'><article>Nice {0}</article></div></div></div>",
        "<article><div class='entry-header'><h1>Title {0}</h1></div><p class='social'>Story number {0}.</p></article>",
        "<div class='entry-header'><h1>Title {0}</h1></div><div>Story number {0}.</div>",
    ]
    for alone in (True, False):
        hosts = ["{}{}.example".format(i, "" if alone else "many") for i in range(len(pages))]
        rows = [(f"http://{h}/{n}", p.format(n)) for h, p in zip(hosts, pages) for n in range(1 if alone else 4)]
        assert texts(spark, rows) == {i: "Title {0}\n\nStory number {0}.".format(u[-1]) for i, (u, _) in enumerate(rows)}


def test_numbers_in_names_do_not_part_the_pages_of_a_site(spark):
    page = "<article id='post-{0}'><div class='x{0}'>We use cookies.</div><p>Story number {0}.</p></article>"
    got = texts(spark, [(f"http://h.example/{i}", page.format(i)) for i in range(5)])
    assert got == {i: f"Story number {i}." for i in range(5)}


def test_a_site_with_known_texts(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for i in range(60):
        story = [" ".join(prose(rng, rng.randrange(5, 40))) for _ in range(rng.randrange(1, 6))]
        aside, seen = (" ".join(prose(rng, 8)) for _ in range(2))
        body = "".join(f"<p>{p}</p>" for p in story)
        rows.append((f"http://i{i % 3}.example/{i}", (
            f"<nav>{aside}</nav><div class='top'>Daily news</div><div class='advert-{i}'>{seen}</div><div id='story-{i}'>{body}"
            f"<div class='tools'>Print this</div></div><div id='comments'><div>{aside}</div></div><p>All rights reserved</p>"
        )))
        want[i] = "\n\n".join(story)
    assert texts(spark, rows) == want


def test_columns_of_the_pages_stay(spark):
    row = ("own", "own", 1, "http://a.example", "<p>x</p>")
    frame = spark.createDataFrame([row], "frame string, host string, text int, url string, html string")
    assert main_texts(frame).first().asDict() == {"frame": "own", "host": "own", "url": "http://a.example", "text": "x"}


def test_deep_nesting_takes_linear_time():
    def seconds(depth):
        start = time.process_time()
        page = site_styles.read_page("<div>x" * depth + "</b>" * depth, record=True)
        assert len(page.blocks) == depth
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 30 * seconds(4_000) + 0.5


def test_empty_table(spark):
    assert texts(spark, []) == {}
