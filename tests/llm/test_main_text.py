"""Main text of made-up pages with every part that does not belong to it."""

import random

from ledgerlens.llm.main_text import extract_main_text, main_text, place_weights

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home page</a></li></ul></nav><!-- ad <p>no</p> -->
<div class="cookie-notice">We use cookies, a lot of cookies, and more words than the article has in it, all for you.</div>
<article><h1>Head</h1><p><b>One  &amp;amp;\n two&nbsp;three.<br><p>Caf&eacute; &lt;b&gt;<br>next<div class="ad">Buy many things now</div><p>%s</p><p>End.</p></article>
<aside>More to read</aside><section id="comments"><p>I like this article very much and want to say so at length.</p></section>
<form><label>Mail</label></form><footer>&copy; us</footer></body></html>"""
BODY = " ".join(f"word{i}" for i in range(40))
TEXT = "\n\n".join(["Head", "One &amp; two three.", "Café <b> next", BODY, "End."])


def test_parts_that_go_and_stay(spark):
    plain = "<body><div class=menu><p>a b c d</p></div><div><p>%s</p><p>Short.</p></div><div><ul><li>x<li>y</ul></div></body>" % BODY
    rows = [(1, "u", PAGE % BODY), (2, None, None), (3, "u", ""), (4, "u", "no tags & no end &am"), (5, "u", plain), (6, "u", (PAGE % BODY)[:-600]), (None, "u", "<p>a<"), (1, "u", PAGE % BODY)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS place")
    out = extract_main_text(pages, place_weights(pages)).collect()
    found = {(r.page_id, r.url): r.text for r in out}
    assert len(out) == 8 and all(r.n_chars == len(r.text) for r in out)
    assert found[1, "u"] == TEXT and found[2, None] == found[3, "u"] == ""
    assert found[4, "u"] == "no tags & no end &am" and found[5, "u"] == BODY + "\n\nShort."
    assert found[6, "u"].startswith("Head\n\nOne")


def test_articles_shorter_than_what_surrounds_them():
    assert main_text("<nav>a b c d e f g</nav><article><h1>Be.</h1></article><footer>x y z</footer>", {}) == "Be."
    assert main_text("<article><p>" + "a < " * 50_000, {}).startswith("a < a")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages, place_weights(pages)).collect() == []


def test_names_do_not_set_articles_aside():
    page = "<body><div class=menu>Home page</div><div class='content has-sidebar'>%s<div class='sidebar'>More to read</div></div></body>"
    for article in ("<article class='post comments-open'><p>%s</p></article>", "<main id=share><p>%s</p></main>", "<div class='no-header'><article><p>%s</p></article></div>"):
        assert main_text(page % (article % BODY), {}) == BODY
    comments = "<main><article><p>%s</p></article><div id=comments><article class='comment-body'><p>I like it.</p></article></div></main>"
    assert main_text(comments % BODY, {}) == BODY


def test_parts_of_an_article_stay():
    """Headers, notices and related work within an article are its text."""
    for part in ("<header class='entry-header'><h1>Head</h1></header>", "<section class='related-work'><p>Head</p></section>", "<p id='notice'>Head</p>"):
        assert main_text(f"<header><p>Site</p></header><article>{part}<p>{BODY}</p><div class='share-buttons'>Share it</div></article>", {}) == f"Head\n\n{BODY}"


def test_end_tags_may_be_left_out():
    assert main_text(f"<article><p class='ad'>Buy<p>{BODY}<p>End.</article>", {}) == f"{BODY}\n\nEnd."
    assert main_text(f"<article><p>{BODY}</p><ul><li class='ad'>Buy<ul><li>more</ul> now<li>Stay</ul><p>End.</article>", {}) == f"{BODY}\n\nStay\n\nEnd."
    assert main_text(f"<article><table><tr><td class='ad'>Buy<td>{BODY}<tr><td>End.</table></article>", {}) == f"{BODY}\n\nEnd."


def test_a_headline_above_the_text():
    page = "<body><div class=menu><p>a b</p></div><div class=page><h1>Head</h1><p>By me</p><div class=text><p>%s</p><p>End.</p></div></div><div><p>x</p></div></body>"
    assert main_text(page % BODY, {"div p": 1.0}) == f"Head\n\nBy me\n\n{BODY}\n\nEnd."


def test_best_run_against_a_search_over_all_runs():
    draw = random.Random(6)
    for _ in range(200):
        blocks = [(draw.choice(["p", "li", "h2"]), draw.randint(1, 12)) for _ in range(draw.randint(1, 9))]
        page = "".join(f"<{tag}>{' '.join(f'{i}w' for _ in range(n))}</{tag}>" for i, (tag, n) in enumerate(blocks))
        weights = {" p": 1.0, " li": -1.0, " h2": 0.3}
        tags = {i: 2.0 if i else 1.0 for i in range(len(blocks))}
        score = lambda low, high: sum(n * weights[f" {tag}"] for tag, n in blocks[low:high]) - 1 - sum(tags[i] for i in range(low + 1, high))
        best = max((score(low, high), -low, -high) for low in range(len(blocks)) for high in range(low + 1, len(blocks) + 1))
        found = main_text(page, weights).split("\n\n") if main_text(page, weights) else []
        if best[0] > 0:
            first, last = int(found[0].split("w")[0]), int(found[-1].split("w")[0])
            assert abs(score(first, last + 1) - best[0]) < 1e-9
        else:
            assert found == []
