"""Main text, URL verdicts and vector search on made-up rows."""

from collections import Counter

import numpy as np
import pytest

from marquee.llm.main_text import extract_main_text, main_text
from marquee.llm.url_rules import judge_urls
from marquee.llm.vector_search import top_inner_products

ARTICLE = "<h1>A title</h1><p>First <b>par</b>t, with&nbsp;more &amp; more.<p>Short.</p><ul><li>One<li>Two</ul>"
TEXT = "A title First part, with more & more. Short. One Two"


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>x</title></head><body><nav><a href=/>Home</a></nav><article>{ARTICLE}</article><footer>&copy; me</footer>", TEXT),
    (f"<body><header><h1>Site</h1></header><div id='content'>{ARTICLE}</div><div class='side-bar sidebar'><p>Other, more, things.</p></div>", TEXT),
    (f"<main>{ARTICLE}<section id='comments'><p>I like it, very much, yes.</p></section><form><p>Send</p></form></main>", TEXT),
    (f"<article><div class=\"cookie-notice\">We use them.</div>{ARTICLE}<script>if (a < b) c('</p>')</script><style>p{{}}</style></article>", TEXT),
    (None, ""), ("", ""), ("   ", ""), ("<", "<"), ("plain &lt; text\n here", "plain < text here"), ("<p>a<br>b</i></div>", "a b"),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("name", ["content has-sidebar", "ad-free", "post no-comments"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_words_in_names_of_wrappers(name, tag):
    page = f"<body><div class='{name}'><{tag}>{ARTICLE}</{tag}><div class='sidebar'><p>Other, more.</p></div></div>"
    assert main_text(page) == TEXT


def test_comments_longer_than_the_article():
    comments = "<p>I like it, very much, yes, and so do we all.</p>" * 6
    assert main_text(f"<body><div>{ARTICLE}</div><div id='comments'>{comments}</div>") == TEXT


@pytest.mark.parametrize("length", [1, 10, 300])
def test_heading_and_lead_beside_the_body(length):
    lead, body = "This is the lead, which says it all in a sentence.", "And here is more, told at length. " * 5
    page = f"<body><div>Home</div><div id='x'><h1>A title</h1><p>{lead}</p><div>{f'<p>{body}</p>' * length}</div></div><div>Imprint</div>"
    assert main_text(page) == " ".join(["A title", lead, *[body.strip()] * length])


@pytest.mark.parametrize("length", [3, 10, 40])
def test_pages_without_telling_tags(length):
    """Only the text on the tag paths tells the article from menus, adverts, footers and a long list of keywords."""
    body = [f"This is sentence {i}, which says something. It goes on, and on, to its end." for i in range(length)]
    menu = "<ul>" + "<li><a href=/>Some place</a></li>" * 12 + "</ul>"
    page = (f"<body><div>{menu}</div><div>Buy this now, it is the very best of all.</div><div><h1>A title</h1>"
            + "".join(f"<p>{p}</p>" for p in body) + f"</div><div>(c) us. All that is here belongs to us, of course.</div><div>{'keyword ' * 9}</div>")
    assert main_text(page) == " ".join(["A title", *body])


def test_long_and_broken_pages():
    assert main_text("<p>" + "word " * 300_000) == " ".join(["word"] * 300_000)
    assert main_text("<div>" * 3000 + "deep") == "deep"
    assert main_text("<a href='" + "x" * 100_000) == ""


def test_extraction_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "old", "<p>x"), (1, None, None, None)], "page_id long, url string, text string, html string")
    rows = extract_main_text(pages)
    assert rows.columns == ["page_id", "url", "text", "n_chars"]
    assert Counter(map(tuple, rows.collect())) == Counter([(1, "u", "x", 1), (1, None, "", 0)])
    assert extract_main_text(pages.limit(0)).count() == 0


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = rest[:cut].lower(), rest[cut:]
        path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_urls(spark):
    rules = [("net", "/", "block"), ("a.net", "/en", "allow"), ("a.net", "/en", "block"), ("b.a.net", "/", "allow"), ("org", "", "block"), ("x.org", "/p/", "allow")]
    rules += [(f"host{i}.com", "/", "block") for i in range(3000)]
    urls = [None, "", "a.net/en", "http://", "http://NET/", "http://net", "https://a.net/english?x", "http://b.a.net/en/1", "http://xnet/", "http://q.x.org/p/#a",
            "http://x.org?p=/p/", "http://x.org", "ftp://a://b.net/", "http://" + "w." * 5000 + "net/", "http://host7.com/a", "http://host7.com.au/", "http://free.com/"]
    pages = spark.createDataFrame([(i % 3, u, "z") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in got) == Counter((u, *judged(u, rules)) for u in [*urls, *urls])
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(pages, none).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), none).count() == 0


def test_vector_search(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.vector_search.SHARD_ROWS", 300)
    monkeypatch.setattr("marquee.llm.vector_search.PASS_COMPONENTS", 200)
    draw = np.random.default_rng(6)
    vectors = [v.tolist() for v in draw.normal(0, 0.2, (900, 8))]
    vectors[100:400] = [vectors[100]] * 300  # ties
    rows = list(enumerate(vectors)) + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (950, [0.5]), (1000, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = Counter(map(tuple, top_inner_products(table, table.where("vec_id % 50 = 0")).collect()))
    whole = {i: np.floor(256 * np.array([*v, *[0] * (8 - len(v))])).astype(int) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = Counter()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want.update((q, rank, i, -s) for rank, (s, i) in enumerate(best, 1))
    assert got == want
    assert top_inner_products(table.limit(0), table).count() == 0 and top_inner_products(table, table.limit(0)).count() == 0
