"""Page text, url rules and vector search on small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordernest.llm.one_bit_search import distance_bounds, encode, nearest, rotations
from ordernest.llm.page_text import extract_text, main_text
from ordernest.llm.url_rules import RuleIndex, judge_urls, rule_words

# A page made up for the test.
PAGE = """<html><head><title>Title</title><style>p {{ color: red }}</style><script>var a = "<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="content"><h1>A   heading</h1>{}</div>
<div class="sidebar"><p>Read more, much more, of this, and that, in our other stories.</p></div>
<div class="comments"><p>First reader, with a long remark, says that, all in all, this is good.</p></div>
<form><p>Sign up, please</p></form><footer><p>Copyright, all rights reserved</p></footer></body></html>"""


def test_article_without_side_matter(spark):
    blocks = [f"Paragraph {i} has words, commas, and more &amp; more\n  words in it, as articles do." for i in range(4)]
    html = PAGE.format("".join(f"<p>{b}</p>" for b in blocks))
    rows = [(1, "u", html), (1, "u", html), (2, None, None), (3, "", ""), (4, "v", "<p>unclosed, but &eacute;t&eacute; is <b>bold</b>, <div>")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "\n\n".join(["A heading"] + [" ".join(b.replace("&amp;", "&").split()) for b in blocks])
    assert sorted((r.page_id, r.text) for r in found) == [(1, text), (1, text), (2, ""), (3, ""), (4, "unclosed, but été is bold,")]
    assert all(r.n_chars == len(r.text) for r in found)


# Page text made up for the tests.
WORDS = "<p>A paragraph with words, commas, and more words, as articles have.</p>"
SIDE = "<p>Other matter, of some length, that is not part of the article.</p>"


@pytest.mark.parametrize("html", [
    '<div class="page with-sidebar"><article>{}</article><div class="sidebar">{}</div></div>',
    '<div class="page sidebar-left"><div><main>{}</main></div></div><div class="sidebar">{}</div>',
    '<div id="no-comments"><div>{}</div><div class="comments">{}</div></div>',
    '<div class="widget"><div>{}</div><div class="ad">{}</div></div>',
])
def test_layout_names_do_not_cut_the_article(html):
    assert main_text(f"<body>{html.format(3 * WORDS, SIDE)}</body>").count("A paragraph") == 3
    assert "Other matter" not in main_text(html.format(3 * WORDS, SIDE))


@pytest.mark.parametrize("html", [
    '<article>{}</article><div class="sidebar">{}</div>',
    '<div>{}</div><div class="comments-area">{}</div>',
    '<div>{}</div><div class="ad">{}</div>',
])
def test_long_side_matter_is_still_cut(html):
    text = main_text(html.format(WORDS, 9 * SIDE))
    assert "A paragraph" in text and "Other matter" not in text


@pytest.mark.parametrize("part", [
    "<ul>" + 9 * "<li>one, two, three, four</li>" + "</ul>",
    "<ol><li><p>one, two</p></li><li>" + 3 * WORDS + "</li></ol>",
    "<table><tr><th>Name</th></tr>" + 9 * "<tr><td>one, two, three</td><td><p>four, five</p></td></tr>" + "</table>",
    "<blockquote>" + 5 * WORDS + "</blockquote>",
    "<section>" + 9 * WORDS + "</section>",
    "<div><div>" + 9 * WORDS + "</div></div>",
])
@pytest.mark.parametrize("page", ["<body>{}</body>", "<body><div>{}</div></body>", "<section>{}</section>", "{}"])
def test_text_beside_the_longest_part_is_kept(part, page):
    rest = "<h1>Heading</h1><p>First words.</p>{}<p>Last words.</p><section><h2>Note</h2><p>Short.</p></section>"
    text = main_text(page.format(rest.format(part))).split("\n\n")
    assert text[:2] == ["Heading", "First words."] and text[-3:] == ["Last words.", "Note", "Short."]
    assert len(text) > 5


@pytest.mark.parametrize("page", ["{}", "<main>{}</main>", "<div><h1>Site</h1><div>{}</div></div>"])
def test_all_articles_of_a_page_are_kept(page):
    teaser = '<article><h3><a href="/">Other matter</a></h3></article>'
    comment = f'<article class="comment">{SIDE}</article>'
    parts = [f"<article><h2>Part {i}</h2>{(4 - i) * WORDS}</article>" for i in range(3)]
    text = main_text(page.format("".join(parts) + teaser + comment + f'<div class="related"><article>{SIDE}</article></div>'))
    assert text.count("A paragraph") == 4 + 3 + 2 and "Other matter" not in text
    assert [b for b in text.split("\n\n") if b.startswith("Part")] == ["Part 0", "Part 1", "Part 2"]


def test_layout_table_gives_its_text_column():
    menu = 5 * '<a href="/">Other matter</a> '
    assert main_text(f"<table><tr><td>{menu}</td><td><h1>Heading</h1>{3 * WORDS}</td></tr></table>").count("Other matter") == 0


def test_site_rules_and_patterns(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = [f"{scheme}{host}{path}" for scheme in ("https://", "x://y://", "")
            for host in ("example.net", "A.Example.NET", "myexample.net", "example.com", "www.example.com", "a.org", "org", "")
            for path in ("", "/", "/en/x", "/en", "/de/?q=/fr/", "/fr/#a", "?x=/en/", "/EN/x")] + [None, "", "://"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, ["/x"]).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (urls[r.page_id] or "").partition("://")[2].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [rule for rule in rules if path.startswith("/" + rule.partition("/")[2])
                and ("." + host).endswith("." + rule.partition("/")[0])]
        rule = max(fits, key=len, default=None)
        verdict = rules[rule] if rule else "block" if "/x" in (host + path).lower() else "allow"
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), urls[r.page_id]


@pytest.mark.parametrize("pattern, fits, others", [
    ("/ads/", ["a.net/ADS/x", "a.net/x/ads/"], ["a.net/ads", "a.net/loads/", "ads"]),
    ("||ads.", ["ads.a.net/", "x.Ads.net"], ["loads.a.net/", "a.net/ads.html", "a.net/x.ads.html"]),
    ("|a.net^", ["a.net", "a.net/x"], ["b.a.net/", "a.network/", "a.net.org/"]),
    ("/x.gif|", ["a.net/x.gif"], ["a.net/x.gif/y", "a.net/xxgif"]),
    ("/bet^*win", ["a.net/bet/we/win", "a.net/bet/winter"], ["a.net/better/win", "a.net/bet-win", "a.net/bet"]),
    ("*", ["", "a.net"], []),
])
def test_pattern_syntax(pattern, fits, others):
    index = RuleIndex({}, [pattern, "never/"], {})
    for address in fits + others:
        host, slash, path = address.partition("/")
        assert index.fitting(host.lower(), slash + path)[1] == (pattern if address in fits else None), address


def test_rules_are_found_through_their_words(spark):
    """Many rules give what trying each of them on every url gives."""
    rng = random.Random(4)
    parts = ["ads", "x", "shop", "a1", "news", "é"]
    drawn = ["".join(rng.choice(["|", "||", ""]) if i == 0 else rng.choice(["*", "^", "/", ".", rng.choice(parts), rng.choice(parts)])
                        for i in range(rng.randint(2, 6))) for _ in range(800)]
    patterns = [p for p in drawn if rule_words(p, False)]
    urls = ["https://" + ".".join(rng.choices(parts, k=2)) + "/" + rng.choice("/-.").join(rng.choices(parts, k=3)).upper() for _ in range(60)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {}, patterns).collect()
    each = RuleIndex({}, [], {})
    each.always = [(p, False) for p in patterns]
    assert [r.pattern for r in sorted(found)] == [each.fitting(r.host, r.path)[1] for r in sorted(found)]
    assert {r.verdict for r in found} == {"allow", "block"}
    assert rule_words("||ads.x*y^z/", False) == ["ads", "z"]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 32))
    vectors = (centres[rng.integers(8, size=1500)] + 0.3 * rng.normal(size=(1500, 32))).astype(np.float32)
    vectors[700:720] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, []), (5200, [0.0] * 32), (5300, [math.nan] * 32), (5400, [None] + [1.0] * 31), (5500, [math.inf] * 32)]
    df = spark.createDataFrame(random.Random(1).sample(rows + odd, 1506), "vec_id long, embedding array<float>")
    found: dict = {}
    for r in nearest(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 100))
    hits = 0
    for q, got in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distance)).tolist() if i != q][:10]
        assert [g[0] for g in got] == list(range(1, 11))
        assert np.allclose([g[2] for g in got], distance[[g[1] for g in got]], rtol=1e-12, atol=1e-12)
        hits += len(set(best) & {g[1] for g in got})
    assert hits >= 0.9 * 10 * len(found)
    assert [g[1] for g in found[0]] == list(range(700, 710))
    few = spark.createDataFrame(rows[:3], df.schema)
    assert nearest(few, F.col("vec_id") == 0).count() == 2
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
    doubles = few.select("vec_id", F.col("embedding").cast("array<double>"))
    assert nearest(doubles, F.col("vec_id") == 0).collect() == nearest(few, F.col("vec_id") == 0).collect()


@pytest.mark.parametrize("dim", [3, 64, 700])
def test_bounds_hold_and_leave_few_vectors(dim):
    rng = np.random.default_rng(5)
    vectors, queries = rng.normal(size=(3000, dim)), rng.normal(size=(40, dim))
    codes, norms, follows = encode(vectors)
    signs = np.unpackbits(codes, axis=1, count=rotations(dim).shape[1]).astype(np.float32) * 2 - 1
    low, high = distance_bounds(signs, norms, follows, queries)
    exact = ((vectors[None] - queries[:, None]) ** 2).sum(axis=2)
    assert ((low <= exact) & (exact <= high)).mean() > 0.97
    if dim == 64:
        assert (low <= np.partition(high, 9, axis=1)[:, 9:10]).mean() < 0.2
