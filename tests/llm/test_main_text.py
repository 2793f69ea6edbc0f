"""Main text of pages made up for the test."""

import time

import numpy as np
import pytest

from stresspanel.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site name</header><nav><ul><li>Home</li><li>News</li></ul></nav>
<div class="ad">Buy now</div><article><header><h1>A &amp; B</h1></header><p><b>Bold</b>er  text<br>goes&nbsp;on <!-- <p>no</p> --><p>Second &lt;part&gt; <form>Sign up</form><div id='comments'>First!</div></article>
<aside>Side</aside><div>Loose</div><footer>&copy; x</footer>"""


def test_article_without_what_stands_beside_it():
    assert main_text.host_texts([PAGE, None, "", "no markup at all", "<p>cut <b"]) == ["A & B Bolder text goes on Second <part>", "", "", "no markup at all", "cut <b"]


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><article>Text</article></body>',
    '<body class="sidebar"><p>Text</p></body>',
    '<div class="content with-menu"><article>Text</article></div>',
    '<div class="content menu"><div class="ad">Buy</div><article>Text</article><p>Loose</p></div>',
    '<article class="post share-enabled">Text</article>',
    '<article class="post share">Text<div class="share">Share</div></article>',
    '<div id="search"><div role="main" class="banner">Text</div></div>',
    '<div class="related"><main>Text</main></div>',
    '<div class="comments"><article class="comment">Text</article></div>',
    '<main>Text<ol class="comments"><li><article class="comment">First!</article></ol></main>',
    '<article>Text</article><div class="related"><article>Another</article></div>',
    '<div data-id="menu">Text</div><div class="menu">Menu</div>',
    '<article>Text<div class="comment-section">First!</div><section id="reader-comments">Second!</section><div class="ad-slot">Buy</div></article>',
    '<div class="sidebar-left">Side</div><p>Text</p><div class="cookie-bar">Cookies</div>',
    '<div class="content no-sidebar">Text</div>',
])
def test_names_do_not_set_an_article_aside(page):
    assert main_text.host_texts([page]) == ["Text"]


@pytest.mark.parametrize("part", ["<a ", "<a \"'>", "<div>", '<article class="share">', "<b></x>", "<! ", "<!-- ", "<script>", "</p"])
def test_malformed_pages_take_linear_time(part):
    start = time.process_time()
    main_text.blocks_of(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_unclosed_quotes_and_tags_lose_no_text():
    assert main_text.host_texts(['<p title="x>One</p><p>Two</p>', "<p>One</p> 1 < 2 <b", "<p>One<!-- > never closed", "a <1> b"]) == ["One Two", "One 1 < 2 <b", "One", "a <1> b"]


def test_repeated_words_match_a_plain_search():
    chance = np.random.default_rng(1)
    for _ in range(40):
        size = int(chance.integers(0, 120))
        words, page = chance.integers(0, 2, size), np.sort(chance.integers(0, 3, size))
        length, expected = 1 << main_text.LEVELS, np.zeros(size, bool)
        seen = {}
        for k in range(size - length + 1):
            if page[k] == page[k + length - 1]:
                seen.setdefault(tuple(words[k:k + length]), []).append(k)
        for places in seen.values():
            if len({page[k] for k in places}) > 1:
                for k in places:
                    expected[k:k + length] = True
        assert (main_text.repeated_words(words, page) == expected).all()


def test_text_without_markup_is_compared_within_the_host(spark):
    shared = "<div>This site is made by the people of a small made up town</div>"
    rows = [(k, f"http://one.example/{k}", f"{shared}<div>Own words number {k} of this page</div>", "x") for k in range(30)]
    rows += [(100, "http://two.example/", shared, "x"), (101, None, PAGE, "x"), (102, "bad url", None, "x"), (102, "bad url", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    found = sorted((x.page_id, x.text, x.n_chars, x.url) for x in main_text.extract_main_text(pages).collect())
    assert [x[0] for x in found] == sorted(x[0] for x in rows)
    assert all(text == f"Own words number {k} of this page" for k, text, _, _ in found if k < 30)
    assert found[30][1].startswith("This site is made")
    assert [x[1:] for x in found[31:]] == [("A & B Bolder text goes on Second <part>", 39, None), ("", 0, "bad url"), ("", 0, "bad url")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    article = "<div>" + " ".join(f"word{k}" for k in range(40)) + "</div>"
    shared = "<div>This site is made by the people of a small made up town</div>"
    pages = [shared + article, "<aside>Beside</aside>" + shared + article, shared + "<div>Another text</div>"]
    expected = [article[5:-6]] * 2 + ["Another text"]
    assert main_text.host_texts(pages) == expected
    table = spark.createDataFrame([(k, "http://one.example/", x) for k, x in enumerate(pages)], "page_id long, url string, html string").repartition(3)
    assert [x.text for x in sorted(main_text.extract_main_text(table).collect())] == expected


def test_passages_are_counted_over_all_pages_of_a_host(spark):
    # The two pages that share a passage are too large to be held together.
    shared = "<div>This site is made by the people of a small made up town</div>"
    rows = [(k, "http://one.example/", f"{shared if k in (0, 3) else ''}<div>Own words number {k}</div><!--{'x' * 3_000_000}-->") for k in range(4)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    assert [x.text for x in sorted(main_text.extract_main_text(table).collect())] == [f"Own words number {k}" for k in range(4)]


NOTICE = "Sign up for letters from the made up town and read more"
QUOTE = "A line that some of the articles of this site quote"


def test_passages_of_most_articles_of_a_host_are_not_main_text(spark):
    def page(k, host):
        return f"http://{host}.example/{k}", f"<article><p>{NOTICE}</p><p>Own words number {k}</p>{f'<p>{QUOTE}</p>' if k % 2 else ''}</article><div>Loose {k}</div>"

    def text(k):
        return f"Own words number {k}" + (f" {QUOTE}" if k % 2 else "")

    rows = [(k, *page(k, "many")) for k in range(12)] + [(100 + k, *page(k, "few")) for k in range(9)] + [(200 + k, *page(0, "copies")) for k in range(12)]
    rows += [(300 + k, f"http://versions.example/{k}", f"<article>{NOTICE}</article><div>Loose {k}</div>") for k in range(12)]
    rows += [(400 + k, None, page(k, "none")[1]) for k in range(12)]
    expected = [text(k) for k in range(12)] + [f"{NOTICE} {text(k)}" for k in range(9)] + [f"{NOTICE} {text(0)}"] * 12 + [NOTICE] * 12 + [f"{NOTICE} {text(k)}" for k in range(12)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    assert [x.text for x in sorted(main_text.extract_main_text(table).collect())] == expected
    assert main_text.host_texts([x[2] for x in rows[:12]]) == expected[:12]


def test_articles_of_a_large_host_match_a_plain_search(spark, monkeypatch):
    # Small parts, so that no part alone can tell which passages most pages have.
    monkeypatch.setattr(main_text, "PART_CHARS", 1000)
    monkeypatch.setattr(main_text, "PART_PAGES", 6)
    chance = np.random.default_rng(2)
    common = [" ".join(f"w{x}" for x in chance.integers(0, 30, 12)) for _ in range(8)]
    pages = [[x for x, share in zip(common, np.linspace(0.5, 0.85, 8), strict=True) if chance.random() < share] + [f"own {k}"] for k in range(60)]
    passages = [{tuple(words[at:at + 8]) for words in [" ".join(blocks).split()] for at in range(len(words) - 7)} for blocks in pages]

    def expected(blocks):
        words = " ".join(blocks).split()
        covered, at, kept = [False] * len(words), 0, []
        for k in range(len(words) - 7):
            if 3 * sum(tuple(words[k:k + 8]) in x for x in passages) >= 2 * len(pages):
                covered[k:k + 8] = [True] * 8
        for block in blocks:
            size = len(block.split())
            if sum(covered[at:at + size]) < 0.8 * size:
                kept.append(block)
            at += size
        return " ".join(kept)

    texts = [expected(blocks) for blocks in pages]
    assert 0 < sum(x in text for x in common for text in texts) < sum(x in blocks for x in common for blocks in pages)
    html = ["<main>" + "".join(f"<p>{x}</p>" for x in blocks) + "</main>" for blocks in pages]
    table = spark.createDataFrame([(k, "http://one.example/", x) for k, x in enumerate(html)], "page_id long, url string, html string").repartition(3)
    assert [x.text for x in sorted(main_text.extract_main_text(table).collect())] == texts
    assert main_text.host_texts(html) == texts
