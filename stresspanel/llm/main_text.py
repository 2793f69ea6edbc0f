"""Main text of web pages.

Markup shows most of what isn't the article: menus, footers, forms, adverts.
The rest of every page is compared with all other pages of the host, and blocks
covered by repeated passages go.  Inside an article these are passages that most
pages of the host have, such as a call to subscribe: sorting the suffixes of the
host's articles brings equal passages together.  Text that no markup explains
goes if several pages have it.  Copies of a page count once, so they don't erase
each other.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresspanel.llm.spans import Words, mix, span_hashes, text_bytes
from stresspanel.session import scratch_path

NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
QUOTED_END = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
ATTRIBUTE = re.compile(r"""(?<![\w:-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content isn't text of the page.
RAW = {"script", "style", "title", "template", "textarea", "noscript", "svg", "iframe", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "mark", "q", "s", "samp", "small", "span",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "ins", "del", "label"}
SIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
# Whole class names, ids and roles that mark text beside the article.
SIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "sidebar", "menu", "navbar", "nav", "navigation",
              "breadcrumb", "breadcrumbs", "footer", "cookie", "cookies", "consent", "notice", "notices", "comment", "comments", "disqus", "share", "social",
              "related", "newsletter", "subscribe", "popup", "modal", "complementary", "contentinfo", "search",
              "site-header", "site-footer", "main-menu", "main-navigation", "cookie-banner", "cookie-notice", "related-posts", "share-buttons", "social-share",
              "comment-list", "comments-area"}
# Words that mark such text as part of a name too, as in ``cookie-bar``, unless the name tells of a state, as ``no-sidebar`` does.
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "sidebar", "menu", "navbar", "nav", "navigation", "breadcrumb", "breadcrumbs",
              "cookie", "cookies", "consent", "comment", "comments", "disqus", "newsletter", "popup"}
STATE_WORDS = {"no", "not", "non", "with", "without", "has", "free", "enabled", "disabled", "open", "closed"}
# Words of names whose entries are often article elements too, such as readers' comments.
ENTRY_WORDS = {"comment", "comments", "disqus", "related", "sponsored"}
MAIN, OPEN, BESIDE = range(3)
DEEPEST = 512  # elements nested deeper count as text of this level, as in browsers

LEVELS = 3  # passages have 2 ** LEVELS words
COVERED = 0.8  # share of a block's words in repeated passages from which it goes
MOST = 2 / 3  # share of a host's pages from which a passage inside articles belongs to the site
FEWEST = 10  # different pages of a host from which that share tells anything
PART_CHARS = 1 << 20  # articles of a host whose suffixes are sorted together
PART_PAGES = 50  # pages that such a part has at least, on average
BATCH_ROWS = 256


def side_names(names: set[str]) -> set[str]:
    """The words of those names that mark text beside the article."""
    found = set()
    for name in names:
        words = set(re.split("[-_]+", name))
        if name in SIDE_NAMES or (words & SIDE_WORDS and not words & STATE_WORDS):
            found |= words
    return found


def tags_of(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, ``/`` of an end tag, name and attributes of every tag; comments and the like have no name.

    Elements without text of the page, such as scripts, end with their end tag.
    Takes linear time: after a quote that never ends, quotes mean nothing, and
    after the last ``>`` there are no tags.
    """
    at, quotes, last = 0, True, page.rfind(">")
    while (start := page.find("<", at)) >= 0:
        at = start + 1
        slash = name = attributes = ""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            end = end + 3 if end >= 0 else len(page)
        elif start > last:
            # Only a comment can begin here.
            at = page.find("<!--", at)
            if at < 0:
                return
            continue
        elif found := NAME.match(page, start):
            slash, name = found[1], found[2].lower()
            close = QUOTED_END.match(page, found.end()) if quotes else None
            quotes = close is not None
            end = close.end() if close else page.find(">", found.end()) + 1
            attributes = page[found.end():end - 1]
            if name in RAW and not slash:
                after = re.compile(f"</{name}\\s*+>", re.IGNORECASE).search(page, end)
                end = after.end() if after else len(page)
        elif page.startswith(("<!", "<?"), start):
            end = page.find(">", start) + 1
        else:
            continue
        yield start, end, slash, name, attributes
        at = end


def blocks_of(page: str) -> list[tuple[int, str]]:
    """Text blocks in page order, each in the main element, beside the article, or open.

    White space within a block is one space.  Elements left open end with their
    parent.  No name sets aside an element that holds an article, but for lists of
    comments and the like on pages that have other main text.  Time grows linearly
    with the page, also if it is malformed.
    """
    found, holders, entries = parse_blocks(page, set())
    if holders:
        found, _, entries = parse_blocks(page, holders)
    if entries and all(state != MAIN for state, _ in found):
        found, _, _ = parse_blocks(page, holders | entries)
    return found


def parse_blocks(page: str, plain: set[int]) -> tuple[list[tuple[int, str]], set[int], set[int]]:
    """Text blocks, if names say nothing about the elements that begin at the places ``plain``.

    Also the places of elements that a name sets aside although they hold an
    article, and of those among them whose name has one of ``ENTRY_WORDS``, apart.
    """
    holders: set[int] = set()
    entries: set[int] = set()
    found: list[tuple[int, str]] = []
    held: list[str] = []
    stack: list[tuple[str, int, set[int] | None, int]] = [("", OPEN, None, 0)]
    opened: Counter[str] = Counter()
    at = 0

    def close() -> None:
        if held:
            if text := " ".join("".join(held).split()):
                found.append((stack[-1][1], text))
            held.clear()

    def hold(text: str) -> None:
        if text:
            held.append(html.unescape(text) if "&" in text else text)

    for start, end, slash, name, attributes in tags_of(page):
        hold(page[at:start])
        at = end
        if not name:
            continue
        if name not in INLINE:
            close()
        if slash:
            if opened[name]:
                depth = next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name)
                if any(stack[k][1] != stack[depth - 1][1] for k in range(depth, len(stack))):
                    close()
                opened.subtract(x[0] for x in stack[depth:])
                del stack[depth:]
        elif name not in VOID | RAW and not attributes.endswith("/") and len(stack) <= DEEPEST:
            state = stack[-1][1]
            names = {x for match in ATTRIBUTE.finditer(attributes) for x in (match[2] or match[3] or match[4] or "").lower().split()} if attributes else set()
            main = name == "main" or ("main" in names and re.search(r"(?<![\w:-])role\s*=\s*[\"']?\s*main\b", attributes, re.IGNORECASE) is not None)
            listed = None
            words = side_names(names)
            if words and not main and name not in ("html", "body") and start not in plain:
                listed = entries if words & ENTRY_WORDS else holders if name != "article" else None
            if main or name == "article":
                for _, _, kind, place in [*stack, (name, state, listed, start)]:
                    if kind is not None:
                        (holders if main else kind).add(place)
            if state != BESIDE:
                if name in SIDE or listed is not None or (name == "header" and state != MAIN):
                    state = BESIDE
                elif main or name == "article":
                    state = MAIN
            if state != stack[-1][1]:
                close()
            stack.append((name, state, listed, start))
            opened[name] += 1
    hold(page[at:])
    close()
    return found, holders, entries


def covered_words(size: int, starts: np.ndarray) -> np.ndarray:
    """Which of ``size`` words lie in a passage that begins at one of ``starts``."""
    marks = np.zeros(size + (1 << LEVELS) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + (1 << LEVELS), -1)
    return np.cumsum(marks)[:size] > 0


def sharing_pages(words: np.ndarray, page: np.ndarray, text: np.ndarray | None = None) -> np.ndarray:
    """On how many pages the passage of ``2 ** LEVELS`` words that begins at each word stands; 0 if the page ends before.

    ``words`` are numbers and ``page`` is ascending; pages of one number in ``text``
    (for each word) are copies and count once.  Suffixes are sorted by
    doubling the compared length; passages don't run on into the next page.
    """
    size, length = len(words), 1 << LEVELS
    counts = np.zeros(size, np.int64)
    if size < length:
        return counts
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    for level in range(LEVELS):
        step = 1 << level
        beyond = np.zeros(size, np.int64)
        beyond[:-step] = np.where(page[step:] == page[:-step], rank[step:], 0)
        rank = np.unique(rank * (size + 2) + beyond, return_inverse=True)[1] + 1
    suffixes = np.flatnonzero(page[length - 1:] == page[:size - length + 1])
    if not len(suffixes):
        return counts
    texts = (page if text is None else text)[suffixes]
    order = np.lexsort((texts, rank[suffixes]))
    suffixes, texts = suffixes[order], texts[order]
    begins = np.append(True, rank[suffixes[1:]] != rank[suffixes[:-1]])
    first = np.flatnonzero(begins)
    different = np.add.reduceat((begins | np.append(True, texts[1:] != texts[:-1])).astype(np.int64), first)
    counts[suffixes] = np.repeat(different, np.diff(np.append(first, len(suffixes))))
    return counts


def repeated_words(words: np.ndarray, page: np.ndarray, text: np.ndarray | None = None) -> np.ndarray:
    """Which words lie in a passage that stands on two or more pages; see :func:`sharing_pages`."""
    return covered_words(len(words), np.flatnonzero(sharing_pages(words, page, text) > 1))


def page_parts(page: str | None) -> tuple[list[str] | None, str, list[str], list[bool]]:
    """What is known of a page by itself.

    The blocks of its article, or None if no markup shows one; all its text but for
    what stands beside the article, by which copies are known; the other blocks in
    which passages are counted; and which of these may belong to the main text.
    """
    blocks = blocks_of(page) if page else []
    whole = " ".join(text for state, text in blocks if state != BESIDE)
    if any(state == MAIN for state, _ in blocks):
        return [text for state, text in blocks if state == MAIN], whole, [text for state, text in blocks if state == OPEN], []
    return None if whole else [], whole, [text for _, text in blocks], [state == OPEN for state, _ in blocks]


def own_blocks(blocks: list[str], wanted: list[bool], repeated: np.ndarray) -> str:
    """The wanted blocks that repeated words don't cover."""
    covered, at, kept = np.concatenate([[0], np.cumsum(repeated)]), 0, []
    for text, use in zip(blocks, wanted, strict=True):
        end = at + text.count(" ") + 1
        if use and covered[end] - covered[at] < COVERED * (end - at):
            kept.append(text)
        at = end
    return " ".join(kept)


def article_text(blocks: list[str], repeated: np.ndarray) -> str:
    """An article without the blocks that repeated words cover; one that has no others is a version of other pages and stays whole."""
    return own_blocks(blocks, [True] * len(blocks), repeated) or " ".join(blocks)


def host_texts(pages: list[str | None]) -> list[str]:
    """Main text of each of all pages of one host, if they fit in memory."""
    parts = [page_parts(page) for page in pages]
    copies: dict[str, int] = {}
    copy = np.array([copies.setdefault(whole, len(copies)) for _, whole, _, _ in parts], np.int64)

    def sharing(texts: list[list[str]]) -> list[np.ndarray]:
        numbers: dict[str, int] = {}
        words = [[numbers.setdefault(x, len(numbers)) for text in blocks for x in text.split(" ")] for blocks in texts]
        size = [len(x) for x in words]
        counts = sharing_pages(np.array([x for own in words for x in own], np.int64), np.repeat(np.arange(len(texts)), size), np.repeat(copy, size))
        return np.split(counts, np.cumsum(size)[:-1])

    different = len({number for number, (article, _, _, _) in zip(copy.tolist(), parts, strict=True) if article})
    least = MOST * different if different >= FEWEST else np.inf
    return [own_blocks(blocks, wanted, covered_words(len(several), np.flatnonzero(several > 1))) if article is None
            else article_text(article, covered_words(len(most), np.flatnonzero(most >= least)))
            for (article, _, blocks, wanted), several, most in zip(
                parts, sharing([blocks for _, _, blocks, _ in parts]), sharing([article or [] for article, _, _, _ in parts]), strict=True)]


def block_words(blocks: pa.Array) -> Words:
    return Words(pa.array([" ".join(x) for x in blocks.to_pylist()], pa.string()))


def host_passages(words: Words, host: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage of some pages: its page, its first word, and a hash of host and words."""
    grams, at = words.grams(1 << LEVELS)
    data, offsets = text_bytes(host)
    page = words.doc[at]
    return page, at, mix(grams ^ span_hashes(data, offsets[:-1], offsets[1:])[page]).astype(np.int64)


def count_passages(parsed: DataFrame) -> DataFrame:
    """Every passage of the pages: ``row``, ``place`` (its first word), ``passage`` (a hash of host and words) and ``copy``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                row, host, copy, blocks = batch.slice(start, BATCH_ROWS).columns
                words = block_words(blocks)
                page, at, passage = host_passages(words, host)
                yield pa.RecordBatch.from_arrays([row.take(pa.array(page)), pa.array(at - words.first[page]), pa.array(passage), copy.take(pa.array(page))],
                                                 ["row", "place", "passage", "copy"])

    return parsed.select("row", "host", "copy", "blocks").mapInArrow(run, "row long, place long, passage long, copy long")


def passage_marks(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The passages that begin at ``at`` as numbers, made of one byte for each word."""
    if not len(at):
        return np.empty(0, np.int64)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(marks, 1 << LEVELS)[at]).view(np.int64)[:, 0]


def likely_site_passages(articles: DataFrame) -> DataFrame:
    """Passages that may stand on most pages of their host: ``host``, ``least`` (pages they must stand on) and ``marks``.

    The articles of a large host are dealt into parts, copies into the same one.  A
    passage on most pages of the host is on most pages of at least one part, so
    sorting the suffixes of each part misses none.  Words are single bytes here, which
    can only add passages.
    """
    hosts = articles.where("host != '' AND size(article) > 0").groupBy("host").agg(
        F.count_distinct("copy").alias("pages"), F.sum(F.length(F.array_join("article", " "))).alias("chars"))
    parts = hosts.select("host", F.least(F.ceil(F.col("chars") / PART_CHARS), F.floor(F.col("pages") / PART_PAGES)).alias("parts")).where("parts > 1")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                host, copy, article = batch.slice(start, BATCH_ROWS).columns
                words = block_words(article)
                marks = pa.Array.from_buffers(pa.binary(), len(host), [None, pa.py_buffer(words.first.astype(np.int32)), pa.py_buffer(words.hashes.astype(np.uint8))])
                yield pa.RecordBatch.from_arrays([host, copy, marks], ["host", "copy", "words"])

    def search(key: tuple[pa.Scalar, ...], pages: pa.Table) -> pa.Table:
        own = np.unique(pages["copy"].to_numpy(), return_index=True)[1]
        found = np.empty(0, np.int64)
        if len(own) >= FEWEST or key[1].as_py() > 1:
            marks, offsets = text_bytes(pa.concat_arrays(pages["words"].take(pa.array(own)).chunks))
            counts = sharing_pages(marks, np.repeat(np.arange(len(own)), np.diff(offsets)))
            found = np.unique(passage_marks(marks, np.flatnonzero(counts >= MOST * len(own))))
        return pa.table({"host": pa.array([key[0].as_py()] * len(found), pa.string()), "mark": found})

    dealt = (articles.where("host != '' AND size(article) > 0").select("host", "copy", "article").mapInArrow(encode, "host string, copy long, words binary")
             .join(F.broadcast(parts), "host", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.expr("pmod(copy, parts)")))
    marks = dealt.groupBy("host", "parts", "part").applyInArrow(search, "host string, mark long").groupBy("host").agg(F.collect_set("mark").alias("marks"))
    return marks.join(hosts.where(F.col("pages") >= FEWEST), "host").select("host", (MOST * F.col("pages")).alias("least"), "marks")


def among(numbers: np.ndarray, page: np.ndarray, known: pa.Array) -> np.ndarray:
    """Which ``numbers`` are in the list of their page."""
    own = np.split(numbers, np.searchsorted(page, np.arange(1, len(known))))
    return np.concatenate([np.isin(x, listed.values.to_numpy()) for x, listed in zip(own, known, strict=True)])


def site_passages(articles: DataFrame, likely: DataFrame) -> DataFrame:
    """Passages that stand on most pages of their host: ``host`` and ``passages``.

    The ``likely`` ones are counted by their words over all pages of the host.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                host, copy, article, least, marks = batch.slice(start, BATCH_ROWS).columns
                words = block_words(article)
                page, at, passage = host_passages(words, host)
                kept = among(passage_marks(words.hashes.astype(np.uint8), at), page, marks)
                rows = pa.array(page[kept])
                yield pa.RecordBatch.from_arrays([host.take(rows), pa.array(passage[kept]), copy.take(rows), least.take(rows)], ["host", "passage", "copy", "least"])

    counted = articles.join(likely, "host").select("host", "copy", "article", "least", "marks").mapInArrow(run, "host string, passage long, copy long, least double")
    common = counted.groupBy("host", "passage", "least").agg(F.count_distinct("copy").alias("pages")).where("pages >= least")
    return common.groupBy("host").agg(F.collect_list("passage").alias("passages"))


def without_site_passages(articles: DataFrame, site: DataFrame, schema: str) -> DataFrame:
    """``key``, ``url`` and ``text`` of articles without the blocks that passages of their ``site`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                key, url, host, article, passages = batch.slice(start, BATCH_ROWS).columns
                words = block_words(article)
                page, at, passage = host_passages(words, host)
                kept = among(passage, page, passages)
                places = np.split((at - words.first[page])[kept], np.searchsorted(page[kept], np.arange(1, len(host))))
                texts = [article_text(blocks, covered_words(size, own)) for blocks, size, own in zip(article.to_pylist(), np.diff(words.first), places, strict=True)]
                yield pa.RecordBatch.from_arrays([key, url, pa.array(texts, pa.string())], ["key", "url", "text"])

    known = F.coalesce("passages", F.array().cast("array<long>")).alias("passages")
    return articles.join(site, "host", "left").select("key", "url", "host", "article", known).mapInArrow(run, schema)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                      folder: str | None = None) -> DataFrame:
    """Main text of every page: id, ``url``, ``text`` and ``n_chars``.

    If a page has an ``article`` or ``main`` element, its text is the main text, but
    for menus, forms, adverts, notices and comments within, and for blocks that most
    pages of the host have in their articles.  Otherwise it is what no markup sets
    apart and the host's other pages don't repeat.  A null or empty page has an empty
    text.  Rows that repeat an id stay apart.

    Passages are counted over all pages of a host, wherever these lie; a page's
    copies count once.  ``folder`` holds the parsed pages and what they share: new,
    and on storage that all workers share; by default a new one in the scratch folder.
    """
    spark = pages.sparkSession
    path = folder or scratch_path(spark, "main-text")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("key"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("html"))
    kind = pages.schema[id_column].dataType.simpleString()
    result = f"key {kind}, url string, text string"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                article, whole, blocks, wanted = zip(*(page_parts(x.as_py()) for x in part.column(4)), strict=True)
                data, offsets = text_bytes(pa.array(whole, pa.string()))
                copy = span_hashes(data, offsets[:-1], offsets[1:]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(article, pa.list_(pa.string())), pa.array(copy), pa.array(blocks, pa.list_(pa.string())), pa.array(wanted, pa.list_(pa.bool_()))],
                                                 ["row", "key", "url", "host", "article", "copy", "blocks", "wanted"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, wanted, places in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True):
                size = sum(x.count(" ") + 1 for x in blocks)
                texts.append(own_blocks(blocks, wanted, covered_words(size, np.array(places or [], np.int64))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["key", "url", "text"])

    rows.mapInArrow(parse, f"row long, key {kind}, url string, host string, article array<string>, copy long, blocks array<string>, wanted array<boolean>").write.parquet(f"{path}/pages")
    parsed = spark.read.parquet(f"{path}/pages")
    unclear, articles = parsed.where("article IS NULL"), parsed.where("article IS NOT NULL")
    likely_site_passages(articles).write.parquet(f"{path}/likely")
    likely = spark.read.parquet(f"{path}/likely")
    if likely.isEmpty():
        found = articles.select("key", "url", F.array_join("article", " ").alias("text"))
    else:
        # Stored, so that Spark knows how small this table is and leaves the articles where they lie.
        site_passages(articles, likely).write.parquet(f"{path}/site")
        found = without_site_passages(articles, spark.read.parquet(f"{path}/site"), result)
    if not unclear.isEmpty():
        counts = count_passages(parsed).groupBy("passage").agg(F.min("copy").alias("first"), F.max("copy").alias("last"))
        repeated = count_passages(unclear).join(counts.where("first != last"), "passage", "left_semi").groupBy("row").agg(F.collect_list("place").alias("places"))
        compared = unclear.join(repeated, "row", "left").select("key", "url", "blocks", "wanted", "places")
        found = found.unionByName(compared.mapInArrow(finish, result))
    return found.select(F.col("key").alias(id_column), "url", "text", F.length("text").cast("long").alias("n_chars"))
