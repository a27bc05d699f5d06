"""Main text of web pages by containers that the pages of a host agree on.

Each page scores its containers by the running text they hold and votes for the
best one, named by its path of tags and classes with numbers left out, so pages
made from one template give the same name. Votes are counted per host, and every
page is read again along the path that won on its host, from there up to the
highest container whose other text still belongs to the article. A page whose text
lies mostly outside the winning container is read along its own.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import free_name

# Tasks that the pages of one host are dealt to at least.
SALTS = 64
# One token of markup: a comment, an element whose content is not text, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|select|title|xmp|object|canvas)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*>|<[!?/][^>]*>", re.S | re.I)
CLASSES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter progress q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Blocks of text, which are never containers.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th address summary".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header login masthead menu nav navbar navigation newsletter notice notices popup promo related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# After these a name says what goes with an element, not what it is: ``has-sidebar``, ``no-comments``.
MODIFIERS = frozenset("has have no not with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A header named after one of these is the article's own: ``entry-header``.
ARTICLE_WORDS = frozenset("article entry post story".split())
# An element with this share of a page's running text surrounds the article, whatever its name.
WRAPPER_SHARE = 0.8
# Text beside the article is a part of it from this share of the article and so many characters.
PART_SHARE, PART_CHARS = 0.25, 100
# Elements that an opening tag closes if they are the innermost open block.
CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr", "p"},
             "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def _words(name: str) -> list[str]:
    return [w.lower() for w in re.split(r"[-_]|(?<=[a-z])(?=[A-Z])", name.strip("0123456789-_"))]


def _own_header(names: list[str]) -> bool:
    return any("header" in words and not ARTICLE_WORDS.isdisjoint(words) for words in map(_words, names))


def _named_boilerplate(names: list[str]) -> bool:
    for words in map(_words, names):
        for word in words:
            if word in MODIFIERS:
                break
            if word in BOILERPLATE_WORDS:
                return True
    return False


def _is_boilerplate(tag: str, names: list[str], within_article: bool) -> bool:
    """Headings go with what they stand in, and so does the header of an article."""
    if tag in HEADINGS or _own_header(names) or (tag == "header" and within_article):
        return False
    if tag in BOILERPLATE_TAGS or tag == "header":
        return True
    return tag not in ("html", "body", "article", "main") and _named_boilerplate(names)


def _running(text: str, linked: int) -> int:
    """Characters of running text in a block."""
    return max(0, len(text) - 2 * linked)


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Blocks of a page in order: path of the containers around, text, and characters of it inside links.

    Boilerplate is left out, but not an element that only looks like it and holds
    the article. Unclosed, misnested and cut-off markup is read as far as it goes.
    """
    found = list(_all_blocks(page))
    running: dict[int, int] = defaultdict(int)
    total = outside = 0
    for _, text, linked, around in found:
        size = _running(text, linked)
        total += size
        outside += size * (not any(skip for _, skip in around))
        for element, _ in around:
            running[element] += size
    wrappers = {e for e, size in running.items() if size and size >= WRAPPER_SHARE * total}
    for _, _, _, around in found:
        for i, (element, skip) in enumerate(around):
            if not skip and running[element] > outside:  # an article within elements that were taken for boilerplate
                wrappers.update(e for e, _ in around[:i])
    for path, text, linked, around in found:
        if all(element in wrappers for element, skip in around if skip):
            yield path, text, linked


def _all_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int, list[tuple[int, bool]]]]:
    """Like :func:`text_blocks` with boilerplate; also the article and boilerplate elements around, by number and if boilerplate."""
    opened: list[tuple[str, str | None, tuple[int, bool] | None]] = []  # tag, name as a container, article or boilerplate
    parts: list[str] = []
    linked = at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str, int, list[tuple[int, bool]]]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield tuple(name for _, name, _ in opened if name), text, linked, [mark for _, _, mark in opened if mark]
        parts.clear()
        linked = 0

    for token in MARKUP.finditer(page):
        parts.append(page[at:token.start()])
        if any(tag == "a" for tag, _, _ in opened):
            linked += token.start() - at
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in VOID:
            if tag == "br" or token["raw"]:
                parts.append(" ")
            if tag == "hr":
                yield from flush()
            continue
        if tag not in INLINE:
            yield from flush()
        if token["end"]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if depth is not None and (tag not in INLINE or all(t in INLINE for t, _, _ in opened[depth:])):
                del opened[depth:]
            continue
        if tag not in INLINE:
            closed = CLOSED_BY.get(tag, {"p"})
            while blocks := [i for i, (t, _, _) in enumerate(opened) if t not in INLINE]:
                if opened[blocks[-1]][0] not in closed:
                    break
                del opened[blocks[-1]:]
        if token["attributes"].endswith("/") and tag in INLINE:
            continue
        names = [n for found in CLASSES.findall(token["attributes"]) for n in "".join(found).split()]
        classes = sorted({re.sub(r"\d+", "", n) for n in names} - {""})
        name = None if tag in INLINE or tag in TEXT_BLOCKS else ".".join([tag, *classes])
        within = any(t in ("article", "main") for t, _, _ in opened)
        skip = _is_boilerplate(tag, names, within)
        article = tag in ("article", "main") and not _named_boilerplate(names)
        opened.append((tag, name, (token.start(), skip) if skip or article else None))
    parts.append(page[at:])
    yield from flush()


def best_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...] | None:
    """Container with the most running text: its own blocks count whole, those one level below by half."""
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in blocks:
        worth = _running(text, linked)
        if path:
            scores[path] += worth
        if len(path) > 1:
            scores[path[:-1]] += worth / 2
    return max(scores, key=lambda p: (scores[p], -len(p), p)) if scores else None


def whole_article(blocks: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> tuple[str, ...]:
    """The highest container around ``path`` whose other text belongs to the article.

    An enclosing article element holds all of it. Elsewhere text or a header right beside
    the inner container, like a title, shows that both are parts of one article; around the whole
    page's containers such text must be a good part of what is added. Lists of links never belong.
    """
    for depth, name in enumerate(path):
        if name.split(".")[0] == "article":
            return path[:depth + 1]
    best, held = path, sum(len(text) for own, text, _ in blocks if own[:len(path)] == path)
    for depth in range(len(path) - 1, 0, -1):
        if path[depth].split(".")[0] == "main":
            break
        added = [b for b in blocks if b[0][:depth] == path[:depth] and b[0][:depth + 1] != path[:depth + 1]]
        if not added:
            continue
        size, beside = sum(len(text) for _, text, _ in added), defaultdict(int)
        for own, text, _ in added:
            beside[own[depth:depth + 1]] += len(text)
        parts = sum(n for name, n in beside.items() if not name or n >= max(PART_CHARS, PART_SHARE * held))
        titled = any(not name or name[0].split(".")[0] == "header" for name in beside)
        if titled and path[depth - 1].split(".")[0] not in ("html", "body"):
            parts = size
        if 3 * sum(linked for _, _, linked in added) > size or 2 * parts < size:
            break
        best, held = path[:depth], held + size
    return best


def article_text(blocks: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...] | None) -> str:
    """Text of the article around the container ``path`` of the host, or the page's own if that holds little of its text."""
    size = lambda p: sum(_running(text, linked) for own, text, linked in blocks if own[:len(p)] == p)
    own = best_path(blocks)
    if own:
        own = whole_article(blocks, own)
        if path and text_within(blocks, path) is not None:
            path = whole_article(blocks, path)
            if size(own) < PART_CHARS or size(path) >= PART_SHARE * size(own):
                own = path
    return text_within(blocks, own) or ""


def text_within(blocks: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...] | None) -> str | None:
    """The blocks under a container, parted by empty lines; None if the page lacks it."""
    found = [text for own, text, _ in blocks if path is None or own[:len(path)] == path]
    return "\n\n".join(found) if found else None


def host_paths(pages: DataFrame, host: str = "_host", html_column: str = "html") -> DataFrame:
    """``(host, path)``: the container path with the most votes on each host, ties to the first by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_path(list(text_blocks(page or ""))) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([">".join(b) if b else None for b in best], pa.string())], ["host", "path"])

    votes = pages.select(host, html_column).mapInArrow(run, "host string, path string").where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg((-F.count("*")).alias("rank"))
    return counted.groupBy("host").agg(F.min(F.struct("rank", "path"))["path"].alias("path"))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``_text``: the main text, its blocks parted by empty lines, empty if there is none.

    Character references are decoded and white space inside a block is one
    space. A NULL page is empty; pages without a host (NULL or odd addresses)
    vote together. The number of rows and all other columns stay, but for an earlier ``_text``.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    own_host, path, salt = (free_name(pages, name) for name in ("host", "path", "salt"))
    # A host may hold a third of all pages, so it is dealt to many tasks and its one path repeated for each.
    marked = pages.withColumns({own_host: host, salt: F.pmod(F.xxhash64(html_column), F.lit(SALTS)).cast("int")})
    winners = host_paths(marked, own_host, html_column).withColumnsRenamed({"host": own_host, "path": path}).withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))

    @F.pandas_udf("string")
    def read(html_pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([article_text(list(text_blocks(page or "")), tuple(path.split(">")) if path else None)
                          for page, path in zip(html_pages, paths)], dtype=object)

    return marked.join(winners, [own_host, salt], "left").withColumn("_text", read(F.col(html_column), F.col(path))).drop(
        own_host, path, salt)
