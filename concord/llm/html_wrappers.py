"""Main text of web pages by wrappers inferred from the pages of a host.

A page is a stream of text blocks, each named by the elements around it.  The
streams of a host are aligned one after another into a wrapper, a regular
expression without unions: blocks that repeat become a repeated group, blocks
that some pages lack an optional group, and blocks whose text differs between
pages a text slot; the others are template text.  A page is then aligned with
its host's wrapper, and the text of the blocks that hold content is the page's
main text.  Streams of equal shape are folded into one before anything is
shuffled, so a host with very many pages costs as little as its templates vary.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from hashlib import md5
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import free_name, with_text_columns, written

# Text that this many different pages of a host share, without exception, belongs to the template.
TEMPLATE_PAGES = 3
# Streams of one host are aligned in this many parts, whose wrappers are then aligned.
PARTS = 64
_SHAPES_HELD = 20_000

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<odd>script|style|template|noscript|textarea|title|iframe|svg|select|object)(?=[\s/>])[^>]*+>?
    |</?[a-z!?][^<>]*+>""", re.S | re.I | re.X)
# Elements that are skipped up to their end tag. Without one, only code goes on to the end of the page.
_SKIPPED = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in
            "script style template noscript textarea title iframe svg select object".split()}
_CODE = frozenset("script style".split())
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# A class such as has-sidebar tells what is in an element, not what it is, so it stays one word.
_WORD = re.compile(r"\b(?:has|with|without|no)(?=[-_A-Z])[\w-]+|[A-Z]?[a-z]+|[A-Z]+")
# What a form holds if it is wrapped around a page, or else its end.
_PAGE_PART = re.compile(r"<(?:/form|(header|nav|footer|main|article|h1))(?=[\s/>])", re.I)

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var".split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
_CLOSES_ITSELF = frozenset("li dt dd tr td th option".split())
_MAIN = frozenset("article main articlebody".split())
# Elements, and words in class, id or role, that mark what surrounds an article.
_AROUND = frozenset("head nav header footer aside form button menu dialog".split())
_AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination paywall popup promo promotion "
    "recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
# What such words stand before if they name a part of a page, as in share-buttons; in share-price they tell of something else.
_PART_WORDS = frozenset(
    "area banner bar block body bottom box button buttons column container content form group icon icons inner item items left "
    "link links list message module outer panel post posts region right section slot text thread title top unit widget wrap "
    "wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The rest of an inline element, with text right behind it.
_TEXT_BEHIND = re.compile(r"[^<]*+</[a-z]++\s*+>\s*+[^<\s]", re.I)
# Where articles are not the page's own: elements, and words in class, id or role.
_APART = frozenset("nav footer aside button menu dialog".split())
_APART_WORDS = frozenset("comment comments disqus recommended related replies".split())
# INNER is an article within an element that is marked as surroundings, but may be wrapped around the page.
# DOUBT is a part of an article whose class may or may not mark it as surroundings; the wrapper tells.
MAIN, INNER, AROUND, OTHER, DOUBT = "m", "i", "x", "o", "d"


def _marks_surroundings(names: list[list[str]]) -> bool | None:
    """Whether classes, each given as its words, mark surroundings; None if that is in doubt."""
    marking = [words for words in names if not _AROUND_WORDS.isdisjoint(words)]
    if any(words[-1] in _AROUND_WORDS or words[-1] in _PART_WORDS for words in marking):
        return True
    return None if marking else False


def blocks(html: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, as (name, text); the name starts with the kind of place."""
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str, str, bool]] = []  # tag, label, kind, whether articles in it are not the page's own
    open_tags: Counter = Counter()
    text: list[str] = []
    part, part_at = None, -1  # the next part of a page or end of a form, and its place

    def close_block() -> None:
        if not text:
            return
        joined = "".join(text)
        text.clear()
        if words := (unescape(joined) if "&" in joined else joined).split():
            kind = stack[-1][2] if stack else OTHER
            found.append((f"{kind}:{'>'.join(s[1] for s in stack[-3:])}", " ".join(words)))

    endless: set[str] = set()  # tags that have no end tag in the rest of the page
    at = 0
    while token := _TOKEN.search(html, at):
        if token.start() > at:
            text.append(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or token["odd"] or "").lower()
        if tag in _SKIPPED and not token["end"]:
            if tag == "svg" and (token["attributes"] or "").endswith("/"):
                continue
            if tag not in endless:
                if end := _SKIPPED[tag].search(html, at):
                    at = end.end()
                    continue
                endless.add(tag)
            if tag in _CODE:
                at = len(html)
                continue
        if not token["tag"]:
            continue
        if tag == "br":
            text.append(" ")
        elif token["end"]:
            if open_tags[tag]:
                close_block()
                while stack:
                    last = stack.pop()[0]
                    open_tags[last] -= 1
                    if last == tag:
                        break
            elif tag not in _INLINE:
                close_block()
        else:
            words: list[str] = []
            names: list[list[str]] = []
            main = tag in _MAIN
            if token["attributes"]:
                for name, value in _ATTRIBUTE.findall(token["attributes"]):
                    value = value.strip("\"'")
                    main = main or name.lower() in ("role", "itemprop") and value.lower() in _MAIN
                    names += [found_words for name in value.split() if (found_words := [w.lower() for w in _WORD.findall(name)])]
                words = [w for name in names for w in name]
            if tag == "form" and part_at < at:
                part = _PAGE_PART.search(html, at)
                part_at = part.start() if part else len(html)
            wraps_page = tag == "form" and part is not None and part[1] is not None
            by_name = not main and tag not in ("html", "body") and _marks_surroundings(names)
            around = tag in _AROUND and not wraps_page or by_name is True
            # A word within a sentence is part of it, whatever its class.
            if tag in _INLINE and (not around or "".join(text).strip() and _TEXT_BEHIND.match(html, at)):
                continue
            close_block()
            if tag in _VOID:
                continue
            if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in _CLOSES_ITSELF):
                open_tags[stack.pop()[0]] -= 1
            kind, apart = stack[-1][2:] if stack else (OTHER, False)
            apart = apart or around and (tag in _APART or not _APART_WORDS.isdisjoint(words))
            if around:
                kind = AROUND
            elif main and kind == AROUND and (tag == "main" or not apart):
                kind, apart = INNER, False
            elif main and kind == OTHER:
                kind = MAIN
            elif by_name is None and kind == MAIN:
                kind = DOUBT
            elif tag in _HEADINGS and len(stack) > 1 and stack[-1][0] == "header" and stack[-2][2] == MAIN:
                # The heading of the article itself.
                kind = MAIN
            stack.append((tag, ".".join([tag, *words[:1]]), kind, apart))
            open_tags[tag] += 1
    text.append(html[at:])
    close_block()
    return found


@dataclass(frozen=True)
class Group:
    """Consecutive blocks of a wrapper.

    ``fixed`` is the digest of template text, None for a text slot.  ``pages``
    are the smallest digests of the pages that share this text, at most
    ``TEMPLATE_PAGES``; copies of a page have the same digest and count once.
    """

    names: tuple[str, ...]
    repeated: bool = False
    optional: bool = False
    fixed: str | None = None
    pages: tuple[str, ...] = ()


def shape(names: list[str]) -> list[tuple[tuple[str, ...], bool, int]]:
    """The stream with runs of up to three alternating names folded, as (names, repeated, first block)."""
    out = []
    i = 0
    while i < len(names):
        for period in (1, 2, 3):
            end = i + period
            while names[end:end + period] == names[i:i + period]:
                end += period
            if end > i + period:
                out.append((tuple(names[i:i + period]), True, i))
                i = end
                break
        else:
            out.append(((names[i],), False, i))
            i += 1
    return out


def _same_place(x: Group, y: Group) -> Group:
    """The group that accepts what either of two groups with the same names accepts."""
    fixed = x.fixed if x.fixed == y.fixed else None
    pages = x.pages if x.pages == y.pages else tuple(sorted({*x.pages, *y.pages})[:TEMPLATE_PAGES])
    return Group(x.names, x.repeated or y.repeated, x.optional or y.optional, fixed, pages if fixed else ())


def align(a: list[Group], b: list[Group]) -> list[Group]:
    """The wrapper that accepts what either accepts."""
    out: list[Group] = []
    left, right = [g.names for g in a], [g.names for g in b]
    same = [("equal", 0, len(a), 0, len(b))] if left == right else None
    for kind, a1, a2, b1, b2 in same or SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_same_place(x, y) for x, y in zip(a[a1:a2], b[b1:b2])]
        else:
            out += [replace(g, optional=True) for g in [*a[a1:a2], *b[b1:b2]]]
    return out


def _dump(groups: list[Group]) -> str:
    return json.dumps([[g.names, g.repeated, g.optional, g.fixed, g.pages] for g in groups], ensure_ascii=False)


def _load(text: str) -> list[Group]:
    return [Group(tuple(names), *rest, tuple(pages)) for names, *rest, pages in json.loads(text)]


def _page_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the pages of a task that have the same host and shape into one wrapper each."""
    known: dict[tuple, list[Group]] = {}

    def batch_of(found: dict[tuple, list[Group]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in found], pa.string()), pa.array([_dump(w) for w in found.values()], pa.string())],
            ["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = blocks(html.as_py() or "")
            own = (md5("\n".join(text for name, text in page if name[0] != AROUND).encode()).hexdigest(),)
            # An article's own text is never template text, and what surrounds articles is never content.
            groups = [Group(names, repeated) if repeated or names[0][0] not in (OTHER, DOUBT)
                      else Group(names, fixed=md5(page[at][1].encode()).hexdigest(), pages=own)
                      for names, repeated, at in shape([n for n, _ in page])]
            key = (host, *[(g.names, g.repeated) for g in groups])
            known[key] = align(known[key], groups) if key in known else groups
        if len(known) >= _SHAPES_HELD:
            yield batch_of(known)
            known = {}
    yield batch_of(known)


def _align_all(key: tuple, table: pa.Table) -> pa.Table:
    whole: list[Group] | None = None
    for text in sorted(set(table["wrapper"].to_pylist())):
        whole = _load(text) if whole is None else align(whole, _load(text))
    return pa.table({"host": pa.array([key[0].as_py()], pa.string()), "wrapper": [_dump(whole or [])]})


def host_of(url: Column) -> Column:
    """The host in a URL, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame, url: str, html: str) -> DataFrame:
    """``(host, wrapper)`` for every host; pages without a host share one wrapper."""
    shapes = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(
        _page_shapes, "host string, wrapper string")
    parts = shapes.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)).alias("part")).applyInArrow(
        _align_all, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(_align_all, "host string, wrapper string")


def content_blocks(wrapper: list[Group], page: list[Group]) -> list[list[bool]]:
    """Which names of each group of a page hold content, by the groups of the wrapper that they align with."""
    template = [False] * len(page)
    matcher = SequenceMatcher(None, [g.names for g in wrapper], [g.names for g in page], autojunk=False)
    for w, p, size in matcher.get_matching_blocks():
        for k in range(size):
            slot = wrapper[w + k]
            template[p + k] = bool(slot.fixed) and len(slot.pages) >= TEMPLATE_PAGES
    # Where the template marks an article, the rest of the page is not part of it.
    marked = any(n[0] in (MAIN, DOUBT) for g in page for n in g.names)
    return [[not fixed and (n[0] in (MAIN, DOUBT) if marked else n[0] != AROUND) for n in g.names] for fixed, g in zip(template, page)]


def extract_text(pages: DataFrame, url: str, html: str, keep_html: bool = False) -> DataFrame:
    """``pages`` with ``text``: the main text, one line for each block, empty if there is none.

    Markup is dropped, character references are decoded and white space within
    a block becomes one space.  A NULL page has no text.  ``text`` replaces a
    column of that name.  ``pages`` is read twice.
    """
    host, wrapper, both = (free_name(pages, n) for n in ("host", "wrapper", "page"))
    wrappers = written(infer_wrappers(pages, url, html), "page-wrappers").toDF(host, wrapper)
    # The wrapper travels with the page, in front of it.
    joined = pages.withColumn(host, host_of(F.col(url))).join(wrappers, host, "left")
    joined = joined.withColumn(both, F.concat(F.coalesce(wrapper, F.lit("[]")), F.lit("\n"), F.coalesce(html, F.lit(""))))

    def start():
        plans: dict[tuple, list[list[bool]]] = {}

        def text_of(value: bytes) -> str:
            template, _, page = value.decode().partition("\n")
            found = blocks(page)
            form = shape([name for name, _ in found])
            key = (template, *[(names, repeated) for names, repeated, _ in form])
            if key not in plans:
                if len(plans) >= _SHAPES_HELD:
                    plans.clear()
                plans[key] = content_blocks(_load(template), [Group(names, repeated) for names, repeated, _ in form])
            ends = [at for _, _, at in form[1:]] + [len(found)]
            return "\n".join(text for (_, _, at), end, content in zip(form, ends, plans[key])
                             for i, (_, text) in enumerate(found[at:end]) if content[i % len(content)])

        return lambda values: [[text_of(v) for v in values]]

    kept = [c for c in joined.columns if c not in (host, wrapper) and (keep_html or c != html)]
    return with_text_columns(joined.select(*kept), both, pa.schema([("text", pa.string())]), start, keep_text=False)
