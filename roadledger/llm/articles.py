"""Main text of web pages, found with wrappers inferred from all pages of a host.

Pages of one host come from few templates.  A wrapper describes them as a
regular expression without alternatives: elements in order, some optional, some
repeated, with slots for text.  It is inferred by aligning the pages one after
another with what is known so far.  Where they disagree, the rest of the page is
either another round of the elements just read, which become a repeated group,
or something that only some pages have, which becomes optional.  Text that
differs between pages makes its place a slot; text that stays the same on many
different pages belongs to the template.

Each task aligns the pages it reads and hands on one wrapper per host.  Wrappers
are aligned with each other like pages, in two rounds, so a host with very many
pages is no burden to any task.  The wrappers then go back to the pages, whose
texts are taken out block by block.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged, unused_name

# Elements that stand on lines of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "html body main article section div header footer nav aside form menu dialog address blockquote center details "
    "summary dir dl dt dd fieldset legend figure figcaption h1 h2 h3 h4 h5 h6 hgroup hr li ol ul p pre search table "
    "caption thead tbody tfoot tr td th".split())
# Elements whose content is never shown as text of the page.
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas audio video textarea select button".split())
_RAW = frozenset("title script style textarea iframe".split())  # they end at their own end tag only
# Elements around an article that are not part of it.
AROUND = frozenset("nav header footer aside form menu dialog search".split())
# Words in classes and ids that say the same.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices overlay pager pagination popup promo promoted promotion related replies respond share sharing sidebar "
    "signup social sponsor sponsored subscribe teaser toolbar widget widgets".split())
_LAYOUT_WORDS = frozenset("has no with without layout body".split())
# Blocks of running text are alike for a wrapper.
_FLOW = frozenset("p ul ol dl pre blockquote table figure h2 h3 h4 h5 h6 hr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}}
_KEEPS_OPEN = frozenset("ul ol dl table article section div main".split())  # an inner list leaves the outer item open

_TAG = re.compile(r"""<(?:!--.*?--!?>|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

DIFFERENT_PAGES = 8  # with the same text in one place make it part of the template
LINK_SHARE = 0.8  # of the text of a repeated group that is a menu
_MOST_PARTS = 64  # of one element before its parts are told apart by tag alone
_DEEPEST = 60  # elements inside each other; further ones add their texts to the last of these
_ROUNDS = 4  # elements of one round of a repeated group, at most


class Node:
    """An element with its parts, or a text (label ``#``); in a page and in a wrapper alike.

    ``same`` is the checksum of a text that all pages share, ``pages`` has
    checksums of some different pages with it.
    """

    __slots__ = ("chars", "in_article", "label", "links", "pages", "parts", "same", "text")

    def __init__(self, label: str, parts: list[Part] | None = None, same: int | None = None,
                 pages: frozenset[int] = frozenset(), chars: int = 0, links: int = 0):
        self.label, self.parts, self.same, self.pages = label, parts or [], same, pages
        self.chars, self.links = chars, links
        self.text, self.in_article = "", False

    def learn(self, other: Node) -> None:
        """Extend this wrapper so that it also describes the other node."""
        if self.label == "#":
            self.same = self.same if self.same == other.same else None
            self.pages = frozenset(sorted(self.pages | other.pages)[:DIFFERENT_PAGES])
            self.chars, self.links = self.chars + other.chars, self.links + other.links
            return
        nodes = [n for part in other.parts for n in part.rounds()]
        self.parts = extended(self.parts, nodes)
        if len(self.parts) > _MOST_PARTS:
            nodes = [n for part in self.parts for n in part.rounds()]
            for n in nodes:
                n.label = n.label.partition(".")[0]
            self.parts = extended([], nodes)

    def pattern(self) -> str:
        """The wrapper as a regular expression over elements and texts."""
        inner = "".join(p.pattern() for p in self.parts)
        return f"{self.label}({inner})" if inner else self.label

    def packed(self) -> list:
        return [self.label, [p.packed() for p in self.parts], self.same, sorted(self.pages), self.chars, self.links]

    @classmethod
    def unpacked(cls, packed: list) -> Node:
        label, parts, same, pages, chars, links = packed
        return cls(label, [Part([cls.unpacked(n) for n in nodes], *kind) for nodes, *kind in parts], same,
                   frozenset(pages), chars, links)


class Part:
    """One or more neighbouring nodes of a wrapper that are optional or repeated together."""

    __slots__ = ("nodes", "optional", "repeated")

    def __init__(self, nodes: list[Node], optional: bool = False, repeated: bool = False):
        self.nodes, self.optional, self.repeated = nodes, optional, repeated

    def rounds(self) -> list[Node]:
        """The nodes as a page would have them: a repeated group twice, the second time without counts."""
        return self.nodes + [_blank(n) for n in self.nodes] if self.repeated else self.nodes

    def fits(self, nodes: list[Node], at: int) -> bool:
        return all(at + i < len(nodes) and nodes[at + i].label == n.label for i, n in enumerate(self.nodes))

    def pattern(self) -> str:
        inner = " ".join(n.pattern() for n in self.nodes)
        mark = "*" if self.optional and self.repeated else "?" if self.optional else "+" if self.repeated else ""
        return f"[{inner}]{mark}"

    def packed(self) -> list:
        return [[n.packed() for n in self.nodes], self.optional, self.repeated]


def _blank(node: Node) -> Node:
    return Node(node.label, [Part([_blank(n) for n in p.nodes], p.optional, p.repeated) for p in node.parts], node.same)


def aligned(parts: list[Part], nodes: list[Node]) -> Iterator[tuple[int, int, int]]:
    """(part, node, size): which part describes the nodes from ``node`` on; part -1 where none does.

    A part takes as many rounds as there are.  At a mismatch whichever side has
    the shorter way to the next match is skipped.
    """
    k = j = 0
    where: dict[str, list[int]] = {}
    for x in range(len(parts) - 1, -1, -1):
        where.setdefault(parts[x].nodes[0].label, []).append(x)
    while j < len(nodes):
        if k < len(parts) and parts[k].fits(nodes, j):
            yield k, j, len(parts[k].nodes)
            j += len(parts[k].nodes)
            while parts[k].fits(nodes, j) and not (
                    not parts[k].repeated and k + 1 < len(parts) and parts[k + 1].fits(nodes, j)):
                yield k, j, len(parts[k].nodes)
                j += len(parts[k].nodes)
            k += 1
            continue
        ahead = where.get(nodes[j].label, [])
        while ahead and ahead[-1] < k:
            ahead.pop()
        part = next((x for x in reversed(ahead) if parts[x].fits(nodes, j)), None)
        if part is not None:
            further = next((y for y in range(j + 1, min(len(nodes), j + part - k)) if parts[k].fits(nodes, y)), None)
            if further is None:
                k = part
                continue
        yield -1, j, 1
        j += 1


def extended(parts: list[Part], nodes: list[Node]) -> list[Part]:
    """The parts, generalised so that they also describe the nodes."""
    first = not parts
    out: list[Part] = []
    done = 0
    used: set[int] = set()
    for k, j, size in aligned(parts, nodes):
        if k < 0:
            if not _another_round(out, nodes[j]):
                out.append(Part([_folded(nodes[j])], optional=not first))
                _close_round(out)
            continue
        for skipped in parts[done:k]:
            skipped.optional = True
            out.append(skipped)
        part = parts[k]
        if k in used:
            part.repeated = True
        else:
            used.add(k)
            out.append(part)
        for own, new in zip(part.nodes, nodes[j:j + size], strict=True):
            own.learn(new)
        done = max(done, k + 1)
    for left in parts[done:]:
        left.optional = True
        out.append(left)
    return out


def _folded(node: Node) -> Node:
    """The node with its own repeated parts joined into groups."""
    if node.label == "#":
        return Node("#", None, node.same, node.pages, node.chars, node.links)
    folded = Node(node.label)
    folded.learn(node)
    return folded


def _another_round(out: list[Part], node: Node) -> bool:
    """Whether the node repeats the last part, which then becomes a repeated group."""
    if out and len(out[-1].nodes) == 1 and out[-1].nodes[0].label == node.label:
        out[-1].nodes[0].learn(node)
        out[-1].repeated = True
        return True
    return False


def _close_round(out: list[Part]) -> None:
    """Join the last parts into one repeated group if they are two equal rounds, or one more round of such a group."""
    for size in range(2, _ROUNDS + 1):
        last = [p.nodes[0].label for p in out[-size:] if len(p.nodes) == 1]
        if len(last) < size:
            return
        before = out[-size - 1] if len(out) > size else None
        if before and before.repeated and [n.label for n in before.nodes] == last:
            group = before
        elif len(out) >= 2 * size and [p.nodes[0].label for p in out[-2 * size:-size] if len(p.nodes) == 1] == last:
            first = out[-2 * size:-size]
            group = Part([p.nodes[0] for p in first], all(p.optional for p in first), repeated=True)
            out[-2 * size:-size] = [group]
        else:
            continue
        for own, part in zip(group.nodes, out[-size:], strict=True):
            own.learn(part.nodes[0])
        del out[-size:]
        return


@lru_cache(maxsize=4096)
def _kind(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """(label, whether it surrounds the article, whether only outside of one) of an element."""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes))
    telling = set()
    for name in names.split():
        words = {w.lower() for w in _WORD.findall(name)}
        if not words & _LAYOUT_WORDS:
            telling |= words & AROUND_WORDS
    label = "flow" if tag in _FLOW else tag
    if names and tag not in ("html", "body"):
        label += "." + "-".join(sorted({w.lower() for w in _WORD.findall(names)}))
    around = tag in AROUND or (tag not in ("html", "body", "main") and bool(telling))
    return label, around, around and (tag == "header" or tag not in AROUND and telling == {"header"})


def page_tree(html: str) -> tuple[Node, list[Node]]:
    """The page as a tree of elements, and its texts in order, without what surrounds the article."""
    root = Node("page")
    stack: list[tuple[str, Node, bool]] = [("", root, False)]  # tag, node, whether it surrounds the article
    texts, buffer = [], []
    around = articles = links = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if buffer:
            text = " ".join("".join(buffer).split())
            if text:
                leaf = Node("#", same=crc32(text.encode("utf-8", "replace")), chars=len(text), links=min(linked, len(text)))
                leaf.text, leaf.in_article = text, articles > 0
                stack[-1][1].parts.append(Part([leaf]))
                texts.append(leaf)
            buffer.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal around, articles
        flush()
        while len(stack) > depth:
            tag, _, was_around = stack.pop()
            around -= was_around
            articles -= tag in ("article", "main")

    while True:
        tag = _TAG.search(html, at)
        if not around:
            piece = html[at:tag.start() if tag else len(html)]
            if piece:
                piece = unescape(piece) if "&" in piece else piece
                buffer.append(piece)
                linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in HIDDEN and not tag[1]:
            flush()
            if name in _RAW:
                end = re.compile(f"</{name}", re.I).search(html, at)
                at = end.start() if end else len(html)
            elif name != "head" and not tag[3].endswith("/"):
                end = re.compile(f"</{name}\\s*>", re.I).search(html, at)
                at = end.end() if end else at
        elif name == "a":
            links = 0 if tag[1] else 1
        elif name == "br":
            buffer.append(" ")
        elif name in BLOCKS:
            if tag[1]:
                open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
                close(len(stack)) if open_at is None else close(open_at)
                continue
            depth = len(stack)
            if stack[-1][0] == "p":
                depth -= 1  # a paragraph ends where another block begins
            if name in ("article", "main"):  # and what surrounds an article ends where it begins
                depth = next((i for i in range(1, depth) if stack[i][0] in ("nav", "header", "footer")), depth)
            for i in range(depth - 1, 0, -1):
                if stack[i][0] in _CLOSES.get(name, ()):
                    depth = i
                elif stack[i][0] in _KEEPS_OPEN:
                    break
            close(depth)
            if name == "hr":
                continue
            label, surrounds, outside_only = _kind(name, tag[3])
            surrounds = surrounds and not (outside_only and articles)
            node = Node(label) if len(stack) < _DEEPEST else stack[-1][1]
            if not around and node is not stack[-1][1]:
                stack[-1][1].parts.append(Part([node]))
            stack.append((name, node, surrounds))
            around += surrounds
            articles += name in ("article", "main")
    close(1)
    page = crc32("\n".join(t.text for t in texts).encode("utf-8", "replace"))
    for leaf in texts:
        leaf.pages = frozenset([page])
    return root, texts


def wrapper_of(pages: Iterator[Node]) -> Node:
    """One wrapper that describes all the pages or wrappers."""
    wrapper = Node("page")
    for page in pages:
        wrapper.learn(page)
    return wrapper


def _template_texts(wrapper: Node, page: Node, menu: bool = False) -> Iterator[Node]:
    """The texts of a page that its wrapper knows as part of the template, or as links of a menu."""
    nodes = [n for part in page.parts for n in part.nodes]
    for k, j, size in aligned(wrapper.parts, nodes):
        if k < 0:
            continue
        for own, node in zip(wrapper.parts[k].nodes, nodes[j:j + size], strict=True):
            if node.label != "#":
                yield from _template_texts(own, node, menu or wrapper.parts[k].repeated)
            elif own.same is not None and len(own.pages) >= DIFFERENT_PAGES or (
                    menu and not node.in_article and own.links >= LINK_SHARE * own.chars):
                yield node


def article_text(html: str, wrapper: Node | None = None) -> str:
    """The main text of a page, one line per block.

    If the page has article elements with text, all else is left out.
    """
    page, texts = page_tree(html)
    if wrapper is not None:
        known = set(map(id, _template_texts(wrapper, page)))
        texts = [t for t in texts if id(t) not in known]
    inside = [t for t in texts if t.in_article]
    return "\n".join(t.text for t in inside or texts)


def _host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from (host, html)."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _packed_by_host(batch, lambda html: page_tree(html)[0])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return next(_packed_by_host(rows, lambda packed: Node.unpacked(json.loads(packed))))

    schema = "host string, wrapper string"
    first = pages.mapInPandas(infer, schema).withColumn("share", F.pmod(F.spark_partition_id(), F.lit(1024)))
    some = first.groupBy("host", "share").applyInPandas(lambda rows: merge(rows[["host", "wrapper"]]), schema)
    return staged(some.groupBy("host").applyInPandas(merge, schema))


def _packed_by_host(rows: pd.DataFrame, read) -> Iterator[pd.DataFrame]:
    """One row per host: its wrapper from all rows, whose second column ``read`` turns into nodes."""
    found = [(host, json.dumps(wrapper_of(map(read, own)).packed())) for host, own in
             rows.groupby("host", sort=False)[rows.columns[1]]]
    yield pd.DataFrame(found, columns=["host", "wrapper"])


def extract_articles(pages: DataFrame, into: str = "text", html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with a column ``into`` in place of the html: the main text of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded, white
    space in a block becomes one blank, and blocks are lines.

    NULL and empty pages, and pages without text, give an empty text.  A page
    whose url has no host is read without a wrapper.  Repeated rows each keep
    a row.  ``into`` must be a new column name.
    """
    if into.lower() in (c.lower() for c in pages.columns if c != html):
        raise ValueError(f"the table has a column {into} already")
    host, wrapper = unused_name(pages, "page_host"), unused_name(pages, "page_wrapper")
    named = F.lower(F.regexp_extract(column(pages, url), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]+)", 1))
    source = F.coalesce(column(pages, html), F.lit(""))
    wrappers = _host_wrappers(pages.select(named.alias("host"), source.alias("html")).filter("host <> ''")).select(
        F.col("host").alias(host), F.col("wrapper").alias(wrapper))

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = lru_cache(maxsize=64)(lambda packed: Node.unpacked(json.loads(packed)))
        for sources, packed in batches:
            yield pd.Series([article_text(s, known(w) if w else None) for s, w in zip(sources, packed, strict=True)],
                            dtype="object")

    joined = pages.withColumn(host, named).join(wrappers, host, "left")
    kept = [column(joined, c) for c in pages.columns if c != html]
    return joined.select(*kept, texts(F.coalesce(column(joined, html), F.lit("")), F.col(wrapper)).alias(into))
