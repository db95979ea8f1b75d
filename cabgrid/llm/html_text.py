"""The main text of web pages, by scoring the containers of their paragraphs.

A paragraph passes points for its length and commas to its ancestors, less to farther ones, as in
the Readability algorithm.  A container's points are discounted by the share of its text inside links.  The best container is kept with
those siblings that score well too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cabgrid.llm.byte_bpe import schema_with, slices, with_column

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WHITE = re.compile(r"\s+")

# Elements whose content is no markup and no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that start and end a block of text.
BLOCKS = {
    *("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption"
      " figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search"
      " section summary table tbody td tfoot th thead tr ul").split()
}
DROPPED = {*"aside button canvas dialog footer form head menu nav object search select svg".split()}
# Words in a class, id or role that mark what isn't the article, unless the article is in there.
OTHERS = {
    *("ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
      " comments complementary consent contentinfo cookie cookies discussion disqus footer gdpr login masthead menu"
      " modal nav navbar navigation newsletter notice notices outbrain pager pagination paywall popup promo promoted"
      " promotion recommended related replies respond search share sharing shoutbox sidebar signup social sponsor"
      " sponsored subscribe subscription taboola toolbar widget").split()
}
# Those of them that within an article only count as a whole name: "notice", but not "notice-text".
VAGUE = {*"alert banner consent notice notices promotion recommended respond search share social toolbar widget".split()}
# Those of them for what readers wrote, which can be longer than the article.
REPLIES = {*"comment comments discussion disqus replies respond shoutbox".split()}
ENOUGH = 200  # characters outside links that can be an article beside its comments
# Text nested deeper than this gives its points to the ancestor at this depth, as each step up takes time.
SCORED_DEPTH = 500
# Elements whose text belongs to the article beside its container, however short.
PARAGRAPHS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre"}
ARTICLE = {"article": 25.0, "main": 10.0}
# Elements that end another one of the same kind that was left open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "menu", "select"}


class _Node:
    __slots__ = ("tag", "parent", "skip", "depth", "score", "chars", "linked", "at", "other", "replies", "left_out", "block", "article")

    def __init__(self, tag: str, parent: _Node | None, skip: bool, at: int = 0) -> None:
        self.tag, self.parent, self.skip, self.at = tag, parent, skip, at
        # The innermost element around this one, or itself, that is left out for its name; characters left out in here.
        self.other: _Node | None = parent.other if parent else None
        self.replies, self.left_out = False, 0
        self.depth = parent.depth + 1 if parent else 0
        self.score, self.chars, self.linked = ARTICLE.get(tag, 0.0), 0, 0
        # The element whose block of text this one's text belongs to, and whether it lies in an article.
        self.block: _Node = self if not parent or tag in BLOCKS and self.depth <= SCORED_DEPTH else parent.block
        self.article: bool = tag in ARTICLE or bool(parent and parent.article)

    def up(self) -> Iterator[_Node]:
        node: _Node | None = self
        while node:
            yield node
            node = node.parent


def _unwanted(tag: str, attributes: str, parent: _Node) -> tuple[bool, set[str]]:
    """Whether an element is left out in any case, and the words in its names that speak against it."""
    if tag in DROPPED:
        return True, set()
    if tag == "header":  # a heading within an article belongs to it
        return not parent.article, set()
    words: set[str] = set()
    if not attributes or tag in ("html", "body", *ARTICLE):
        return False, words
    for name, value in _NAMES.findall(attributes):
        value, name = value.strip("\"'").lower(), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, words
        if name != "aria-hidden":
            found = OTHERS.intersection(re.split(r"[^a-z]+", value))
            words |= found - (VAGUE - {*value.split()}) if parent.article else found
    return False, words


def _misnamed(blocks: list[tuple[_Node, str]], root: _Node, others: list[_Node], articles: list[_Node]) -> set[int]:
    """Where those elements start that were left out for their names, but hold the article.

    They hold most of the page's text outside links, or an article element while none is elsewhere.  Comments
    only do if there is hardly any other text.
    """
    if not root.left_out and not any(n.replies and n.left_out for n in others):
        return set()
    text = root.chars - root.linked + root.left_out  # without comments
    found = any(n.tag in ARTICLE for owner, _ in blocks for n in owner.up())
    wrappers = set()
    for article in articles:
        for n in article.up():
            if 2 * article.left_out > n.left_out:
                wrappers.add(n)
            if n.replies:
                break
    kept: set[_Node | None] = {None}
    for n in others:
        if n.parent.other not in kept or not n.left_out:
            continue
        if n.replies:
            if found or text > ENOUGH:
                continue
            text += n.left_out
        elif 2 * n.left_out <= text and (found or n not in wrappers):
            continue
        kept.add(n)
        found = found or any(a.other is n and a.left_out for a in articles)
    return {n.at for n in kept if n}


def _blocks(html: str, named: set[int] | None = None) -> list[tuple[_Node, str]]:
    """The page's blocks of text in order, each with the element it lies in; scores their containers.

    The elements that start at the places ``named`` aren't left out for their names; if None, these are found.
    """
    root = node = _Node("", None, False)
    others: list[_Node] = []
    articles: list[_Node] = []
    blocks: list[tuple[_Node, str]] = []
    text: list[str] = []
    owner, linked = root, 0
    opened: Counter[str] = Counter()  # elements around the current place

    def flush() -> None:
        nonlocal linked
        if text and (block := _WHITE.sub(" ", unescape("".join(text))).strip()):
            blocks.append((owner, block))
            points = 1 + block.count(",") + min(len(block) / 100, 3)
            for level, n in enumerate(owner.up() if owner.tag != "p" else owner.parent.up()):
                n.score += points / (1, 2)[level] if level < 2 else points / (3 * level)
            for n in owner.up():
                n.chars += len(block)
                n.linked += min(linked, len(block))
        text.clear()
        linked = 0

    def leave(tag: str) -> None:
        """Close the innermost element of that kind, and those in it."""
        nonlocal node
        while True:
            opened[node.tag] -= 1
            closed, node = node.tag, node.parent
            if closed == tag:
                break

    at, size = 0, len(html)
    while at < size:
        found = _MARKUP.search(html, at)
        piece = html[at : found.start() if found else size]
        if piece and node.other and not node.skip:
            if named is None and not opened["a"] and (chars := len(piece.strip())):
                if node.other.depth > SCORED_DEPTH:
                    node.other.left_out += chars
                for n in (node if node.depth <= SCORED_DEPTH else node.block).up():
                    n.left_out += chars
                    if n.replies:
                        break
        elif piece and not node.skip:
            text.append(piece)
            linked += len(piece) * bool(opened["a"])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3)
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            text.append(" ")
        if closing:
            if opened[tag]:
                leave(tag)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else size
        elif tag not in VOID:
            ends = _CLOSES.get(tag) or ({"p"} if tag in BLOCKS else {"a"} if tag == "a" else ())
            n = node if any(opened[e] for e in ends) else root
            while n.parent and ends and n.tag not in _SCOPES and n.tag not in ends and (n.tag not in BLOCKS or tag in _CLOSES):
                n = n.parent
            if n.tag in ends:
                leave(n.tag)
            skip, words = (True, None) if node.skip else _unwanted(tag, attributes, node)
            node = _Node(tag, node, skip, at)
            opened[tag] += 1
            if words and not skip and at not in (named or ()):
                node.other, node.replies = node, not words.isdisjoint(REPLIES)
                others.append(node)
            elif tag in ARTICLE and node.other:
                articles.append(node)
        owner = node.block
    flush()
    if named is None and others and (misnamed := _misnamed(blocks, root, others, articles)):
        return _blocks(html, misnamed)
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one a line, with white space in a block made one blank.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments.
    Null, an empty page and a page without such text give an empty text.  Elements may be nested to any depth.
    """
    blocks = _blocks(html or "")
    if not blocks:
        return ""
    nodes = {id(n): n for owner, _ in blocks for n in owner.up() if n.tag != "p"}
    value = {i: n.score * (1 - n.linked / max(1, n.chars)) for i, n in nodes.items()}
    best = nodes[max(value, key=value.__getitem__)]
    # A wrapper that holds little else also has the headings and lists around the paragraphs.
    while (up := best.parent) and up.tag not in ("", "html", "body") and best.chars > 0.5 * up.chars > 2 * up.linked:
        best = up
    enough = max(10.0, 0.2 * value[id(best)])

    def kept(owner: _Node) -> bool:
        below = None
        for n in owner.up():
            if n is best:
                return True
            if n is best.parent:
                break
            below = n
        else:
            return False
        if below is None:
            return False
        plain = below.linked < 0.25 * below.chars if below.chars > 80 else not below.linked
        return value.get(id(below), 0) >= enough or plain and owner.tag in PARAGRAPHS

    return "\n".join(block for owner, block in blocks if kept(owner))


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text``; a column of that name is replaced."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield with_column(part, text, pa.array([main_text(h.as_py()) for h in part.column(html)], pa.string()))

    return pages.mapInArrow(run, schema_with(pages, text, T.StringType()))
