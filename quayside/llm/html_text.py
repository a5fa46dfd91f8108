"""Main text of web pages: blocks are classified by rules, unclear ones by their neighbours.

A page is cut into blocks of text at tags that start a new line.  The first
pass looks at each block alone: its share of link text, its length and its
share of stop words, and the elements it lies in.  The second pass gives each
unclear block, mostly short ones, the label of the nearest decided blocks.  Linked
titles and paragraphs within an article are unclear, too; lists of links aren't.
On a page in a language whose stop words aren't known, blocks that hold whole
sentences count as main text.
What lies in elements for navigation, forms, scripts, styles, adverts, notices
or comments never counts as text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.llm.quality_rules import FUNCTION_WORDS
from quayside.llm.words import text_slices

MOST_LINK_SHARE = 0.4
SHORT_LENGTH, LONG_LENGTH = 60, 200
LOW_STOP_SHARE, HIGH_STOP_SHARE = 0.1, 0.25

# Linked blocks in a row that make a list of links.
LINK_LIST = 3
STOP_WORDS = frozenset(FUNCTION_WORDS.split())
RAW_ELEMENTS = "script style noscript template textarea title svg math iframe object select".split()
LINE_ELEMENTS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE_ELEMENTS = frozenset("head nav aside footer form menu button dialog".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
# Elements that never wrap the main text; a form or a named element may wrap a whole page.
CLOSED_ELEMENTS = OUTSIDE_ELEMENTS - {"form"} | {"header"}
# Names in class, id and role of parts of a page other than its main text.  Each word of a name must be known:
# "comments-area" is such a part, "no-comments" and "has-sidebar" tell something about a larger one.
_OUTSIDE_WORD = (
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal"
    r"|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|widget|footer|masthead|comments?|replies|respond|disqus|related|share|sharing"
    r"|social|login|signup|search|pagination|pager|copyright|complementary|contentinfo)")
_PLAIN_WORD = (
    r"(?:site|page|main|post|posts|article|top|bottom|left|right|primary|secondary|global|mobile|box|block|area|section|list|links?|bar"
    r"|buttons?|icons?|container|wrapper|wrap|inner|item|form|title|trail|text|body|content|header|slot|unit|js)")
OUTSIDE_NAMES = re.compile(rf"(?:{_PLAIN_WORD}\d*+[_-]++)*{_OUTSIDE_WORD}\d*+(?:[_-]++(?:{_OUTSIDE_WORD}|{_PLAIN_WORD})?\d*+)*", re.I)

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW_ELEMENTS)})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.I | re.S)
_ATTRIBUTES = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SENTENCE_END = re.compile(r"[.!?…][\"'»”)]*(?:\s|$)|[。！？।؟]")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


class Block:
    """Text between two line breaks of a page, with what the rules look at."""

    __slots__ = ("text", "linked", "outside", "region", "listed", "stop_share")

    def __init__(self, text: str, links: int, outside: bool, region: int, listed: bool) -> None:
        self.text, self.outside, self.region, self.listed = text, outside, region, listed
        self.linked = links > MOST_LINK_SHARE * len(text)
        words = re.findall(r"[^\W\d_]+", text.lower()) if len(text) >= SHORT_LENGTH and not self.linked and not outside else []
        self.stop_share = sum(word in STOP_WORDS for word in words) / max(1, len(words))


def _is_named_outside(attributes: str) -> bool:
    """Whether attributes hide an element or name it as a part other than the main text."""
    for name, *values in _ATTRIBUTES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role") and any(OUTSIDE_NAMES.fullmatch(one) for one in value.split()):
            return True
        if (name == "hidden" and value.lower() != "false") or (name == "aria-hidden" and value.lower() == "true") \
                or (name == "style" and _NOT_SHOWN.search(value)):
            return True
    return False


def _outside(name: str, attributes: str, in_main: bool) -> int:
    """2 for an element that holds no main text, 1 for one that does so only around an article or main element, else 0."""
    if name in CLOSED_ELEMENTS and (name != "header" or not in_main):
        return 2
    if name in OUTSIDE_ELEMENTS:
        return 1
    return int(bool(attributes) and name not in ("html", "body", "article", "main") and _is_named_outside(attributes))


def page_blocks(page: str) -> Iterator[Block]:
    """Blocks of a page in order.  ``region`` numbers the article or main element a block lies in; 0 is none."""
    stack: list[tuple[str, int, int]] = []
    parts: list[str] = []
    links = region = regions = start = outside = 0

    def block() -> Iterator[Block]:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(text, links, outside > 0, region, any(name == "li" for name, *_ in stack))
        parts.clear()
        links = 0

    in_link = False
    for token in _TOKENS.finditer(page):
        if token.start() > start:
            piece = page[start:token.start()]
            parts.append(piece)
            if in_link:
                links += len(piece.strip())
        start = token.end()
        name = token["name"]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not token["close"]
        if name == "br":
            parts.append(" ")
        if name in LINE_ELEMENTS:
            yield from block()
        if token["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    if stack[depth][1] != outside or stack[depth][2] != region:
                        yield from block()
                    _, outside, region = stack[depth]
                    del stack[depth:]
                    break
        elif name not in EMPTY_ELEMENTS and not token["attributes"].endswith("/"):
            if name == "p" and stack and stack[-1][0] == "p":
                _, outside, region = stack.pop()
            inner = max(outside, _outside(name, token["attributes"], region > 0)) if outside < 2 else outside
            # Later articles in such a wrapper are mostly comments or teasers.
            if inner == 1 and (name == "main" or (name == "article" and not regions)) and not _is_named_outside(token["attributes"]):
                inner = 0
            if inner != outside:
                yield from block()
            stack.append((name, outside, region))
            outside = inner
            if name in MAIN_ELEMENTS and not region:
                regions += 1
                region = regions
    parts.append(page[start:])
    yield from block()


def _first_looks(blocks: list[Block]) -> list[bool | None]:
    """For each block: main text, other text, or None if it doesn't tell by itself."""
    long = [block for block in blocks if len(block.text) >= SHORT_LENGTH and not block.linked and not block.outside]
    known_language = sum(block.stop_share * len(block.text) for block in long) >= HIGH_STOP_SHARE * sum(len(block.text) for block in long)
    rows = (list(row) for _, row in groupby(blocks, lambda block: (block.linked, block.region, block.listed)))
    labels: list[bool | None] = []
    for block, in_row in ((block, len(row)) for row in rows for block in row):
        length = len(block.text)
        if block.outside:
            labels.append(False)
        elif block.linked:
            labels.append(None if block.region and not block.listed and in_row < LINK_LIST else False)
        elif length < SHORT_LENGTH:
            labels.append(None)
        elif not known_language:
            labels.append(True if length >= LONG_LENGTH or _SENTENCE_END.search(block.text) else None)
        elif block.stop_share >= HIGH_STOP_SHARE or (block.stop_share >= LOW_STOP_SHARE and length >= LONG_LENGTH):
            labels.append(True)
        else:
            labels.append(None if block.region or block.stop_share >= LOW_STOP_SHARE else False)
    return labels


def main_text(page: str) -> str:
    """The main text of a page, one line for each block; empty if there is none.

    An unclear block takes the label of the nearest decided block on either
    side, and counts as main text if these differ at equal distance.  The edges
    of an article or main element count as decided: inside is main text.
    """
    blocks = list(page_blocks(page))
    labels = _first_looks(blocks)
    nearest: list[list[tuple[int, bool]]] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        found, distance, label, region = [(0, False)] * len(blocks), 0, False, 0
        for at in order:
            if blocks[at].outside:
                continue
            if blocks[at].region != region:
                distance, region = 0, blocks[at].region
                label = region > 0
            distance += 1
            if labels[at] is not None:
                distance, label = 0, labels[at]
            found[at] = (distance, label)
        nearest.append(found)
    kept = []
    for at, block in enumerate(blocks):
        label = labels[at]
        if label is None:
            (before, first), (after, second) = nearest[0][at], nearest[1][at]
            label = (first or second) if before == after else (first if before < after else second)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extracted_text(page: Column) -> Column:
    """The main text of each whole page; empty for a null or empty page."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) if page else "" for part in text_slices(pages) for page in part.to_pylist()], pa.string())

    return F.arrow_udf(extract, StringType()).asNondeterministic()(page)
