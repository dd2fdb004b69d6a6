"""Main text of web pages by tag-path ratios.

Every piece of text belongs to the path of tags above it. Per path, the text
length and punctuation per piece are added up; content has long, punctuated
pieces, while menus and notices have many short ones. The ratios are smoothed
over paths that follow each other in the page and fused per enclosing container,
so a short heading between long paragraphs is kept with them. Containers over a
threshold are the content.

The page's own markup decides what may be content at all. Elements that are surely
furniture by their tag or name, such as menus, notices and comments, are left out
before any ratio is taken, however long they are. Less certain names only weigh a
ratio, and text in an article counts more.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A container needs this share of the best container's ratio.
THRESHOLD = 0.2
#: Weight of text in an article or main element.
MARKED = 3.0
#: Weight of text in an element whose name only hints at page furniture.
HINTED = 0.05
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)|[^<]+|<", re.S)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Elements by their part in a page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style noscript template title textarea select option button iframe object svg math".split())
#: What follows these is no markup, up to their closing tag or the end of the page.
RAW = frozenset("script style title textarea iframe".split())
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in UNREAD}
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article aside blockquote body details dialog div fieldset footer form header main menu nav section table td".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog fieldset".split())
#: Words in class, id or role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog discussion footer header menu modal nav navbar navigation newsletter notice popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside these without making the name doubtful, as in site-footer or comment-list.
NEUTRAL = frozenset(
    "area bar block body bottom box container content form global inner item items left link links list main message page primary "
    "right secondary section site slot text top wrap wrapper".split())


class Element(NamedTuple):
    """An open element; numbers stand for its path of tags and for the elements around it, 0 for none."""

    tag: str
    path: int
    container: int
    article: int
    furniture: int
    weight: float


class Block(NamedTuple):
    path: int
    container: int
    weight: float
    text: str


def _furniture(tag: str, attributes: str) -> str:
    """``sure`` or ``hinted`` if an element's tag or names mark page furniture, else empty."""
    if tag in BOILERPLATE:
        return "sure"
    if tag in ("html", "body", "main"):
        return ""
    found = ""
    for m in _LABEL.finditer(attributes):
        for name in "".join(filter(None, m.groups())).lower().split():
            parts = {*re.split(r"[^a-z]+", name)} - {""}
            if parts & FURNITURE:
                if parts <= FURNITURE | NEUTRAL and parts != {"widget"} and (tag != "article" or parts <= FURNITURE):
                    return "sure"
                found = "hinted"
    return "" if tag == "article" else found


def blocks(page: str) -> list[Block]:
    """The blocks of text outside page furniture, in page order."""
    stack, opened = [Element("", 0, 0, 0, 0, 1.0)], Counter()
    paths: dict[tuple[int, str], int] = {}
    # The furniture around each piece of furniture, those that are forms, and those that hold the page itself.
    around, forms, wrappers = [0], set(), set()
    found: list[tuple[int, Block]] = []
    text: list[str] = []
    containers, at, own = 0, 0, stack[0]
    unclosed: set[str] = set()
    seen_article = False

    def finish() -> None:
        # White space within a block counts as one space.
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            found.append((own.furniture, Block(own.path, own.article or own.container, own.weight, joined)))

    def close(k: int) -> None:
        opened.subtract(e.tag for e in stack[k:])
        del stack[k:]

    while token := _TOKEN.match(page, at):
        at = token.end()
        closing, tag, attributes = token.groups()
        tag = (tag or "").lower()
        if not tag:
            if not token[0].startswith(("<!", "<?")):
                if not text:
                    own = stack[-1]
                text.append(token[0])
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in BLOCKS:
            finish()
        if closing:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            continue
        if tag in UNREAD:
            if not attributes.endswith("/") and tag not in unclosed:
                if end := _CLOSING[tag].search(page, at):
                    at = end.end()
                elif tag in RAW:
                    break
                else:
                    unclosed.add(tag)
            continue
        # A head needs no closing tag, and all that it may hold is left out anyway.
        if tag in VOID or tag == "head" or attributes.endswith("/"):
            continue
        if tag in BLOCKS:  # a new block ends an open paragraph, and a new item the one before
            ends = {"p", "h1", "h2", "h3", "h4", "h5", "h6"} | ({tag} & {"li", "td", "th", "tr", "dd", "dt"})
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in ends:
                    close(k)
                    break
                if stack[k].tag in CONTAINERS or stack[k].tag in ("ul", "ol"):
                    break
        above, kind = stack[-1], _furniture(tag, attributes)
        content = tag in ("article", "main") and not kind
        # What holds the page's first article is no furniture, and a form around its header or menu isn't either.
        outer = above.furniture
        while outer and outer not in wrappers and (
                content and not seen_article or tag in ("nav", "header", "footer") and outer in forms):
            wrappers.add(outer)
            outer = around[outer]
        seen_article |= content
        furniture = above.furniture
        if kind == "sure":
            around.append(furniture)
            furniture = len(around) - 1
            if tag in ("form", "fieldset"):
                forms.add(furniture)
        containers += tag in CONTAINERS
        opened[tag] += 1
        stack.append(Element(
            tag, paths.setdefault((above.path, tag), len(paths) + 1), containers if tag in CONTAINERS else above.container,
            above.article or (containers if content else 0), furniture,
            above.weight * (HINTED if kind == "hinted" else 1) * (MARKED if content and not above.article else 1)))
    finish()

    def furnished(piece: int) -> bool:
        while piece in wrappers:
            piece = around[piece]
        return piece > 0

    return [block for piece, block in found if not furnished(piece)]


def main_text(page: str | None) -> str:
    """Blocks of the page's main text, one per line; empty when there is none."""
    found = blocks(page or "")
    # Ratio of each path: characters and punctuation marks per block.
    sums: dict[int, list[int]] = {}
    for block in found:
        total = sums.setdefault(block.path, [0, 0, 0])
        total[0] += len(block.text)
        total[1] += len(_PUNCTUATION.findall(block.text))
        total[2] += 1
    ratios = {path: chars / n * (1 + marks / n) for path, (chars, marks, n) in sums.items()}
    # Smooth over neighbouring paths of one container, then fuse: a container is as good as its best path.
    best: dict[int, float] = {}
    for k, block in enumerate(found):
        near = [ratios[b.path] for b in found[max(0, k - 1):k + 2] if b.container == block.container]
        own = max(ratios[block.path], sum(near) / len(near)) * block.weight
        best[block.container] = max(best.get(block.container, own), own)
    least = THRESHOLD * max(best.values(), default=0.0)
    chosen = [k for k, block in enumerate(found) if best[block.container] >= least]
    # What stands between two pieces of the content, such as a small table, belongs to it.
    return "\n".join(block.text for block in found[chosen[0]:chosen[-1] + 1]) if chosen else ""


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per row: ``page_id``, ``url``, ``text`` and ``n_chars``. A NULL or empty page has an empty text."""
    source = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(run, f"page_id {kind}, url string, text string").withColumn(
        "n_chars", F.char_length("text").cast("long"))
