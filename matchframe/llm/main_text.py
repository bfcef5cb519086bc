"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A small classifier says how much each
block looks like content or boilerplate; these are the capacities to the two
terminals.  Neighbouring blocks and blocks under the same parent element are
tied by further edges, more strongly within one section of the page.  The
minimum cut keeps ties whole where it can and separates content from the rest.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# A quote opens a value only after "="; the possessive parts never try a second way.
TAG = re.compile(r"""<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.I)
# Elements whose content is no text of the page.
HIDDEN = {tag: re.compile(rf"</{tag}[\s/>]", re.I)
          for tag in "script style noscript template textarea select svg iframe title".split()}
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_SIBLING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                     "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button head".split())
CONTENT_TAGS = frozenset("article main".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer header "
    "login menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar signup "
    "social sponsor sponsored sponsors subscribe toolbar widget alert complementary contentinfo".split())
CONTENT_WORDS = frozenset("article content entry main post story text".split())
# Words that say how a part of the page looks or lies, not what it is.
PLACE_WORDS = frozenset("area bar block body bottom box buttons container content form group inner item items left links "
                        "list main outer panel primary right secondary section site slot thread top unit wrap "
                        "wrapper".split())
ABOUT_OTHERS = frozenset("has no with without".split())  # "has-sidebar" is no sidebar

BOILERPLATE, CONTENT, ARTICLE = -3.0, 1.5, 2.5
WHOLE_PAGE = 2 / 3
NEAR, SAME_SECTION, SAME_PARENT = 0.2, 0.8, 0.5


@dataclass
class Element:
    """An element and what its tag and names say: a sign of -2 for reader
    comments, -1 for other boilerplate, 1 or 2 for content."""

    parent: int
    sign: int = 0
    header: bool = False  # boilerplate unless it heads content
    prose: int = 0  # unlinked text inside that is not part of comments
    article: int = 0  # the part of it that lies in elements with a sign of content
    section: int = 0
    hint: float = 0.0


@dataclass
class Block:
    """A run of text between block-level tags."""

    parent: int
    inside: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    section: int = 0
    hint: float = 0.0  # what the surrounding elements say: content above 0


def names_sign(names: str) -> int:
    """What class names, ids and roles say, each taken as a whole."""
    sign = 0
    for name in names.lower().split():
        words = [w for w in re.split(r"[_-]+", name) if w and not w.isdigit()]
        bad = [w for w in words if w in BOILERPLATE_WORDS]
        if bad and words[0] not in ABOUT_OTHERS and (
                words[-1] in BOILERPLATE_WORDS or all(w in BOILERPLATE_WORDS or w in PLACE_WORDS for w in words)):
            if bad[-1] in COMMENT_WORDS:
                return -2
            sign = -1
        elif sign == 0 and not bad and any(w in CONTENT_WORDS for w in words):
            sign = 1
    return sign


def markup(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Text before each tag, the tag's name, whether it ends an element, and its attributes.

    Comments and hidden elements come as a tag without name.  Each part of the
    page is read once, however malformed; a tag that never ends is left out.
    """
    at = start = 0
    unclosed: set[str] = set()
    while (start := page.find("<", start)) >= 0:
        following = page[start + 1:start + 3]
        name = following[1:] if following.startswith("/") else following[:1]
        if name.isascii() and name.isalpha():
            match = TAG.match(page, start)
            if not match:  # no tag ends from here on
                yield page[at:start], "", False, ""
                return
            text, tag, at = page[at:start], match[2].lower(), match.end()
            if not match[1] and tag in HIDDEN and not match[3].endswith("/") and tag not in unclosed:
                close = HIDDEN[tag].search(page, at)
                if close or tag in ("script", "style", "textarea", "title"):
                    at = close.start() if close else len(page)
                else:
                    unclosed.add(tag)
            yield text, "" if tag in HIDDEN else tag, bool(match[1]), match[3]
            start = at
        elif following[:1] in ("!", "?", "/"):
            close, skip = ("-->", 2) if page.startswith("<!--", start) else (">", 1)
            end = page.find(close, start + skip)
            yield page[at:start], "", False, ""
            at = start = end + len(close) if end >= 0 else len(page)
        else:
            start += 1
    yield page[at:], "", False, ""


def page_blocks(page: str) -> list[Block]:
    """Blocks in page order; blank ones are left out."""
    blocks: list[Block] = []
    elements = [Element(0)]
    stack = [("", 0)]  # open elements: tag and number
    places: dict[str, list[int]] = {}  # of each tag in the stack
    links, outer = 0, [0]  # outer: open elements that are not inline
    current = None

    def add(text: str) -> None:
        nonlocal current
        if not text:
            return
        if current is None:
            if text.isspace():
                return
            current = Block(outer[-1], stack[-1][1])
            blocks.append(current)
        current.parts.append(text)
        current.linked += len(text) if links else 0

    def close() -> None:
        nonlocal links
        tag = stack.pop()[0]
        places[tag].pop()
        links -= tag == "a"
        if tag not in INLINE:
            outer.pop()

    for text, tag, ends, attributes in markup(page):
        add(text)
        if not tag:
            add(" ")
            continue
        if tag in ("br", "hr", "img"):
            add(" ")
        if tag not in INLINE:
            current = None
        if ends:
            if places.get(tag):
                first = places[tag][-1]
                while len(stack) > first:
                    close()
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:  # an open link or bold text does not reach into the next block
            while len(stack) > 1 and stack[-1][0] in INLINE - {"a"}:
                close()
        closes = CLOSED_BY_SIBLING.get(tag, {"p"} if tag not in INLINE else ())
        while stack[-1][0] in closes:
            close()
        names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)) if "=" in attributes else ""
        sign = names_sign(names) if names and tag not in ("html", "body") else 0
        if tag in BOILERPLATE_TAGS:
            sign = min(sign, -1)
        elif tag in CONTENT_TAGS and sign >= 0:
            sign = 2
        links += tag == "a"
        places.setdefault(tag, []).append(len(stack))
        stack.append((tag, len(elements)))
        if tag not in INLINE:
            outer.append(len(elements))
        elements.append(Element(stack[-2][1], sign, tag == "header"))
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    blocks = [b for b in blocks if b.text]
    judge_elements(elements, blocks)
    for block in blocks:
        block.section, block.hint = elements[block.inside].section, elements[block.inside].hint
    return blocks


def judge_elements(elements: list[Element], blocks: list[Block]) -> None:
    """Set section and hint of each element; parents come before their children.

    Boilerplate holds for everything inside.  An element that holds most of
    the page's prose is its frame, whatever it is called, unless it holds comments.
    """
    comments, content = [False] * len(elements), [False] * len(elements)
    for k, element in enumerate(elements):
        comments[k] = comments[element.parent] or element.sign == -2
        content[k] = content[element.parent] or element.sign > 0
    for block in blocks:
        if not comments[block.inside]:
            size = max(0, len(block.text) - block.linked)
            elements[block.inside].prose += size
            elements[block.inside].article += size if content[block.inside] else 0
    for element in reversed(elements[1:]):
        elements[element.parent].prose += element.prose
        elements[element.parent].article += element.article
    page = elements[0]
    for k, element in enumerate(elements[1:], 1):
        above = elements[element.parent]
        element.section, element.hint = above.section, above.hint
        frame = element.prose > WHOLE_PAGE * page.prose and element.article >= WHOLE_PAGE * page.article
        if element.sign == -2 or element.sign == -1 and not frame or element.header and above.hint <= 0 and not frame:
            element.section, element.hint = k, BOILERPLATE
        elif above.hint >= 0 and element.sign > 0:
            element.section = k if above.hint < CONTENT else above.section
            element.hint = max(above.hint, ARTICLE if element.sign == 2 else CONTENT)


def content_score(block: Block) -> float:
    """How much a block looks like content (above 0) or boilerplate (below)."""
    size = len(block.text)
    linked = min(1.0, block.linked / size)
    prose = min(size, 400) / 200 + 0.5 * (block.text[-1] in ".!?…:;\"”")
    return block.hint + (prose - 0.8 if block.hint >= 0 else 0.0) - 3.0 * linked


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Nodes on the source side of the minimum cut.

    A positive score is the capacity from the source, a negative one that to
    the sink; ``edges`` work both ways.  Augments along shortest paths.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), capacity in edges.items():
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    spare = list(scores)

    def search(start: int) -> tuple[int, dict[int, int]]:
        came, queue = {start: -1}, deque([start])
        while queue:
            node = queue.popleft()
            if spare[node] < -1e-12:
                return node, came
            for other, capacity in near[node].items():
                if capacity > 1e-12 and other not in came:
                    came[other] = node
                    queue.append(other)
        return -1, came

    content = [False] * len(scores)
    for start, score in enumerate(scores):
        while score > 0 and spare[start] > 1e-12 and not content[start]:
            end, came = search(start)
            if end < 0:  # nothing left to the sink: all that is reached is content
                for node in came:
                    content[node] = True
                break
            path, node = [], end
            while came[node] >= 0:
                path.append((came[node], node))
                node = came[node]
            flow = min([spare[start], -spare[end], *(near[a][b] for a, b in path)])
            spare[start] -= flow
            spare[end] += flow
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
    return content


def extract_text(page: str | None) -> str:
    """Main text of one page; its blocks are joined by blank lines."""
    blocks = page_blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last_child: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            same = block.section == blocks[k - 1].section
            edges[k - 1, k] = SAME_SECTION if same else NEAR
        if block.parent in last_child:
            pair = last_child[block.parent], k
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last_child[block.parent] = k
    keep = minimum_cut([content_score(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    NULL, empty or text-free pages give an empty text.  One row per input row.
    """
    def run(batches):
        for batch in batches:
            texts = [extract_text(x) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
