"""Extract the main text of web pages as the maximum-scoring stretch of a page.

Elements that never belong to an article, such as menus and scripts, are left out first, and so are forms and elements
named like parts beside an article, unless they hold the article themselves. What remains is a
sequence of words, which score positive, and tags, which score negative. The contiguous stretch with the largest
sum, found in one linear scan, shows where the main text is; all of the element around it is returned. The tags'
weights are learned from pages that mark their article themselves, by how often each kind of tag stands outside of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pages that the weights are learned from, and kinds of tags that get a weight, at most.
LABELLED_PAGES = 2000
WEIGHED_TAGS = 1000
INSIDE_COST, OUTSIDE_COST, UNKNOWN_COST = 0.05, 12.0, 0.5

PIECES = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|iframe|title)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*+)>
    |<[!?/][^>]*+>
    |<[a-z!?/][^>]*+\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""(?<![a-z-])([a-z-]++)\s*+=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAMING = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = {"br", "td", "th"}
MARKED = {"article", "main"}
# Elements that hold the blocks of an article, and those that hold a whole page.
HOLDERS = set("article center details div fieldset form main section td".split())
WHOLE_PAGE = {"", "html", "body"}
LEFT_OUT = set("head nav footer aside button select dialog menu svg canvas object audio video".split())
# Words in a class, id or role that mark parts beside the article.
BESIDE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promotion recommended related replies responses search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# The same for the parts at the top of a page; inside an article they hold its title.
ABOVE = {"header"}

ANCHORED = set("h1 h2 h3 h4 h5 h6 p li dt dd".split())
# Words at the end of an id that only say that something is a part, not which.
PART_WORDS = set("area articles bar block box button buttons container content form inner links list posts section stories wrap wrapper".split())

# End tags that may be left out: elements that a new one closes, and those that shield what is around them.
_CELLS, _ROWS, _GROUPS = {"td", "th"}, {"tr"}, {"tbody", "tfoot", "thead"}
CLOSES = (
    dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"}))
    | dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"}))
    | dict.fromkeys(_CELLS, (_CELLS, _ROWS | {"table"}))
    | dict.fromkeys(_ROWS, (_ROWS, {"table"}))
    | dict.fromkeys(_GROUPS, (_GROUPS, {"table"}))
)


@dataclass
class Tag:
    kinds: tuple[str, ...]
    marked: bool
    element: int


@dataclass
class Text:
    text: str
    block: int
    element: int


@dataclass
class Element:
    """An element by its parent's number, and whether its name tells that it stands beside the article."""

    name: str
    parent: int
    beside: bool = False
    words: int = 0


def _names(name: str, attributes: str, marked: bool) -> tuple[list[str], set[str], bool]:
    """Classes, the words of classes, id and role, and whether the element is hidden.

    Ids of headings, paragraphs and list items are anchors made from their text, so they say nothing about their part.
    Ids of other elements inside a marked article may be anchors, too: of ``social-effects`` and ``user-comments`` only the
    noun at the end tells what the part is.
    """
    if not NAMING.search(attributes):
        return [], set(), False
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    parts = {k: re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", found.get(k, "")).lower()) for k in ("class", "id", "role")}
    if name in ANCHORED:
        parts["id"] = []
    elif marked:
        parts["id"] = [word for word in parts["id"] if word not in PART_WORDS][-1:]
    words = [word for part in parts.values() for word in part]
    bare = ATTRIBUTE.sub("", attributes).lower().split()
    return found.get("class", "").lower().split(), set(words), "hidden" in bare or "display:none" in found.get("style", "").replace(" ", "")


def _left_out(elements: list[Element]) -> list[bool]:
    """Which elements are left out: those beside the article and all they hold, but none that holds the article.

    Inside a page or a marked article, that is the element with most of the marked words if all marked parts
    stand in elements named like parts beside it, and the one with most of the words if nothing is marked.
    """
    marked, free = [0] * len(elements), [0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        elements[e.parent].words += e.words
        marked[e.parent] += e.words if e.name in MARKED else marked[i]
        free[e.parent] += 0 if e.beside else e.words if e.name in MARKED else free[i]
    out, around = [False] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        around[i] = c = e.parent if elements[e.parent].name in MARKED else around[e.parent]
        held, total = (marked[i], marked[c]) if marked[c] else (e.words, elements[c].words)
        out[i] = out[e.parent] or e.beside and (free[c] > 0 or 2 * held <= total)
    return out


def page_items(page: str) -> tuple[list[Tag | Text], list[Element]]:
    """The tags and texts of a page in order, without the elements that are not part of an article, and all elements."""
    items: list[Tag | Text] = []
    elements = [Element("", 0)]
    stack: list[tuple[str, bool, int]] = []
    # How many elements of each name are open, and where in the stack those stand that structure the page.
    opened: Counter[str] = Counter()
    structure: list[int] = []
    left_out = marked = block = at = 0

    def close(upto: int) -> None:
        nonlocal left_out, marked
        for name, out, _ in stack[upto:]:
            left_out -= out
            marked -= name in MARKED
            opened[name] -= 1
        del stack[upto:]
        while structure and structure[-1] >= upto:
            structure.pop()

    def close_before(name: str) -> None:
        """Close what ends where an element of this name starts."""
        if name in BLOCKS and structure and stack[structure[-1]][0] == "p":
            close(structure[-1])
        closed, shields = CLOSES.get(name, ((), ()))
        if any(opened[other] for other in closed):
            nearest = next(i for i in reversed(structure) if stack[i][0] in closed or stack[i][0] in shields)
            if stack[nearest][0] in closed:
                close(nearest)

    def add_text(text: str) -> None:
        element = stack[-1][2] if stack else 0
        items.append(Text(html.unescape(text), block, element))
        elements[element].words += len(items[-1].text.split())

    for piece in PIECES.finditer(page):
        if not left_out and piece.start() > at:
            add_text(page[at : piece.start()])
        at = piece.end()
        if not piece[3]:
            continue
        name, ending = piece[3].lower(), piece[2]
        block += name in BLOCKS
        classes: list[str] = []
        element = stack[-1][2] if stack else 0
        if ending:
            if opened[name]:
                upto = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name)
                visible, element = not left_out, stack[upto][2]
                close(upto)
                if not visible:
                    continue
        else:
            close_before(name)
            classes, words, hidden = _names(name, piece[4], marked > 0)
            out = name in LEFT_OUT or hidden or name == "header" and not marked
            named = name == "form" or bool(words & BESIDE or not marked and words & ABOVE)
            element = stack[-1][2] if stack else 0
            if name not in VOID:
                elements.append(Element(name, element, named and name not in ("html", "body", *MARKED)))
                element = len(elements) - 1
                if name in BLOCKS or name in SPACES:
                    structure.append(len(stack))
                stack.append((name, out, element))
                opened[name] += 1
                left_out += out
                marked += name in MARKED
        if not left_out:
            if name in SPACES:
                items.append(Text(" ", block, element))
            if name not in MARKED:
                items.append(Tag((*(f"{name}.{c}" for c in classes), name), marked > 0, element))
    if not left_out and at < len(page):
        add_text(page[at:])
    out_of_article = _left_out(elements)
    return [item for item in items if not out_of_article[item.element]], elements


def _around(items: list[Tag | Text], elements: list[Element], first: int, last: int) -> list[Tag | Text]:
    """All items of the marked article, or else of the smallest element for blocks, that encloses a stretch of items.

    If only the whole page does, the stretch is extended to the first and last block of the kinds at its top level.
    """

    def with_words(item: Tag | Text) -> bool:
        return isinstance(item, Text) and bool(item.text.strip())

    held = [item.element for item in items[first:last] if with_words(item)]
    # Elements are numbered in document order, so what encloses the first and the last encloses all between them.
    holder, end = min(held), max(held)
    while holder != end:
        holder, end = sorted((holder, elements[end].parent))
    inner = holder
    while holder and elements[holder].name not in MARKED:
        holder = elements[holder].parent
    if not holder:
        holder = inner
        while elements[holder].name not in HOLDERS | WHOLE_PAGE:
            holder = elements[holder].parent
    # The child of the holder that each element is in; the holder stands for itself, and -1 for what is outside.
    child = [-1] * len(elements)
    child[holder] = holder
    for i in range(holder + 1, len(elements)):
        child[i] = i if elements[i].parent == holder else child[elements[i].parent]
    if elements[holder].name not in WHOLE_PAGE:
        return [item for item in items if child[item.element] >= 0]
    kinds = {elements[child[e]].name for e in held} - HOLDERS
    alike = [i for i, item in enumerate(items) if with_words(item) and child[item.element] >= 0 and elements[child[item.element]].name in kinds]
    return items[min([first, *alike]) : max([last, *(i + 1 for i in alike)])]


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text around the best stretch: blocks in order, one blank line apart, white space inside a block made single."""
    items, elements = page_items(page or "")
    best = total = 0.0
    start = first = last = 0
    for i, item in enumerate(items):
        if isinstance(item, Text):
            total += len(item.text.split())
        else:
            total -= next((weights[k] for k in item.kinds if k in weights), UNKNOWN_COST)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks: dict[int, list[str]] = {}
    for item in _around(items, elements, first, last) if best else []:
        if isinstance(item, Text):
            blocks.setdefault(item.block, []).append(item.text)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def learn_weights(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """The cost of each kind of tag, from a fixed choice of at most 2000 of the pages that mark their article."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch["html"]:
                tags = [item for item in page_items(page.as_py())[0] if isinstance(item, Tag)]
                found = [(kind, tag.marked) for tag in tags for kind in tag.kinds]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([m for _, m in found], pa.bool_())], ["kind", "marked"])

    order = F.xxhash64("page_id")
    ids = pages.where(F.lower("html").rlike("<(article|main)\\b")).select("page_id").orderBy(order, "page_id").limit(labelled_pages)
    chosen = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").select("html")
    counts = chosen.mapInArrow(run, "kind string, marked boolean").groupBy("kind")
    rows = counts.agg(F.count("*").alias("n"), F.count_if(~F.col("marked")).alias("outside")).orderBy(F.desc("n"), "kind")
    return {r.kind: INSIDE_COST + OUTSIDE_COST * r.outside / (r.n + 1) for r in rows.limit(WEIGHED_TAGS).collect()}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Character references are decoded.
    Null and empty pages, and pages without an article, get an empty text. An empty table gives an empty result. Very long
    pages are read whole; a tag that the page's end cuts off is no text.
    """
    weights = learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
