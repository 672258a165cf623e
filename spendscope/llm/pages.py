"""The main text of web pages, by a minimum cut.

A page is a row of text blocks. A logistic classifier on the markup around a
block and on its text says what it costs to call the block content or
boilerplate. Neighbouring blocks, and blocks with the same parent, cost extra
when they are labelled differently, the more the closer they lie in the
document tree. The labelling of least total cost is a minimum cut, found by
maximum flow.

The classifier is fitted to the pages themselves: where an ``article`` or
``main`` element marks the content, its blocks are examples of content and the
others of boilerplate. A header inside an article is left out like any other.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column, other_columns

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^<>]*+(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
SENTENCE_END = re.compile(r"[.!?…。]['\"»”)]*$")

# Elements whose content is not text of the page.
UNREAD = frozenset("script style noscript template title textarea svg iframe annotation annotation-xml".split())
# Elements that do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta q ruby rt rp s samp"
    " small span strike strong sub sup time tt u var wbr link object param"
    # Formulas are part of their sentence.
    " math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover"
    " mmultiscripts mprescripts mpadded mphantom menclose mtable mtr mtd".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button select fieldset head".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice overlay pagination popup promo recommended related replies reply search share sharing sidebar"
    " signup social sponsor sponsored subscribe tags toolbar widget".split()
)
# Words that only say what a part of a page looks like or where it stands.
FURNITURE_NAMES = frozenset(
    "area articles bar block bottom box btn button buttons container content count form icons inner item items left link links list main outer"
    " page panel post posts right row section site slot stories strip text thread title top unit wrap wrapper zone".split()
)
CONTENT_NAMES = frozenset("article articlebody body content entry main post story text".split())

FEATURES = ("constant", "boilerplate element", "content element", "boilerplate name", "content name", "link share", "length", "sentence", "heading")
# Weights before fitting: what the markup means, and that content is long prose with few links.
FIRST_WEIGHTS = np.array([-0.5, -7.0, 4.0, -7.0, 1.5, -3.0, 0.3, 0.7, 0.3])
SMOOTHNESS = 1.0


def names_boilerplate(names: list[list[str]], inside: bool) -> bool:
    """Whether the words of an element's names say boilerplate.

    ``inside`` an article a whole name must say so: ``share-buttons`` does, ``share-price`` does not.
    """
    known = (name for name in names if not BOILERPLATE_NAMES.isdisjoint(name))
    return any(not inside or all(w in BOILERPLATE_NAMES or w in FURNITURE_NAMES or w.isdigit() for w in name) for name in known)


@dataclass(slots=True)
class Block:
    text: str
    features: tuple[float, ...]
    parent: int
    closeness: float  # to the block before it: 1 for siblings, less the further apart


@dataclass(slots=True)
class _Element:
    tag: str
    boilerplate_tag: bool
    content_tag: bool
    boilerplate_name: bool
    content_name: bool
    number: int
    linked: bool = field(default=False)


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, white space joined and character references decoded."""
    page = page or ""
    stack = [_Element("", False, False, False, False, 0)]
    found: list[Block] = []
    parts: list[str] = []
    linked, lowest, depth_before, made, at = 0, 1, 1, 0, 0
    heading = False

    def end_block() -> None:
        nonlocal linked, lowest, depth_before
        if not parts:
            return
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            top = stack[-1]
            parent = stack[-2] if len(stack) > 1 else top
            depth = len(stack)
            apart = depth_before + depth - 2 * min(lowest, depth)
            features = (
                1.0, top.boilerplate_tag, top.content_tag, top.boilerplate_name, top.content_name,
                min(1.0, linked / len(text)), min(6.0, float(np.log1p(len(text) / 10))) if len(text) > 1000 else LENGTHS[len(text)],
                SENTENCE_END.search(text) is not None, heading,
            )
            found.append(Block(text, features, parent.number, 2.0 / max(2, apart)))
            depth_before = lowest = depth
        linked = 0

    def add_text(start: int, end: int) -> None:
        nonlocal linked
        if end > start:
            parts.append(page[start:end])
            if stack[-1].linked:
                linked += end - start

    while match := TAG.search(page, at):
        add_text(at, match.start())
        at = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if tag in UNREAD:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag == "a":
            if stack[-1].linked == bool(closing):
                stack[-1].linked = not closing
            continue
        if tag in INLINE:
            continue
        end_block()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    lowest = min(lowest, len(stack))
                    break
        else:
            if stack[-1].tag == tag and tag in ("p", "li", "td", "th", "tr", "option", "dt", "dd") or stack[-1].tag == "p":
                stack.pop()
                lowest = min(lowest, len(stack))
            if tag not in VOID:
                made += 1
                above = stack[-1]
                names: list[list[str]] = []
                if attributes:
                    for values in ATTRIBUTE.findall(attributes):
                        names += [[part.lower() for part in NAME_PART.findall(name)] for name in "".join(values).split()]
                stack.append(
                    _Element(
                        tag,
                        above.boilerplate_tag or tag in BOILERPLATE_TAGS,
                        above.content_tag or tag in CONTENT_TAGS,
                        above.boilerplate_name or tag != "body" and names_boilerplate(names, above.content_tag),
                        above.content_name or any(not CONTENT_NAMES.isdisjoint(name) for name in names),
                        made,
                    )
                )
        heading = stack[-1].tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    add_text(at, len(page))
    end_block()
    return found


LENGTHS = np.minimum(6.0, np.log1p(np.arange(1001) / 10)).tolist()


def minimum_cut(gain: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that has the highest sum of ``gain`` over the chosen nodes less the weights of cut links.

    Nodes whose own gain outweighs all their links are settled first, which changes no
    result; maximum flow decides on the others.
    """
    n = len(gain)
    around: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    for a, b, weight in links:
        around[a].append((b, weight))
        around[b].append((a, weight))
    gain, label = list(gain), [None] * n
    queue = deque(range(n))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(gain[i]) >= sum(w for j, w in around[i] if label[j] is None):
            label[i] = gain[i] > 0
            for j, w in around[i]:
                if label[j] is None:
                    gain[j] += w if label[i] else -w
                    queue.append(j)
    free = [i for i in range(n) if label[i] is None]
    if not free:
        return label
    source, sink = n, n + 1
    room: dict[int, dict[int, float]] = {i: {} for i in [*free, source, sink]}
    for i in free:
        a, b = (source, i) if gain[i] > 0 else (i, sink)
        room[a][b] = abs(gain[i])
        room[b].setdefault(a, 0.0)
        for j, w in around[i]:
            if label[j] is None:
                room[i][j] = room[i].get(j, 0.0) + w
    while True:
        reached, queue = {source: source}, deque([source])
        while queue and sink not in reached:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in reached:
                    reached[b] = a
                    queue.append(b)
        if sink not in reached:
            break
        path, b = [], sink
        while b != source:
            path.append((reached[b], b))
            b = reached[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow
    for i in free:
        label[i] = i in reached
    return label


def main_text(page: str | None, weights: list[float]) -> str:
    """The content blocks of a page, one per line; empty if it has none."""
    found = blocks(page)
    gain = [sum(w * f for w, f in zip(weights, b.features, strict=True)) for b in found]
    links, last = [], {}
    for i, block in enumerate(found):
        if i:
            links.append((i - 1, i, SMOOTHNESS * block.closeness))
        if (sibling := last.get(block.parent)) is not None and sibling != i - 1:
            links.append((sibling, i, SMOOTHNESS))
        last[block.parent] = i
    return "\n".join(b.text for b, chosen in zip(found, minimum_cut(gain, links), strict=True) if chosen)


def fit(features: np.ndarray, content: np.ndarray, weight: float = 50.0) -> np.ndarray:
    """Logistic weights, held near the first ones as by ``weight`` examples; fewer examples move them less.

    Every example counts twice: as it is, and without its markup, so that text features
    are learnt for pages that have no telling markup.
    """
    bare = features.copy()
    bare[:, 1:5] = 0
    x, y = np.concatenate([features, bare]), np.concatenate([content, content]).astype(float)
    weights = FIRST_WEIGHTS.copy()
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (q * (1 - q))[:, None]).T @ x + weight * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, x.T @ (y - q) - weight * (weights - FIRST_WEIGHTS))
    return weights


def train(pages: DataFrame, page: str = "html", sample: int = 2000) -> np.ndarray:
    """Classifier weights from about ``sample`` pages, drawn by a hash of the page, that mark their content."""
    rows = pages.select(column(page).alias("html")).where("html is not null")
    total = rows.count()
    if total > sample:
        rows = rows.where(F.pmod(F.xxhash64("html"), F.lit(total)) < sample)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [b.features for t in batch.column(0) for found in [blocks(t.as_py())] if any(b.features[2] for b in found) for b in found]
            yield pa.RecordBatch.from_arrays([pa.array([list(map(float, f)) for f in x], pa.list_(pa.float64()))], ["features"])

    found = rows.mapInArrow(examples, "features array<double>").groupBy("features").count().collect()
    if not found:
        return FIRST_WEIGHTS
    x = np.repeat(np.array([r["features"] for r in found]), [min(r["count"], 1000) for r in found], axis=0)
    return fit(x, (x[:, 2] > 0) & (x[:, 1] == 0) & (x[:, 3] == 0))


def add_main_text(pages: DataFrame, weights: np.ndarray, page: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``: the main text of the whole page; empty for NULL, empty and content-free pages.

    All rows are kept; an input column called ``out`` gives way.
    """
    values = [float(w) for w in weights]

    @F.arrow_udf("string")
    def extracted(rows: pa.Array) -> pa.Array:
        return pa.array([main_text(r.as_py(), values) for r in rows], pa.string())

    return pages.select(*other_columns(pages, [out]), extracted(column(page)).alias(out))
