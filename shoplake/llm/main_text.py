"""Main text of web pages by tag-path ratios.

Text is summed per tag path (the chain of open elements from the root). A path whose nodes hold
much text and much punctuation is prose; menus and link lists have neither. The ratios of each
path are smoothed over its neighbours in page order, fused into one score and compared with the
page's mean. The way down from the root through sections that hold most of the score leads to the
article. If it meets an <article> or <main>, that is the article; else the innermost section is, with
all sections beside the way that hold prose too. Every text block inside is kept, short ones too.
Elements that name themselves furniture (navigation, adverts, forms, comments...) take no part, unless
elements of that name hold the article and most of the page's prose: then the name tells nothing.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Elements without text of their own to read: code, forms, media.
UNREAD = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video select textarea".split()
)
# Page furniture by element name. A form can also hold a whole page, so it counts as a name only.
FURNITURE = frozenset("nav footer aside button menu dialog".split())
# Page furniture by class, id or role, matched as whole words of the name.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|modal|promo\w*|related|"
    r"replies|respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|topbar|widget)(?:$|[\s_-])",
    re.I,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
# Elements that can hold a whole article.
SECTIONS = frozenset("html body main article section div center table tbody tr td".split())
# A new block of these closes an open paragraph.
CLOSE_P = frozenset(
    "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
# Opening one of these closes an open one of the same set, up to the nearest list or table.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SIBLING_SCOPE = frozenset("ul ol dl table".split())
# All that a head can hold; anything else ends it, as its end tag may be left out.
HEAD = frozenset("base link meta noscript script style template title".split())
# Elements nested deeper stand beside each other.
DEEPEST = 128

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")
HEADING = re.compile("h[1-6]")

SECTION_SHARE = 0.7
# What an article is likely to hold or to lie in.
LANDMARKS = frozenset("article main h1".split())
# Share of the page's prose from which a furniture name is not believed: with a landmark inside, and
# without. Reader comments are often longer than the article, so their names need the second one.
MOST = 0.5
NEARLY_ALL = 0.95
COMMENTS = re.compile("comment|disqus|replies|respond", re.I)

Path = tuple[str, ...]
Block = tuple[Path, str]
Names = frozenset[str]


def _furniture_names(tag: str, attributes: str) -> list[str]:
    """By which names an element calls itself page furniture: classes, id, role, being hidden or a form."""
    names = ["<form>"] if tag == "form" else []
    if attributes and tag not in ("html", "body"):
        if HIDDEN.search(attributes):
            names.append("<hidden>")
        for found in NAMES.findall(attributes):
            value = "".join(found)
            if FURNITURE_NAMES.search(value):
                names += filter(FURNITURE_NAMES.search, value.split())
    return names


def _doubted(texts: Iterator[tuple[str, Names]], limits: dict[str, float], limit: float) -> Names:
    """Names that hold a larger share of the page's prose than their limit, or ``limit`` where they have none."""
    held: dict[str, int] = defaultdict(int)
    total = 0
    for text, names in texts:
        if PUNCTUATION.search(text):
            total += len(text)
            for name in names:
                held[name] += len(text)
    return frozenset(name for name, size in held.items() if size > limits.get(name, limit) * total)


def text_blocks(page: str) -> list[Block]:
    """``(path, text)`` of every text block in page order, without furniture and markup.

    A path names each open element with its number among its siblings, so that two sections of one
    kind stay apart; inline elements are part of the block around them. Time grows in proportion to
    the page's length, whatever its markup.
    """
    pieces: list[tuple[Path, list[tuple[str, Names]]]] = []  # of each block
    open_tags: list[str] = []
    path: list[str] = []
    furniture: list[Names] = [frozenset()]  # names around the text inside each open element
    born = 0
    unread_at = None  # depth at which an unread or furniture element opened
    limits: dict[str, float] = {}  # share of the prose that makes a name doubtful
    landmarks = False
    block: list[tuple[str, Names]] = []

    def close_block() -> None:
        nonlocal block
        if block:
            home = tuple(p for p, tag in zip(path, open_tags) if tag not in INLINE)
            pieces.append((home, block))
            block = []

    def pop_to(depth: int) -> None:
        nonlocal unread_at
        if any(tag not in INLINE for tag in open_tags[depth:]):
            close_block()
        del open_tags[depth:], path[depth:], furniture[depth + 1 :]
        if unread_at is not None and depth <= unread_at:
            unread_at = None

    tags_end = page.rfind(">") + 1  # what opens behind it is text, or a comment up to the end
    comment = page.find("<!--", tags_end)
    if comment >= 0:
        page = page[:comment]
    at = 0
    while at <= len(page):
        token = TOKEN.search(page, at, tags_end)
        text = page[at : token.start() if token else len(page)]
        if open_tags[-1:] == ["head"] and text.strip():
            pop_to(len(open_tags) - 1)
        if text and unread_at is None:
            block.append((text, furniture[-1]))
        if not token:
            break
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        if not tag:
            continue
        if token[1] or token[4]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth] == tag:
                    pop_to(depth)
                    break
            continue
        attributes = token[3] or token[6] or ""
        if open_tags[-1:] == ["head"] and tag not in HEAD:
            pop_to(len(open_tags) - 1)
        if tag in CLOSE_P and "p" in open_tags:
            pop_to(len(open_tags) - 1 - open_tags[::-1].index("p"))
        for depth in range(len(open_tags) - 1, -1, -1) if tag in SIBLINGS else ():
            if open_tags[depth] in SIBLINGS[tag]:
                pop_to(depth)
            elif open_tags[depth] in SIBLING_SCOPE:
                break
        if tag not in INLINE:
            close_block()
        if tag in VOID or attributes.endswith("/") and tag not in SECTIONS | {"p"}:
            continue
        if tag in ("script", "style", "textarea", "title", "noscript", "iframe"):  # no markup inside
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page) + 1
            continue
        pop_to(min(len(open_tags), DEEPEST - 1))
        in_article = "article" in open_tags or "main" in open_tags
        if unread_at is None and (tag in UNREAD or tag in FURNITURE or tag == "header" and not in_article):
            unread_at = len(open_tags)
        names = _furniture_names(tag, attributes) if unread_at is None else []
        if in_article:
            for name in names:
                limits.setdefault(name, NEARLY_ALL)
        if unread_at is None and tag in LANDMARKS:
            landmarks = True
            for name in furniture[-1]:
                limits[name] = NEARLY_ALL if COMMENTS.search(name) else MOST
        born += 1
        furniture.append(furniture[-1].union(names) if names else furniture[-1])
        open_tags.append(tag)
        path.append(f"{tag}#{born}" if tag in SECTIONS else tag)
    close_block()

    doubted = _doubted((text for _, texts in pieces for text in texts), limits, 1 if landmarks else NEARLY_ALL)
    blocks = []
    for home, texts in pieces:
        text = " ".join(html.unescape("".join(t for t, names in texts if names <= doubted)).split())
        if text:
            blocks.append((home, text))
    return blocks


def path_scores(blocks: list[Block]) -> tuple[dict[Path, float], set[Path]]:
    """Fused, smoothed text and punctuation ratio of every tag path, as a share of the page's, and which are prose.

    Smoothing lifts menus beside an article too, so prose also has a punctuation mark a node.
    """
    length: dict[tuple[str, ...], int] = defaultdict(int)
    stops: dict[tuple[str, ...], int] = defaultdict(int)
    nodes: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text in blocks:
        length[path] += len(text)
        stops[path] += len(PUNCTUATION.findall(text))
        nodes[path] += 1
    paths = list(nodes)  # in page order
    count = np.array([nodes[p] for p in paths], float)
    text_ratio = np.array([length[p] for p in paths]) / count
    stop_ratio = (np.array([stops[p] for p in paths]) + 1) / count
    kernel = np.array([0.25, 0.5, 0.25])
    smooth = np.convolve(np.pad(text_ratio * np.sqrt(stop_ratio), 1, "edge"), kernel, "valid")
    fused = smooth * np.array([length[p] for p in paths])
    fused[smooth < smooth.mean() / 2] = 0
    prose = {p for p, score in zip(paths, fused) if score > 0 and stops[p] >= nodes[p]}
    return dict(zip(paths, fused / (fused.sum() or 1))), prose


def _beside(blocks: list[Block], section: Path, prose: set[Path]) -> list[str]:
    """Texts of ``section``, of what holds prose beside the way down to it, and headings of either."""

    def branch(path: Path) -> Path:
        """The section in which ``path`` leaves the way, or ``path`` itself if it does so outside of any."""
        depth = next((i for i, (a, b) in enumerate(zip(path, section)) if a != b), min(len(path), len(section)))
        return path[: depth + 1] if depth < len(path) and "#" in path[depth] else path

    held = {branch(path) for path in prose}
    kept: list[str] = []
    below: Path | None = None  # path of the block after this one, if that is kept
    for path, text in reversed(blocks):
        heads = below is not None and path[-1:] and HEADING.fullmatch(path[-1]) and below[: len(path) - 1] == path[:-1]
        below = path if path[: len(section)] == section or branch(path) in held or heads else None
        if below is not None:
            kept.append(text)
    return kept[::-1]


def main_text(page: str | None) -> str:
    """Text blocks of the page's article, joined by newlines; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    scores, prose = path_scores(blocks)
    held: dict[str, float] = defaultdict(float)  # by each section; their names are unique
    for path, score in scores.items():
        for name in path:
            if "#" in name:
                held[name] += score
    heavy = {name for name, score in held.items() if score >= SECTION_SHARE}  # each inside the one before
    way = max(scores, key=lambda path: len(heavy.intersection(path)))
    section: Path = ()
    main: Path | None = None
    for depth, name in enumerate(way, 1):
        if name not in heavy:
            break
        section = way[:depth]
        if name.startswith(("article#", "main#")):
            main = section
        if name.startswith("article#"):
            break
    if main is None:
        return "\n".join(_beside(blocks, section, prose))
    return "\n".join(text for path, text in blocks if path[: len(main)] == main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (columns ``page_id, url, html``).

    A null or empty page gives an empty text. Repeated rows stay repeated; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [main_text(page.as_py()) for page in part["html"]]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page under ``root``."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
