"""Main text of web pages by tag-path ratios.

The text nodes of a page are grouped by the path of block tags from the root to
them, as a site writes its article with few paths and its furniture with
others. For each path the length of its text and its punctuation are summed,
links aside; prose has much of both, menus and labels have neither. The two are
fused into one weight, which each path shares with the containers around it. The
innermost container that holds most of the page's weight is the middle of the article, which
is widened until it also holds all other paths of prose and the main heading. Its paths
are kept unless they consist of links or belong to a part that a page names as something
else (navigation, advertisement, comments and the like). Names and forms count only where
they set a part off from the article: not on an element, nor as a word used all over the
page, that would leave next to no prose.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import slices

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
HEADING = re.compile("h[1-6]")
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = set("script style textarea title noframes xmp iframe noembed".split())
# Elements that stay inside a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q ruby rt rp s samp small span strike "
             "strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
ASIDE = set("nav footer aside script style noscript template head title button select textarea iframe svg canvas audio video object menu dialog".split())
# Words in a class, id or role that name something other than the article.
ASIDE_NAMES = set("ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion cookie cookies consent gdpr notice sidebar "
                  "comment comments disqus reply replies respond nav navigation navbar menu breadcrumb breadcrumbs footer masthead share sharing social "
                  "related recommended newsletter subscribe popup modal pagination pager widget login complementary contentinfo banner search".split())
# Words before such a name that say what an element has or lacks, not what it is.
ABOUT = set("has have no not with without hide show".split())
# An end tag that may be left out: a new element of a group ends an open one of the same group.
CLOSED_BY_NEXT = {tag: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",), ("p",)) for tag in group}
SCOPES = set("ul ol dl table article section div body main blockquote td th".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？؟،।]")
ENOUGH = 0.6  # share of the page's weight that the middle of the article must hold
LITTLE = 0.05  # share of the page's prose that is too little for an article
SENTENCE = 40  # characters that the blocks of a path of prose have on average


def _is_aside(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element is never article text, whatever it holds."""
    return tag in ASIDE or tag == "header" and not inside_article or bool(
        attributes and tag not in ("html", "body", "article", "main") and HIDDEN.search(attributes))


def _aside_name(tag: str, attributes: str, inside_article: bool) -> str:
    """The word by which an element seems to be something other than article text, or "".

    Inside an article, ids do not count: site generators make them from headings. A heading or
    an element within a line is never named as an aside.
    """
    if not attributes or tag in ("html", "body", "article", "main") or tag in INLINE or HEADING.fullmatch(tag):
        return "form" if tag == "form" else ""
    for m in NAMED.finditer(attributes):
        if inside_article and m[1].lower() == "id":
            continue
        for name in (m[2] or m[3] or m[4] or "").split():
            parts = [part.lower() for part in NAME_PARTS.findall(name)]
            for before, part in zip(["", *parts], parts):
                if part in ASIDE_NAMES and before not in ABOUT:
                    return part
    return "form" if tag == "form" else ""


def _blocks(html: str) -> Iterator[tuple[tuple[int, ...], tuple[str, ...], str, int, tuple[tuple[int, str], ...]]]:
    """Each block of text that can be article text.

    Gives numbers and names of the open elements, text, length of its links, and number
    and word of each open element that is named as an aside.
    """
    stack: list[tuple[str, int, bool]] = []  # tag, number, whether it is or lies in an aside
    named: dict[int, str] = {}
    words: list[str] = []
    links = at = number = 0

    def block():
        text = " ".join(unescape("".join(words)).split())
        own = [(n, t) for t, n, _ in stack if t not in INLINE]
        return tuple(n for n, _ in own), tuple(t for _, t in own), text, links, tuple((n, named[n]) for n, _ in own if n in named)

    while at < len(html):
        m = TOKEN.search(html, at)
        text = html[at:m.start() if m else len(html)]
        if text and not (stack and stack[-1][2]):
            words.append(text)
            if any(t == "a" for t, _, _ in stack):
                links += len(text)
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in ("br", "hr", "img"):
            words.append(" ")
        if tag not in INLINE and tag not in VOID:
            if words:
                yield block()
            words, links = [], 0
        if m[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if tag in INLINE and stack[k][0] not in INLINE:
                    break
        elif tag not in VOID and not m[3].endswith("/"):
            if tag not in INLINE:  # an inline element left open ends with its block
                while stack and stack[-1][0] in INLINE:
                    stack.pop()
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == "p" or CLOSED_BY_NEXT.get(tag) and stack[k][0] in CLOSED_BY_NEXT[tag]:
                        del stack[k:]
                        break
                    if stack[k][0] in SCOPES:
                        break
            number += 1
            inside = any(t in ("article", "main") for t, _, _ in stack)
            name = _aside_name(tag, m[3], inside)
            if name:
                named[number] = name
            stack.append((tag, number, bool(stack and stack[-1][2]) or _is_aside(tag, m[3], inside)))
            if tag in RAW:
                end = re.compile(f"</{tag}\\b", re.I).search(html, at)
                at = end.start() if end else len(html)
    if words:
        yield block()


def _outside_asides(blocks: list[tuple]) -> list[tuple]:
    """The blocks in no element named as an aside, without the names that would leave next to no prose."""
    prose = [len(text) - min(links, len(text)) if PUNCTUATION.search(text) else 0 for _, _, text, links, _ in blocks]
    void: set[int | str] = set()
    while True:
        asides = [[(n, name) for n, name in names if n not in void and name not in void] for *_, names in blocks]
        held: dict[int | str, int] = defaultdict(int)
        for size, names in zip(prose, asides):
            for n in {n for n, _ in names} | {name for _, name in names}:
                held[n] += size
        left = sum(size for size, names in zip(prose, asides) if not names)
        most = [n for n in held if 2 * held[n] > sum(prose)]
        forms = [n for names in asides for n, name in names if name == "form" and n in most]
        if left < LITTLE * sum(prose) and most:
            void.add(min((n for n in most if isinstance(n, int)), default=None) or min(n for n in most if isinstance(n, str)))
        elif forms:
            void.add(forms[0])
        else:
            return [block[:4] for block, names in zip(blocks, asides) if not names]


def main_text(html: str | None) -> str:
    """The article text of a page, its blocks parted by an empty line.

    Character references are decoded and white space becomes single spaces. A
    page without text outside its asides gives "".
    """
    blocks = _outside_asides([b for b in _blocks(html or "") if b[2]])
    if not blocks:
        return ""
    length, marks, linked = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, path, text, links in blocks:
        length[path] += len(text)
        linked[path] += min(links, len(text))
        marks[path] += len(PUNCTUATION.findall(text))
    weight = {path: (length[path] - linked[path]) * (0.1 + marks[path] / (1 + marks[path])) for path in length}
    # Share each path's weight with its containers, by how much of its text lies in each.
    held: dict[int, float] = defaultdict(float)
    total, depths = 0.0, {}
    for numbers, path, text, _ in blocks:
        share = weight[path] * len(text) / length[path]
        total += share
        for depth, (number, tag) in enumerate(zip(numbers, path), 1):
            held[number] += share
            if tag in SCOPES or tag == "html":  # a single paragraph is not a container, however long it is
                depths[number] = depth
    middle = max((number for number in depths if held[number] >= ENOUGH * total), key=depths.get, default=None)
    article = next((numbers[:depths[middle]] for numbers, *_ in blocks if middle in numbers), ()) if middle else ()
    times = Counter(path for _, path, _, _ in blocks)
    prose = {path for path in length if marks[path] and length[path] >= SENTENCE * times[path] or path and path[-1] == "h1"}
    for numbers, path, _, _ in blocks:
        if path in prose and 2 * linked[path] <= length[path] and numbers[:len(article)] != article:
            article = tuple(n for n, other in zip(article, numbers) if n == other)
    return "\n\n".join(text for numbers, path, text, _ in blocks
                       if numbers[:len(article)] == article and 2 * linked[path] <= length[path])


def extract_pages(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` with the ``text`` of every page; null html counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts = pa.array([main_text(html) for html in rows.column(rows.num_columns - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], texts], [*rows.schema.names[:-1], "text"])

    rows = pages.select(*keep, F.col(html_col).alias("html to read"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kept}text string")


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all web pages."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return extract_pages(pages, ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
