"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of elements. A node there counts how evenly its texts and the
arrangements of its children spread over the host's pages: what an article says differs from page to page (high
entropy), while menus and notices come back (low entropy). Names are evidence too: HTML says what `nav`, `footer`
or `article` hold. The more pages a node is on, the more its entropy weighs against its names. Branches for which both
together speak too little are then removed from every page. Pages that say the same count once, a heading
stays with the text below it, and entropy never leaves a page empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read, written

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without content, and elements whose content is no text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template svg select button textarea iframe object canvas".split())
#: Elements that end when the next of the given ones starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": BLOCKS - {"title"}}
#: Elements that name what comes after them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 caption dt summary th".split())
#: What names of elements, classes and roles say about a branch.
CONTENT_NAMES = frozenset("article main".split())
OTHER_NAMES = frozenset("head nav header footer aside menu".split())
OTHER_CLASSES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside|widget|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus|login|search|pagination)(?=$|[\s_-])", re.I
)
#: Classes that say how a page is laid out (`has-sidebar`), not what the element holds.
LAYOUT_CLASSES = re.compile(r"(?<![^\s_-])(has|no|with|without)[_-]\S+", re.I)
#: Classes of an `article` that is no article of the page's own; others name its topics (`tag-login`).
REMARK_CLASSES = re.compile(r"(^|\s)(ads?|sponsor\w*|promo\w*|related|comments?|reply|replies)($|[\s_-])", re.I)
#: An article inside one of these belongs to it: a comment on the article around it, a teaser at the side.
CLOSED = frozenset("head nav footer aside menu article".split())
#: What names add to a node's importance, in hundredths: inside an article, unnamed, named as something else, and besides for all that is beside an article. What is in `head` is never shown.
INSIDE, UNNAMED, OTHER, BESIDE, HIDDEN = 45, 25, -30, -50, -1000
#: Importance that speaks neither for nor against a node, and the number of further pages at which it has half its weight.
LEAST_IMPORTANCE = 0.6
HALF_WEIGHT = 2


def _names_other(tag: str, names: str, in_article: bool) -> bool:
    """Whether an element's name, classes or id say that it holds something else than the main text."""
    if tag in ("html", "body", "main"):
        return False  # what their classes say holds for the page
    if tag == "article":
        return bool(REMARK_CLASSES.search(names))
    names = LAYOUT_CLASSES.sub(" ", names) if len(names) > 1 else ""
    if in_article:
        # an article's own header holds its title
        return tag == "form" or tag != "header" and tag in OTHER_NAMES or any(m[2].lower() not in ("header", "headers") for m in OTHER_CLASSES.finditer(names))
    return tag in OTHER_NAMES or bool(OTHER_CLASSES.search(names))


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class _Page(HTMLParser):
    """Blocks of a page as [path, text, says, heads].

    `says` is what names say for or against the block, in hundredths; `heads` is the path of the branch that a heading stands in, else None.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = [("", "", UNNAMED)]
        self.blocks: list[list] = []
        self.children: dict[str, list[str]] = {}
        self.text: list[str] = []
        self.silent = 0
        self.feed(html)
        self.close()
        self._end_block()
        if any(says == INSIDE for _, _, says, _ in self.blocks):
            for block in self.blocks:
                block[2] += BESIDE if block[2] != INSIDE else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            tag, path, says = self.open[-1]
            self.blocks.append([path, text, says, self.open[-2][1] if tag in HEADINGS else None])
        self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SILENT:
            self.silent += 1
            self.text.append(" ")
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            while len(self.open) > 1 and tag in ENDED_BY.get(self.open[-1][0], ()):
                self.open.pop()
            _, path, says = self.open[-1]
            given = dict(attrs)
            names = re.sub(r"\d+", "", f"{given.get('class') or ''} {given.get('role') or ''}").strip()
            if tag == "head" or says == HIDDEN:
                says = HIDDEN
            elif _names_other(tag, f"{names} {given.get('id') or ''}", says == INSIDE):
                says = OTHER
            elif (tag in CONTENT_NAMES or given.get("role") == "main") and not any(name in CLOSED for name, _, _ in self.open):
                says = INSIDE  # whatever the elements around it are called
            kind = f"{tag}.{names}" if names else tag
            self.children.setdefault(path, []).append(kind)
            if tag not in VOID:
                self.open.append((tag, f"{path}/{kind}", says))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            self.silent = max(0, self.silent - 1)
        elif tag in BLOCKS:
            self._end_block()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)


    def main_text(self, kept: set[int]) -> str:
        """The blocks whose nodes are kept, one to a line."""
        stays = [_number(f"{path} {says}") in kept for path, _, says, _ in self.blocks]
        if not any(stays):
            stays = [says > 0 for _, _, says, _ in self.blocks]
        for i in range(len(stays) - 2, -1, -1):
            (_, _, says, heads), (path, _, says_next, _) = self.blocks[i : i + 2]
            if heads is not None and 0 < says == says_next and (says == INSIDE or f"{path}/".startswith(f"{heads}/")):
                stays[i] = stays[i] or stays[i + 1]
        return "\n".join(block[1] for block, stay in zip(self.blocks, stays, strict=True) if stay)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page: its host, a number for what it says, its nodes, what these hold (a text or an arrangement of children), and whether a row is the node's first here."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            page = _Page(html or "")
            texts: dict[tuple[str, int], set[str]] = {}
            own_text = _number("\n".join(text for _, text, says, _ in page.blocks if says > OTHER))
            for path, text, says, _ in page.blocks:
                texts.setdefault((path, says), set()).add(text)
            for (path, says), own in texts.items():
                node = _number(f"{path} {says}")
                rows += [(host, own_text, node, says, False, _number(text), i == 0) for i, text in enumerate(sorted(own))]
                rows.append((host, own_text, node, says, True, _number(" ".join(page.children.get(path, ()))), True))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.bool_()]
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "node", "says", "style", "feature", "first"])


def _importance(kind: Column) -> Column:
    """1 less the mean of log(pages with the same feature) / log(pages), over a node's features of a kind; null for a single page."""
    total = F.sum(F.when(kind, F.col("times")))
    pages = F.sum(F.when(kind, F.col("pages")))
    return 1 - F.try_divide(F.sum(F.when(kind, F.col("times") * F.log("times"))), total * F.log(pages))


def style_trees(pages: DataFrame) -> DataFrame:
    """(host, node, pages, says, content, presentation, kept) for every node that holds text on pages (host, html)."""
    found = pages.mapInArrow(_nodes, "host string, page long, node long, says int, style boolean, feature long, first boolean").distinct()
    features = found.groupBy("host", "node", "says", "style", "feature").agg(F.count(F.lit(1)).alias("times"), F.sum(F.col("first").cast("long")).alias("pages"))
    nodes = features.groupBy("host", "node", "says").agg(
        F.sum(F.when(~F.col("style"), F.col("pages"))).alias("pages"),
        _importance(~F.col("style")).alias("content"), _importance(F.col("style")).alias("presentation"),
    )
    further = F.col("pages") - 1
    weight = further / (further + HALF_WEIGHT)
    # on a single page only the names speak
    entropy = F.coalesce(weight * (F.greatest("content", "presentation") - LEAST_IMPORTANCE), F.lit(0.0))
    return nodes.withColumn("kept", entropy + F.col("says") / 100 >= 0)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, kept in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            texts.append(_Page(html or "").main_text(set(kept or ())))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of `pages` (page_id, url, html): the blocks of its main text, one to a line.

    White space inside a block becomes one space. A page without main text, null or empty, has an empty text. Pages
    without a URL form a site of their own. Repeated rows and copies of a page at other addresses all have its text. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # One row per host; its nodes are those of its templates, however many pages it has. Written first, so that Spark
    # knows the size: pages stay where they are while it is small, and beyond that a host's pages can be split over tasks.
    trees = written(style_trees(pages.select("host", "html")).where("kept").groupBy("host").agg(F.collect_list("node").alias("kept")), "trees")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(trees, "host", "left").select("page_id", "url", "html", "kept").mapInArrow(_extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
