"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat list of text blocks: the runs of text between
block-level tags.  Each block is described by where it stands, its word count
and link density, and those of the blocks before and after it.  A decision tree
trained on a small labelled table keeps the blocks of the article.
"""

from __future__ import annotations

import csv
import functools
import io
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import text_slices, with_column, without

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav "
    "ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never shown as running text.
SILENT_TAGS = frozenset(
    "canvas head iframe math noscript object option script select style svg template textarea title".split())
ARTICLE_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset("aside button dialog footer form menu nav".split())
# Words in a class, id or role that mark a part beside the article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disclaimer disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promotion recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# A name with a word of each of these marks what readers wrote.
READER_WORDS = frozenset("guest member reader readers user users visitor visitors".split())
CONTRIBUTIONS = frozenset("answers feedback letters messages opinions posts reactions responses reviews thoughts".split())
# A name that begins so tells of the layout around a part, as in "no-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())

# Elements without an end tag: (elements that a start tag ends, elements that it doesn't reach beyond).
CELLS = frozenset(["td", "th"])
ENDED_BY = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "p", *CELLS}, {"table"}), "td": ({"p", *CELLS}, {"tr", "table"}), "th": ({"p", *CELLS}, {"tr", "table"}),
    "option": ({"option"}, {"select"})}
PARAGRAPH = ({"p"}, {"table", "button", *CELLS})

# Labelled blocks of invented pages, in page order.  place: 0 beside the article
# (menu, footer, advert ...), 1 unmarked, 2 in an article element.
LABELLED_BLOCKS = """\
page,place,words,linked,main
1,0,6,6,0
1,0,9,0,0
1,2,11,0,1
1,2,120,2,1
1,2,84,0,1
1,2,3,0,1
1,2,60,0,1
1,0,14,1,0
2,1,2,2,0
2,1,3,3,0
2,1,2,2,0
2,1,9,0,1
2,1,75,3,1
2,1,48,0,1
2,1,132,6,1
2,1,4,4,0
2,1,5,5,0
2,1,7,2,0
3,0,40,1,0
3,0,4,4,0
3,2,8,0,1
3,2,1,0,1
3,2,22,22,1
3,2,35,0,1
3,0,64,0,0
3,0,90,2,0
3,0,30,9,0
4,0,150,3,0
4,1,1,1,0
4,1,1,1,0
4,1,12,0,1
4,1,210,0,1
4,1,31,1,1
4,1,25,0,1
4,1,3,3,0
4,1,2,2,0
4,0,55,0,0
5,0,1,0,0
5,0,1,1,0
5,2,7,0,1
5,2,2,0,1
5,0,18,0,0
5,2,95,0,1
5,0,120,0,0
5,2,16,1,1
5,0,200,4,0
6,1,4,4,0
6,1,6,0,1
6,1,58,0,1
6,1,19,0,1
6,1,66,2,1
6,1,10,9,0
6,0,25,5,0
7,2,9,0,1
7,2,80,0,1
7,2,5,0,1
7,2,64,2,1
7,2,3,0,0
7,2,8,8,0
7,2,6,6,0
7,2,9,9,0
8,2,7,0,1
8,2,41,0,1
8,2,2,0,1
8,2,12,0,1
8,2,95,4,1
8,2,4,0,0
8,2,5,5,0
8,2,11,11,0
8,2,7,7,0
8,2,5,5,0
8,2,53,0,1
9,2,10,0,1
9,2,3,0,0
9,2,7,7,0
9,2,6,6,0
9,2,70,1,1
9,2,28,0,1
9,2,2,0,0
9,2,8,8,0
9,2,10,10,0
10,2,8,0,1
10,2,33,0,1
10,2,6,0,0
10,2,9,9,0
10,2,4,4,0
11,2,6,6,1
11,2,57,0,1
11,2,12,3,1
11,2,8,2,1
11,2,14,6,1
11,2,40,0,1
11,2,5,5,1
11,2,66,3,1
11,2,9,4,1
11,2,7,3,1
11,2,31,0,1
12,2,8,8,1
12,2,90,0,1
12,2,10,5,1
12,2,13,2,1
12,2,45,6,1
12,2,4,4,1
12,2,38,0,1
13,1,8,0,1
13,1,60,0,1
13,1,72,0,1
14,1,21,0,1
14,1,24,0,1
14,1,22,1,1
15,1,4,0,1
15,1,130,5,1
16,1,18,0,1
"""
FEATURES = ("place", "words", "link_density", "words_before", "link_density_before",
            "words_after", "link_density_after")


class BlockReader(HTMLParser):
    """Collects (text, place, words, linked words) of each block of a page.

    Unclosed and stray tags are tolerated: an end tag closes everything opened
    since its start tag, and one without a start tag does nothing.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        # Open elements as (tag, place, silent, in a link).
        self.open: list[tuple[str, int, bool, bool]] = [("", 1, False, False)]
        self.text: list[str] = []
        self.linked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
        ends, limits = ENDED_BY.get(tag, PARAGRAPH if tag in BLOCK_TAGS else ((), ()))
        ended = None
        for depth in range(len(self.open) - 1, 0, -1) if ends else ():
            if self.open[depth][0] in limits:
                break
            if self.open[depth][0] in ends:
                ended = depth
        if ended:
            del self.open[ended:]
        if tag == "body":  # a head without an end tag ends here
            del self.open[1:]
        if tag not in VOID_TAGS:
            _, place, silent, link = self.open[-1]
            self.open.append((tag, _place(tag, dict(attrs), place), silent or tag in SILENT_TAGS,
                              link or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        _, _, silent, link = self.open[-1]
        if not silent:
            self.text.append(data)
            if link:
                self.linked.append(data)

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            linked = len(" ".join(self.linked).split())
            self.blocks.append((" ".join(words), self.open[-1][1], len(words), min(linked, len(words))))
        self.text, self.linked = [], []

    def read(self, html: str) -> list[tuple[str, int, int, int]]:
        self.feed(html)
        self.close()
        self.end_block()
        return self.blocks


@functools.lru_cache(maxsize=10_000)
def _is_beside(name: str) -> bool:
    """Whether a class, id or role names a part beside the article."""
    words = re.split(r"[^a-z]+", name)
    return words[0] not in LAYOUT_WORDS and (
        not SIDE_WORDS.isdisjoint(words) or not (READER_WORDS.isdisjoint(words) or CONTRIBUTIONS.isdisjoint(words)))


def _place(tag: str, attrs: dict[str, str | None], around: int) -> int:
    if tag in ARTICLE_TAGS:
        return 2
    if tag in ("html", "body"):
        return around
    names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower().split()
    hidden = ("hidden" in attrs or attrs.get("aria-hidden") == "true"
              or "display:none" in (attrs.get("style") or "").replace(" ", "").lower())
    if tag in SIDE_TAGS or hidden or any(map(_is_beside, names)):
        return 0
    if tag == "header" and around != 2:  # an article's own header belongs to it
        return 0
    return around


def describe(blocks: list[tuple[int, int, int]]) -> list[tuple[float, ...]]:
    """FEATURES of each (place, words, linked words) of a page, in page order."""
    sizes = [(0, 0.0), *((words, linked / words) for _, words, linked in blocks), (0, 0.0)]
    return [(place, *sizes[i + 1], *sizes[i], *sizes[i + 2]) for i, (place, _, _) in enumerate(blocks)]


def train_block_tree(spark: SparkSession, labelled: str = LABELLED_BLOCKS, depth: int = 5) -> tuple:
    """Fit the tree on a labelled table and return it as nested
    (feature, threshold, subtree up to it, subtree above it) with 0.0 or 1.0 as leaves."""
    pages: dict[str, list[dict[str, int]]] = {}
    for row in csv.DictReader(io.StringIO(labelled)):
        pages.setdefault(row["page"], []).append({k: int(v) for k, v in row.items()})
    examples = [(float(row["main"]), Vectors.dense(features)) for page in pages.values()
                for row, features in zip(page, describe([(r["place"], r["words"], r["linked"]) for r in page]))]
    table = spark.createDataFrame(examples, ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=depth, seed=7).fit(table)

    def nested(node) -> tuple | float:
        if node.numDescendants() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def _keeps(tree: tuple | float, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree == 1.0


def main_text(html: str, tree: tuple) -> str:
    """The article's blocks, one a line; character references are decoded and
    white space inside a block is one space."""
    blocks = BlockReader().read(html)
    return "\n".join(block[0] for block, features in zip(blocks, describe([b[1:] for b in blocks]))
                     if _keeps(tree, features))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page.

    A null or empty page, or one without an article, has an empty text.
    Repeated rows are kept, and an existing ``text`` column is replaced.
    """
    tree = train_block_tree(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for _, rows in text_slices(batch, html) for page in rows]
            yield with_column(batch, "main_text", pa.array(texts, pa.string()))

    pages = without(pages, "main_text")
    found = pages.mapInArrow(run, pages.withColumn("main_text", F.lit("")).schema)
    return without(found, "text").withColumnRenamed("main_text", "text")
