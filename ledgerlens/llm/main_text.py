"""Extract the main text of web pages.

Maximum-scoring subsequence: a page is a row of blocks. The words of a block
score by where they stand (a paragraph of an article scores high, an item of a
menu low), each tag costs a little, and a linear scan finds the contiguous run
of blocks with the highest sum. The run is then widened to the element that
holds it, and to a headline just above that, so that short first and last blocks stay.

The weights are log odds, counted over the pages whose publisher marked the
article with an `article` or `main` element.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A comment, a tag, or what is left of either at the end of a page that was cut off.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
#: Elements whose content is data, not markup.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
#: Elements that never belong to the main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "head", "menu"}
#: Names of classes and ids that mark such parts.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I
)
#: Names that set a part aside within an article too, where a header, a notice or related work belongs to the text.
ASIDE_INSIDE = re.compile(
    r"(?:^|\s)(?:ads?|ads?[_-]\S+|advert\S*|comments?|comments?[_-](?:area|list|section)|cookies?\S*|disqus\S*|newsletter\S*|popup|promo|shar(?:e|ing)(?:[_-](?:bar|buttons?|links?))?|"
    r"sidebar|social\S*|sponsor\S*|subscribe\S*|widget)(?:$|\s)", re.I
)
#: The name of a single comment, which may be an `article` element too.
COMMENT = re.compile(r"(?:^|[\s_-])comment(?:$|[\s_-])", re.I)
ATTRIBUTE_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
MARKED = re.compile(r"<(?:article|main)\b", re.I)
HOLDERS = {"article", "main", "section", "div", "body", "td"}
BLOCKS = HOLDERS | set("address blockquote dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li ol p pre summary table tbody tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that may lack an end tag: what ends them when it opens beside them, and when it closes around them.
CELLS, ROWS = {"td", "th", "tr", "tbody", "tfoot"}, {"tr", "table", "tbody", "thead", "tfoot"}
OPEN_ENDED = {"p": (BLOCKS, BLOCKS - {"p"}), "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": (CELLS, ROWS), "th": (CELLS, ROWS), "tr": ({"tr", "tbody", "tfoot"}, {"table"})}
#: Blocks between a headline and the text below it, at most.
BYLINES = 3
#: Score of a word in a place that no labelled page has, and of a tag.
WORD, TAG = 0.5, -1.0
#: Places that a model keeps, most frequent first.
PLACES = 10_000


def _names(attributes: str) -> str:
    return " ".join("".join(x) for x in ATTRIBUTE_NAMES.findall(attributes))


def _around_articles(page: str) -> set[int]:
    """Where the elements begin whose names would set them aside, but that hold an `article` or `main`.

    An article that is named a comment does not count.
    """
    articles: list[int] = []
    named: list[tuple[int, int]] = []
    opened: dict[str, list[int]] = {}  # by name, the open elements: where they begin, or -1 without such a name
    at, end = 0, len(page)
    while found := MARKUP.search(page, at) if at < end else None:
        at, name = found.end(), (found[2] or "").lower()
        if not name or name in VOID:
            continue
        if found[1]:
            if opened.get(name) and (start := opened[name].pop()) >= 0:
                named.append((start, at))
            continue
        if name in RAW:
            stop = RAW[name].search(page, at)
            at = stop.end() if stop else end
            continue
        names = _names(found[3])
        if name == "main" or name == "article" and not COMMENT.search(names):
            articles.append(found.start())
        opened.setdefault(name, []).append(found.start() if ASIDE_NAMES.search(names) else -1)
    named += [(start, end) for starts in opened.values() for start in starts if start >= 0]
    return {start for start, stop in named if (i := bisect_right(articles, start)) < len(articles) and articles[i] < stop}


def blocks_of(page: str) -> Iterator[tuple[str, str, int, tuple, bool]]:
    """Text, place, tags and enclosing holders of each block, and whether it is set aside by its markup."""
    holders: list[tuple[int, str]] = []
    aside: list[str] = []
    text: list[str] = []
    place, tags, count, at, end = "", 0, 0, 0, len(page)
    around = _around_articles(page) if MARKED.search(page) else set()

    def block():
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        return (words, place, tags, tuple(holders), bool(aside)) if words else None

    while at < end:
        found = MARKUP.search(page, at)
        text.append(page[at : found.start() if found else end])
        if not found:
            break
        begin, at, name = found.start(), found.end(), (found[2] or "").lower()
        if not name:
            continue
        closes, tags = bool(found[1]), tags + 1
        if name == "br":
            text.append(" ")
        if name in BLOCKS or name in ASIDE:
            if out := block():
                yield out
                tags = 0
        if name in RAW and not closes:
            stop = RAW[name].search(page, at)
            at = stop.end() if stop else end
            continue
        if aside and aside[0] in OPEN_ENDED:
            beside, around_it = OPEN_ENDED[aside[0]]
            if len(aside) > 1:  # in a list or table within the part
                aside = (aside[:-1] if closes else [*aside, name]) if name in around_it else aside
                continue
            if name in (around_it if closes else beside) or closes and name == aside[0]:
                ended, aside = name == aside[0] and closes, []
                if ended:
                    continue
            else:
                aside = [*aside, name] if name in around_it else aside
                continue
        if aside:
            if name == aside[0]:
                aside = aside[:-1] if closes else [*aside, name]
        elif not closes:
            inside = any(x in ("article", "main") for _, x in holders)
            by_name = name not in ("article", "main") and begin not in around and (ASIDE_INSIDE if inside else ASIDE_NAMES).search(_names(found[3]))
            if name not in VOID and name not in ("html", "body") and (name in ASIDE or name == "header" and not inside or by_name):
                aside = [name]
            if name in HOLDERS:
                count += 1
                holders.append((count, name))
        elif name in HOLDERS and any(x == name for _, x in holders):
            while holders.pop()[1] != name:
                pass
        if name in BLOCKS and not closes:
            place = f"{holders[-1][1] if holders else ''} {name}"
    if out := block():
        yield out


def _marked(holders: tuple) -> bool:
    return any(name in ("article", "main") for _, name in holders)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best run and its holder, joined by an empty line."""
    kept = [b for b in blocks_of(page or "") if not b[4]]
    best, low, high, total, start = 0.0, 0, 0, 0.0, 0
    for i, (text, place, tags, _, _) in enumerate(kept):
        if total + tags * TAG <= TAG:  # a run of its own is no worse
            total, start = 0.0, i
        total += (text.count(" ") + 1) * weights.get(place, WORD) + (tags if i > start else 1) * TAG
        if total > best:
            best, low, high = total, start, i + 1
    if high == low:  # too little text for any run to score: what the publisher marked, if anything
        return "\n\n".join(b[0] for b in kept if _marked(b[3]))
    common = [h for h in kept[low][3] if all(h in b[3] for b in kept[low:high])]
    marked = [h for h in common if h[1] in ("article", "main")]
    holder = (marked or [h for h in common if h[1] != "body"][-1:] or [None])[0]
    chosen = [i for i, b in enumerate(kept) if (holder in b[3] if holder else low <= i < high)]
    if not marked and not any(kept[i][1].endswith(" h1") for i in chosen):  # the headline may stand above the text's own element
        above = [i for i in range(max(0, chosen[0] - BYLINES - 1), chosen[0]) if kept[i][1].endswith(" h1")]
        chosen = [*range(above[-1], chosen[0]), *chosen] if above else chosen
    return "\n\n".join(kept[i][0] for i in chosen)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column("html"):
            found = list(blocks_of(page.as_py() or ""))
            if any(_marked(b[3]) for b in found):
                for text, place, _, holders, aside in found:
                    (inside if _marked(holders) and not aside else outside)[place] += text.count(" ") + 1
    places = sorted(inside.keys() | outside.keys())
    yield pa.RecordBatch.from_pydict({"place": places, "inside": [inside[p] for p in places], "outside": [outside[p] for p in places]}, schema=pa.schema([("place", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))


def place_weights(pages: DataFrame) -> dict[str, float]:
    """Log odds that a word in a place belongs to the article, between -2 and 2."""
    counts = pages.select(F.col("html").cast("string").alias("html")).mapInArrow(_counted, "place string, inside long, outside long")
    counts = counts.groupBy("place").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    top = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "place").limit(PLACES).collect()
    return {r.place: max(-2.0, min(2.0, math.log((r.inside + 1) / (r.outside + 1)))) for r in top}


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` of every page with columns `page_id`, `url` and `html`.

    A null or empty page, and one without main text, gives an empty text. Repeated
    rows are extracted each; other columns are ignored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(task, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with weights from the pages that mark their article."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_main_text(pages, place_weights(pages))
