"""Main text of web pages, by consensus of each host's pages.

Pages of one host share a template.  Every page scores its containers and votes for
the path of the best one: its tags and classes from the top, with numbers generalised.
Spark counts the votes per host, and each page is then read again at its host's
winning path.  A page without such a container falls back to its own best.  A headline and lead
that stand beside the container, above it, belong to the text as well.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import fresh_folder

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not shown as text; annotations repeat a formula in another notation.
_RAW = frozenset("script style title textarea noscript template iframe svg annotation annotation-xml".split())
#: Elements that never hold the article's text.
_ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
_CONTAINERS = frozenset("html body div section article main header table td figure ul ol dl span".split()) | _ASIDE
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Class, id and role names of page furniture, as whole words.
_FURNITURE = frozenset(
    "ad ads advert adverts advertisement adsense banner banners breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies respond share sharing sidebar "
    "social sponsor sponsored subscribe subscription toolbar widget widgets "
    "anuncio anuncios comentarios commentaires kommentare pubblicita publicidad publicite werbung".split()
)
#: Names that a page-wide wrapper may carry for one of its parts.  The others name additions to a page, and mere length makes none of those its article.
_LAYOUT = frozenset("banner banners breadcrumb breadcrumbs footer header masthead menu nav navbar navigation sidebar toolbar widget widgets".split())
_CONTENT = frozenset("article content entry main post story text".split())
#: Names that an article's own header may carry besides ``header``, as opposed to the header of the site.
_STORY = frozenset("article entry post story".split())
_TITLE = _STORY | {"headline", "title"}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A paragraph, heading or other run of text, with the numbers of the containers around it."""

    inside: tuple[int, ...]
    text: str
    linked: int
    headline: bool = False


class Mark(NamedTuple):
    """What makes containers furniture: their path and names, and whether a wrapper of the page may look the same."""

    path: str
    names: frozenset[str]
    layout: bool


def _wrappers(marks: dict[int, Mark], articles: set[int], blocks: list[Block]) -> set[Mark]:
    """Those of the ``marks`` whose containers wrap the page's article, and so are no furniture.

    They hold the page's only articles, or most of the unlinked text.  The largest are
    unwrapped first, then what is left outside of furniture is weighed against the next.
    """
    sizes: Counter = Counter()
    for block in blocks:
        article = max(articles.intersection(block.inside), default=0)
        around = [i for i in block.inside if i in marks]
        sizes[tuple(marks[i] for i in around), sum(i < article for i in around), article > 0] += max(0, len(block.text) - block.linked)
    found: set[Mark] = set()
    depth = dict.fromkeys(sizes, 0)
    while True:
        free = told = 0
        held, stories = Counter(), Counter()
        for key, size in sizes.items():
            around, holding, article = key
            while depth[key] < len(around) and around[depth[key]] in found:
                depth[key] += 1
            if depth[key] == len(around):
                free += size
                told += size * article
            else:
                held[around[depth[key]]] += size
                stories[around[depth[key]]] += size * (depth[key] < holding)
        # An article counts for more than other text, and a page that shows one needs no other.
        wraps = [m for m in held if not told and stories[m] * (4 if m.layout else 1) > free or m.layout and held[m] > free * (10 if told else 2)]
        if not wraps:
            return found
        found.add(max(wraps, key=lambda m: held[m]))


def read_page(html: str) -> tuple[list[str], list[Block]]:
    """Paths of a page's containers, in page order, and its blocks outside scripts and furniture.

    Unclosed and stray tags are tolerated, as is a page that breaks off.
    """
    paths, blocks, parts = ["page"], [], []
    open_: list[tuple[str, int]] = [("", 0)]  # tag and number of its path
    marks: dict[int, Mark] = {}
    articles: set[int] = set()
    linked = links = at = 0
    headline = False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(tuple(x[1] for x in open_), text, linked, headline))
        parts.clear()
        linked = 0

    def take(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(unescape(raw) if "&" in raw else raw)
            linked += len(parts[-1]) if links else 0

    while found := _TOKEN.search(html, at):
        take(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in _RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[\s>/]", re.I).search(html, at)
                at = end.start() if end else len(html)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in ("br", "mtd"):
            parts.append(" ")
        elif tag not in _INLINE:
            flush()
            links = 0
            headline = tag == "h1" and not closing
        if tag not in _CONTAINERS:
            continue
        if closing:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == tag:
                    if any(x[1] in marks for x in open_[depth:]):
                        flush()
                    del open_[depth:]
                    break
            continue
        names = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        classes = re.sub(r"\d+", "0", names.get("class", "")).split()
        words = {w.lower() for value in names.values() for w in _WORDS.findall(value)}
        within = {x[0] for x in open_}
        named = words & _FURNITURE
        if named == {"header"} and (words & _STORY or "article" in within):
            named = frozenset()
        site_header = tag == "header" and not within & {"article", "main"} and not words & _STORY
        furniture = tag in _ASIDE or site_header or tag not in ("html", "body", "article", "main") and named
        if tag == "article" and words & {"comment", "comments", "reply"}:
            furniture = True
        if furniture and tag in _INLINE:
            flush()
        if tag == "main":
            for _, outer in open_:
                marks.pop(outer, None)
        number, above = len(paths), paths[open_[-1][1]]
        open_.append((tag, number))
        paths.append(f"{above}/" + ".".join([tag, *sorted(set(classes))]))
        if furniture:
            by_name = tag not in _ASIDE and tag != "header"
            marks[number] = Mark(paths[number], frozenset(words & _FURNITURE), tag in ("form", "head") or by_name and words & _FURNITURE <= _LAYOUT)
        elif tag == "article":
            articles.add(number)
    take(html[at:])
    flush()
    wrappers = _wrappers(marks, articles, blocks)
    dropped = {number for number, mark in marks.items() if mark not in wrappers}
    return paths, [b for b in blocks if dropped.isdisjoint(b.inside)]


def best_container(paths: list[str], blocks: list[Block]) -> str | None:
    """Path of the container that most likely holds the article: much text, few links, a telling name, and no more than that."""
    own: dict[str, float] = defaultdict(float)
    for block in blocks:
        for path in {paths[i] for i in block.inside}:
            own[path] += len(block.text) - 2 * block.linked
    whole = max(own.values(), default=0)

    def score(path: str) -> float:
        tag, *classes = path.rpartition("/")[2].split(".")
        telling = 0.5 * (tag == "article") + 0.3 * (tag == "main") + 0.2 * bool({w.lower() for c in classes for w in _WORDS.findall(c)} & _CONTENT)
        return own[path] * (1 + telling + 0.001 * path.count("/"))

    return max((p for p in own if own[p] > 0), key=lambda p: (score(p), p)) if whole > 0 else None


def _opening(paths: list[str], blocks: list[Block], chosen: set[int]) -> list[Block]:
    """The headline and lead above the ``chosen`` containers, if these hold no headline themselves.

    The headline stands beside the first chosen container or one around it, by itself or in
    a header or container named for titles.  Blocks that are mostly links are no lead.
    """
    inside = [bool(chosen.intersection(b.inside)) for b in blocks]
    first = inside.index(True)
    above = [at for at in range(first) if blocks[at].headline]
    if not above or any(b.headline for b, within in zip(blocks, inside) if within):
        return []
    for container in set(blocks[above[-1]].inside) - set(blocks[first].inside):
        tag, *classes = paths[container].rpartition("/")[2].split(".")
        if tag != "header" and not {w.lower() for c in classes for w in _WORDS.findall(c)} & _TITLE:
            return []
    return [b for b in blocks[above[-1] : first] if 2 * b.linked <= len(b.text)]


def page_text(html: str, voted: str | None) -> str:
    """Text of the containers at the voted path, with the headline and lead above them, one block a line."""
    paths, blocks = read_page(html)
    chosen = {i for i, p in enumerate(paths) if p == voted}
    if not any(chosen.intersection(b.inside) for b in blocks):
        best = best_container(paths, blocks)
        chosen = {i for i, p in enumerate(paths) if p == best}
        if best is None:
            return "\n".join(b.text for b in blocks)
    return "\n".join(b.text for b in [*_opening(paths, blocks, chosen), *(b for b in blocks if chosen.intersection(b.inside))])


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        best = [best_container(*read_page(html)) for html in pages["html"]]
        votes = pd.DataFrame({"host": pages["host"], "path": best}).dropna(subset=["path"])
        yield votes.groupby(["host", "path"], as_index=False).size().rename(columns={"size": "votes"})


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of each ``host`` vote for, ties to the smaller path."""
    votes = pages.filter("html IS NOT NULL").select("host", "html").mapInPandas(_votes, "host string, path string, votes long")
    counted = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return counted.groupBy("host").agg(F.min(F.struct((-F.col("votes")).alias("least"), "path")).alias("best")).select("host", "best.path")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``text``: the article, without menus, notices, adverts, forms and comments.

    Character references are decoded and white space within a block becomes one space; blocks
    are joined by line feeds.  Null and empty pages give an empty text.  Pages without a url, or
    with one that names no host, vote together as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.withColumn("__host", host)
    # One short row per host; stored, so that Spark knows its size when it plans the join.
    folder = fresh_folder(pages.sparkSession, "host-paths")
    host_paths(pages.select(F.col("__host").alias("host"), "html")).toDF("__host", "__path").write.parquet(folder)
    pages = pages.join(pages.sparkSession.read.parquet(folder), "__host", "left")

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, path in batches:
            yield pd.Series([page_text(h, p) if h else "" for h, p in zip(html, path)], dtype=object)

    return pages.withColumn("text", F.pandas_udf(extract, "string")("html", "__path")).drop("__host", "__path")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """For each page: its main text."""
    found = extract_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
