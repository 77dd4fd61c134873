"""Main text of web pages, from the place in the markup where a host's pages agree it lies.

Pages of one host share templates. Every page votes for the innermost container around nearly all of
its text. Spark counts the votes per host and generalised path (tags and classes without digits). A
page is then read at the path that does best in both: votes of its host and share of its own text.
One odd page can't mislead itself, and a host may have several templates, however rare: a path that
holds much less of the page's text than its own main container never wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.plans.stage import stage_table

# A comment, a tag with its attributes, or a declaration.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|[!?][^>]*>)""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPLITS = 64
WHOLE = 0.9  # share of a page's text that its main container holds at least
LEAST_VOTES = 0.02  # share of a host's pages that makes a path one of its templates
LEAST_SHARE = 1 / 3  # of the text in the page's own main container, what another path must hold to replace it
BROADCAST_CHARS = 32_000_000  # size up to which the paths of all hosts go to every executor
OWN_VOTE = 0.1  # what a page's own choice counts beside the share of its host's votes
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article main section div td body".split())
SKIPPED = RAW | frozenset("head nav footer aside form template svg button select dialog menu object canvas".split())
# What a class, id or role calls parts that aren't the article.
ASIDE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alerts?|sidebar|menu|"
                   r"nav\w*|breadcrumbs?|comments?|disqus|replies|share|sharing|social|related|newsletter|subscribe|"
                   r"signup|popup|modal|footer|complementary|search)(?:$|[\s_-])", re.I)
# A start of one of these ends an open element of the same group.
GROUPS = ({"p"}, {"li"}, {"td", "th"}, {"tr"}, {"dt", "dd"}, {"option"})
CLOSES = {tag: group for group in GROUPS for tag in group}


def blocks(html: str) -> tuple[list[tuple[int, str, bool]], list[tuple[int, str]]]:
    """The page's containers and, in order and without skipped parts, its text blocks.

    A container is (number of the one around it, path, whether it is an article or main element), and
    number 0 is the page. A block is (number of its container, text): the outermost article or main
    element around it, or else the nearest container element. Articles side by side with one path are
    one container. White space in a block is one space. A paragraph ends where the next starts.
    """
    places: list[tuple[int, str, bool]] = [(0, "", False)]
    articles: dict[tuple[int, str], int] = {}
    found: list[tuple[int, str]] = []
    # Open elements: tag, path down to it, whether it is skipped, number of its container, in an article.
    stack: list[tuple[str, str, bool, int, bool]] = [("", "", False, 0, False)]
    parts: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((stack[-1][3], text))

    while True:
        tag = MARKUP.search(html, at)
        if not stack[-1][2]:
            parts.append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            end_block()
        elif name == "br" and not stack[-1][2]:
            parts.append(" ")
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if name in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in CLOSES.get(name, ()) or stack[depth][0] == "p":
                    del stack[depth:]
                    break
                if stack[depth][0] not in INLINE:
                    break
        _, path, skipped, container, inside = stack[-1]
        called = [next(filter(None, m.groups()[1:]), "") for m in NAMES.finditer(tag[3])] if tag[3] else []
        skipped = skipped or name in SKIPPED or (name == "header" and not inside) \
            or (name not in ("body", "html", "main") and any(map(ASIDE.search, called)))
        if name in CONTAINERS:
            kind = re.sub(r"\d+", "", next((m[2] or m[3] or m[4] or "" for m in NAMES.finditer(tag[3]) if m[1].lower() == "class"), ""))
            path = f"{path}/{'.'.join([name, *kind.split()])}"
            if not inside:
                inside = name in ("article", "main")
                around, container = container, len(places)
                if inside:
                    container = articles.setdefault((around, path), container)
                if container == len(places):
                    places.append((around, path, inside))
        stack.append((name, path, skipped, container, inside))
        if name in RAW:
            close = re.compile(rf"</{name}\b", re.I).search(html, at)
            at = close.start() if close else len(html)
    end_block()
    return places, found


def main_container(places: list[tuple[int, str, bool]], found: list[tuple[int, str]]) -> tuple[int, list[float]]:
    """The number of the page's main container, and the share of the text in and below each container.

    It is the article with the most text or, if other text outweighs that, the innermost container
    with at least ``WHOLE`` of all. Long blocks count more than menus of short ones.
    """
    own = [0.0] * len(places)
    for place, text in found:
        own[place] += len(text) * (1.0 if len(text) >= 60 or text[-1] in ".!?" else 0.2)
    total, held = sum(own) or 1.0, own.copy()
    for place in range(len(places) - 1, 0, -1):
        held[places[place][0]] += held[place]
    best = max(range(len(places)), key=own.__getitem__)
    while best and not places[best][2] and held[best] < WHOLE * total:
        best = places[best][0]
    return best, [h / total for h in held]


def main_text(html: str, votes: dict[str, float]) -> str:
    """All blocks in and below the containers whose path does best, given each path's share of votes."""
    places, found = blocks(html)
    best, held = main_container(places, found)
    chosen, most = places[best][1], 0.0
    shares: dict[str, float] = {}
    for (_, path, _), share in zip(places, held):
        if path in votes or path == chosen:
            shares[path] = shares.get(path, 0.0) + share
    for path, share in sorted(shares.items()):
        if share >= LEAST_SHARE * held[best] and (value := min(share, 1.0) * (votes.get(path, 0.0) + OWN_VOTE)) > most:
            chosen, most = path, value
    within = [False] * len(places)
    for place, (around, path, _) in enumerate(places):
        within[place] = path == chosen or within[around]
    return "\n".join(text for place, text in found if within[place])


def host_paths(pages: DataFrame) -> DataFrame:
    """Every host's template paths with their shares of the votes, from ``pages`` (columns host, html)."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                places, found = blocks(html.as_py())
                if found:
                    votes[host, places[main_container(places, found)[0]][1]] += 1
            if votes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in votes]), pa.array([k[1] for k in votes]), pa.array(list(votes.values()))],
                    names=["host", "path", "votes"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long") \
        .groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return votes.join(votes.groupBy("host").agg(F.sum("votes").alias("all")), "host") \
        .withColumn("share", F.col("votes") / F.col("all")).filter(F.col("share") >= LEAST_VOTES) \
        .groupBy("host").agg(F.collect_list(F.struct("path", "share")).alias("paths"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, blocks parted by newlines.

    Null html gives an empty text. Pages whose url has no host vote together. Repeated rows repeat,
    and other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), {p["path"]: p["share"] for p in paths.as_py() or ()})
                     for html, paths in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    paths = stage_table(host_paths(pages), "host_paths")
    size = paths.agg(F.sum(F.length("host") + F.length(F.to_json("paths")))).first()[0] or 0
    if size <= BROADCAST_CHARS:
        joined = pages.join(F.broadcast(paths), "host", "left")
    else:
        # A host may have a third of all pages: each is dealt to one of SPLITS parts of its host.
        parts = paths.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
        joined = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPLITS)).cast("int")) \
            .join(parts, ["host", "part"], "left")
    return joined.select("page_id", "url", "html", "paths") \
        .mapInArrow(extract, "page_id long, url string, text string")
