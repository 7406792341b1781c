"""Main text of web pages by wrappers inferred from pages of the same host.

Pages of a host are made from one template. The token streams of all of them are
aligned one after the other into a wrapper, an expression without alternatives
(Crescenzi, Mecca and Merialdo, "RoadRunner", 2001): texts that differ become
slots, tokens that only some pages have become optional groups, and a group that
follows an equal one becomes a repeated group. Hosts with many pages get a wrapper
per share of their pages first, and these are aligned in the same way. The element
that holds most of the slots' text, menus and the like aside, is where the host
keeps its articles; every page of the host is then read there, whole.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import spool

SHARE_PAGES = 1000  # pages of a host that are aligned in one go; shares of larger hosts are aligned side by side

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>|[^<]+|<",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that end a block of text and may hold others.
_CONTAINERS = frozenset(
    "html body div article main section nav header footer aside form ul ol dl table tbody thead tfoot tr td th "
    "blockquote figure figcaption details fieldset dialog menu center".split()
)
#: Elements that end a block of text.
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address summary title option".split())
#: Elements that are never part of an article.
_ASIDE = frozenset("head nav footer aside form menu dialog button select title".split())
#: Words in an element's class, id or role that mark it as not part of an article.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside complementary notice notices cookie cookies consent popup modal alert "
    "comment comments disqus reply replies share sharing social related recommended newsletter subscribe signup login "
    "search widget".split()
)
#: Words beside "header" that make it the head of an article or of a part of it.
_PARTS = frozenset("article post entry story section chapter content".split())
_CELLS = frozenset(("td", "th"))
_LINES = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Open elements that end where another one begins, by the name of that one.
_ENDS = dict.fromkeys(_BLOCKS, _LINES) | {
    "li": _LINES | {"li"},
    "dt": _LINES | {"dt", "dd"},
    "dd": _LINES | {"dt", "dd"},
    "option": frozenset(("option",)),
    "td": _LINES | _CELLS,
    "th": _LINES | _CELLS,
    "tr": _LINES | _CELLS | {"tr"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), _LINES | _CELLS | {"tr", "thead", "tbody", "tfoot"}),
}
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Places:
    """Where tokens stand: each distinct path of nested elements has a number, above that of the path around it."""

    def __init__(self):
        self.outer, self.marks, self.depth = [0], [""], [0]
        self._numbers: dict[tuple[int, str], int] = {}

    def inside(self, outer: int, mark: str) -> int:
        """The number of an element with this mark inside ``outer``."""
        number = self._numbers.setdefault((outer, mark), len(self.outer))
        if number == len(self.outer):
            self.outer.append(outer)
            self.marks.append(mark)
            self.depth.append(self.depth[outer] + 1)
        return number

    def find(self, path: Iterable[str]) -> int | None:
        """The number of a path of marks, None if no element has it."""
        place: int | None = 0
        for mark in path:
            place = self._numbers.get((place, mark))
            if place is None:
                return None
        return place

    def path(self, place: int) -> tuple[str, ...]:
        marks = []
        while place:
            marks.append(self.marks[place])
            place = self.outer[place]
        return tuple(reversed(marks))


@dataclass(frozen=True)
class Token:
    """A tag or a text of a page, and where it stands."""

    mark: str  # the tag with its class, or "" for a text
    text: str
    place: int
    aside: bool


def page_tokens(page: str, places: Places) -> Iterator[Token]:
    """Tags and texts in order. Comments, scripts and styles are left out.

    An element without an end tag ends where HTML implies it, or with the one around it.
    """
    path: list[tuple[str, int, bool]] = [("", 0, False)]
    opened: Counter[str] = Counter()

    def end() -> str:
        name = path.pop()[0]
        opened[name] -= 1
        return name

    for m in _TOKEN.finditer(page):
        name = (m[3] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                yield Token("", html.unescape(m[0]), *path[-1][1:])
            continue
        if m[2]:
            if opened[name]:
                while end() != name:
                    pass
            yield Token(f"/{name}", "", *path[-1][1:])
            continue
        while path[-1][0] in _ENDS.get(name, ()):
            end()
        names = " ".join(sorted({w for found in _NAMED.findall(m[4] or "") for w in "".join(found).lower().split()}))
        mark = f"{name}.{names}" if names else name
        _, place, aside = path[-1]
        in_article = opened["article"] or opened["main"]
        words = set(re.split(r"[^a-z0-9]+", names))
        if in_article or words & _PARTS:
            words.discard("header")
        aside |= name in _ASIDE or (name == "header" and not in_article) or bool(words & _ASIDE_NAMES and name not in ("html", "body", "article", "main"))
        if name in _CONTAINERS | _ASIDE or aside and name not in _EMPTY and name in _BLOCKS:
            place = places.inside(place, mark)
            path.append((name, place, aside))
            opened[name] += 1
        yield Token(mark, "", place, aside)


@dataclass
class Part:
    """A piece of a wrapper: a tag, a constant text or a slot, required, optional or repeated."""

    token: Token
    slot: bool = False
    optional: bool = False
    repeated: bool = False
    chars: int = 0  # text seen in this slot


    @property
    def kind(self) -> tuple[str, int]:
        return self.token.mark, self.token.place


class _Merged:
    """A wrapper that grows part by part; parts that only one side has fold into an equal group before them."""

    def __init__(self):
        self.parts: list[Part] = []
        self._at: dict[tuple[str, int], list[int]] = defaultdict(list)
        self._unmatched = 0  # parts at the end that only one side has

    def _push(self, part: Part) -> None:
        self._at[part.kind].append(len(self.parts))
        self.parts.append(part)

    def both(self, part: Part, other: Part) -> None:
        part.slot |= other.slot or part.token.text != other.token.text
        part.optional |= other.optional
        part.repeated |= other.repeated
        part.chars += other.chars
        self._push(part)
        self._unmatched = 0

    def one(self, part: Part) -> None:
        part.optional, part.slot = True, not part.token.mark
        before = self._at[part.kind]
        size = len(self.parts) - before[-1] if before else 0
        self._push(part)
        self._unmatched += 1
        start = len(self.parts) - size
        if not 0 < size <= min(self._unmatched, start):
            return
        group, again = self.parts[start - size : start], self.parts[start:]
        if any(p.kind != q.kind for p, q in zip(group, again)):
            return
        for p, q in zip(group, again):
            p.repeated, p.slot = True, not p.token.mark
            p.chars += q.chars
            self._at[q.kind].pop()
        del self.parts[start:]
        self._unmatched -= size


def _next(places: list[int], at: int) -> int | None:
    found = bisect_left(places, at)
    return places[found] if found < len(places) else None


def align(wrapper: list[Part], other: list[Part]) -> list[Part]:
    """One wrapper for the pages of both.

    Where they differ, the shorter way to a part that both have is skipped as optional.
    """
    kinds, others = [p.kind for p in wrapper], [p.kind for p in other]
    merged = _Merged()
    if kinds != others:
        ahead, others_ahead = defaultdict(list), defaultdict(list)
        for i, kind in enumerate(kinds):
            ahead[kind].append(i)
        for j, kind in enumerate(others):
            others_ahead[kind].append(j)
    i = j = 0
    while i < len(kinds) and j < len(others):
        if kinds[i] == others[j]:
            merged.both(wrapper[i], other[j])
            i, j = i + 1, j + 1
            continue
        to, other_to = _next(ahead[others[j]], i), _next(others_ahead[kinds[i]], j)
        if to is None and other_to is None:
            to, other_to = i + 1, j + 1
        elif other_to is None or to is not None and to - i <= other_to - j:
            other_to = j
        else:
            to = i
        for part in wrapper[i:to] + other[j:other_to]:
            merged.one(part)
        i, j = to, other_to
    for part in wrapper[i:] + other[j:]:
        merged.one(part)
    return merged.parts


def infer_wrapper(pages: Iterable[Iterable[Token]]) -> list[Part]:
    """Align token streams one by one into a wrapper."""
    streams = ([Part(t, chars=len(t.text)) for t in page] for page in pages)
    return reduce(align, streams, next(streams, []))


def _packed(wrapper: list[Part], places: Places) -> str:
    """A wrapper as JSON, with digests of its constant texts."""
    parts = [
        (p.token.mark, "" if p.slot or not p.token.text else blake2b(p.token.text.encode("utf-8", "replace"), digest_size=8).hexdigest(),
         p.token.place, p.token.aside, p.slot, p.optional, p.repeated, p.chars)
        for p in wrapper
    ]
    return json.dumps([places.outer, places.marks, parts])


def _unpacked(packed: str, places: Places) -> list[Part]:
    """The wrapper of :func:`_packed`, its elements numbered in ``places``."""
    outer, marks, parts = json.loads(packed)
    number = [0]
    for around, mark in zip(outer[1:], marks[1:]):
        number.append(places.inside(number[around], mark))
    return [Part(Token(mark, text, number[place], aside), *rest) for mark, text, place, aside, *rest in parts]


def article_element(wrapper: list[Part], places: Places) -> int:
    """The innermost element that holds over two thirds of the slots' text outside menus and the like."""
    weight = [0] * len(places.outer)
    for part in [p for p in wrapper if p.slot and not p.token.aside] or [p for p in wrapper if not p.token.aside]:
        weight[part.token.place] += part.chars
    for place in range(len(weight) - 1, 0, -1):
        weight[places.outer[place]] += weight[place]
    held = [place for place, chars in enumerate(weight) if chars]
    named = [place for place in held if places.marks[place].split(".")[0] in ("article", "main")]
    if named:
        return max(named, key=lambda place: (weight[place], -places.depth[place]))
    return max((place for place in held if 3 * weight[place] > 2 * weight[0]), key=places.depth.__getitem__, default=0)


def _within(tokens: list[Token], element: int, places: Places) -> list[Token]:
    inside = [place == element for place in range(len(places.outer))]
    for place in range(1, len(inside)):
        inside[place] |= inside[places.outer[place]]
    return [t for t in tokens if inside[t.place]]


def read_article(page: str | None, element: tuple[str, ...]) -> str:
    """The blocks of text inside ``element``, one per line; if the page has no text there, inside its own article element."""
    places = Places()
    tokens = list(page_tokens(page or "", places))
    known = places.find(element)
    inside = _within(tokens, known, places) if known is not None else []
    if not any(not t.mark and t.text.strip() and not t.aside for t in inside):
        inside = _within(tokens, article_element([Part(t, chars=len(t.text)) for t in tokens], places), places)
    blocks, block = [], []
    for token in inside:
        name = token.mark.lstrip("/").split(".")[0]
        if name in _BLOCKS:
            blocks.append("".join(block))
            block = []
        elif name == "br":
            block.append(" ")
        elif not token.mark and not token.aside:
            block.append(token.text)
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def host(url: str | Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """One row per host with the ``element`` its articles are in, from all of its pages.

    Equal pages count once. Pages are streamed in an order that depends on their text alone.
    """
    whole = pages.filter(F.col(page).isNotNull()).select(host(url).alias("host"), F.xxhash64(page).alias("h"), F.col(page).alias("page"))
    large = whole.groupBy("host").count().filter(F.col("count") > SHARE_PAGES)
    shares = large.select("host", F.ceil(F.col("count") / SHARE_PAGES).alias("shares"))
    dealt = whole.join(F.broadcast(shares), "host", "left").withColumn("share", F.pmod("h", F.coalesce("shares", F.lit(1)))).drop("shares")
    ordered = dealt.repartition("host", "share").sortWithinPartitions("host", "share", "h")

    def infer_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["host"], batch["share"], batch["page"]))
        for (name, share), of_share in groupby(rows, key=lambda row: row[:2]):
            places = Places()
            distinct = (text for text, _ in groupby(row[2] for row in of_share))
            wrapper = infer_wrapper(page_tokens(text, places) for text in distinct)
            yield pd.DataFrame({"host": [name], "share": [share], "wrapper": [_packed(wrapper, places)]})

    def infer(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        places = Places()
        wrappers = (_unpacked(w, places) for w in group.sort_values("share")["wrapper"])
        element = places.path(article_element(reduce(align, wrappers), places))
        return pd.DataFrame({"host": [key[0]], "element": [list(element)]})

    inferred = ordered.mapInPandas(infer_shares, "host string, share long, wrapper string")
    return inferred.groupBy("host").applyInPandas(infer, "host string, element array<string>")


def main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of the whole page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed. NULL and empty pages have an
    empty text. Pages without a host share one wrapper. A column ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def read(texts: pa.Array, elements: pa.Array) -> pa.Array:
        return pa.array([read_article(t, tuple(e or ())) for t, e in zip(texts.to_pylist(), elements.to_pylist())], pa.string())

    wrappers = spool(host_wrappers(pages, url, page), "wrappers").select(F.col("host").alias("_host"), F.col("element").alias("_element"))
    joined = pages.withColumn("_of", host(url)).join(wrappers, F.col("_of") == F.col("_host"), "left")
    return joined.withColumn("text", read(page, "_element")).drop("_of", "_host", "_element")
