"""Main text of web pages by inferring a wrapper for each template of a host.

Pages of a host come from a few templates, told apart by the blocks around their
text.  Each page is read as a stream of block tags and texts.  Streams are aligned one
after the other: what repeats becomes a repeated group, what only some pages have becomes
optional, a text that differs between pages becomes a slot, and one that all have in
common stays a constant of the template.  The result is a regular expression without
alternatives that all pages of the template match.  Its slots are judged once, by the
blocks around them and by how much text all pages have there, and every page is then
read through it.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import broadcast_if_small
from spendlens.session import checkpointed, ship_package

#: Tags that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Blocks that hold text only, whose end tags are often missing.
LEAVES = frozenset("p li dt dd td th tr caption figcaption h1 h2 h3 h4 h5 h6 pre br hr option title".split())
EMPTY = frozenset("meta link input area base col embed source track param".split())
BOILERPLATE_TAGS = frozenset("head nav footer aside form button select dialog menu iframe object svg".split())
#: Words in a class, id or role that mark a block as no part of the main text.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login"
    " menu modal nav navigation newsletter notice notification pagination popup promo related replies search share sharing"
    " sidebar social sponsor sponsored subscribe toolbar widget alert".split()
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Za-z]+")
#: Blocks that order text inside a template.
_LISTS = frozenset("ul ol dl table thead tbody tfoot blockquote figure details address fieldset".split())
#: Their classes tell of the page as a whole, such as that it has a sidebar.
_FRAMES = ("html", "body", "article", "main")
_LONGEST_REPEAT = 12

#: A text is a constant of a template if so many pages have it in its place, and none another.
CONSTANT_PAGES = 5

#: [shape, characters of text or nodes of a group, optional, digest of the text or "" if texts differ, pages]
Node = list


def text_node(path: str, text: str) -> Node:
    """The node of one text of one page."""
    return [path, len(text), False, hashlib.md5(text.encode()).hexdigest()[:16], 1]


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """The text blocks of a page with the path of open blocks around each, in order."""
    path: list[str] = []
    leaf, text = "", []

    def finished() -> Iterator[tuple[str, str]]:
        own = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if own:
            yield "/".join([*path, leaf]), own

    for m in _TOKEN.finditer(page):
        name = m[3]
        if name is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        name = name.lower()
        if name in INLINE or name in EMPTY:
            continue
        yield from finished()
        if name in LEAVES:
            leaf = "" if m[2] or name in ("br", "hr") else name
        elif not m[2]:
            named = () if name in _FRAMES else _NAMES.findall(m[4])
            words = {w.lower() for found in named for w in _WORD.findall("".join(found))}
            path.append(".".join([name, *sorted(words)]))
            leaf = ""
            if m[4].endswith("/"):
                path.pop()
        else:
            leaf = ""
            for i in range(len(path) - 1, -1, -1):
                if path[i].split(".")[0] == name:
                    del path[i:]
                    break
    yield from finished()


def _shape(nodes: list[Node]) -> tuple:
    return tuple(n[0] for n in nodes)


def _merge(a: Node, b: Node) -> Node:
    """Two nodes of one shape, with their text added up."""
    inner = [_merge(x, y) for x, y in zip(a[1], b[1])] if isinstance(a[1], list) else a[1] + b[1]
    return [a[0], inner, a[2] or b[2], a[3] if a[3] == b[3] else "", a[4] + b[4]]


def _group(nodes: list[Node]) -> Node:
    return ["(" + " ".join(_shape(nodes)) + ")+", nodes, False, "", 0]


def fold(nodes: list[Node], known: tuple[str, ...] = ()) -> list[Node]:
    """Turns neighbouring repeats into repeated groups.

    Groups in ``known`` are made of single occurrences too, which lets a page with one
    item match a page with many.
    """
    out: list[Node] = []
    for node in nodes:
        out.append(node)
        changed = True
        while changed:
            changed = False
            for k in range(1, min(_LONGEST_REPEAT, len(out)) + 1):
                tail = out[-k:]
                shape = "(" + " ".join(_shape(tail)) + ")+"
                before = out[-k - 1] if len(out) > k else None
                if before is not None and before[0] == shape:
                    out[-k - 1 :] = [[shape, [_merge(x, y) for x, y in zip(before[1], tail)], *before[2:]]]
                elif _shape(out[-2 * k : -k]) == _shape(tail):
                    out[-2 * k :] = [_group([_merge(x, y) for x, y in zip(out[-2 * k : -k], tail)])]
                elif shape in known:
                    out[-k:] = [_group(tail)]
                else:
                    continue
                changed = len(out) > 1 and not tail[0][0].startswith("((")
                break
    return out


def align(wrapper: list[Node], page: list[Node]) -> list[Node]:
    """The wrapper that matches all that ``wrapper`` matches and also ``page``.

    Nodes on the longest common subsequence stay; all others become optional.
    """
    repeated = tuple({n[0] for n in [*wrapper, *page] if n[0].endswith(")+")})
    a, b = fold(wrapper, repeated), fold(page, repeated)
    if _shape(a) == _shape(b):
        return [_merge(x, y) for x, y in zip(a, b)]
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i][0] == b[j][0]
            longest[i][j] = longest[i + 1][j + 1] + 1 if same else max(longest[i + 1][j], longest[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(_merge(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and longest[i + 1][j] >= longest[i][j + 1]:
            out.append([*a[i][:2], True, *a[i][3:]])
            i += 1
        else:
            out.append([*b[j][:2], True, *b[j][3:]])
            j += 1
    return out


def slots(wrapper: list[Node]) -> Iterator[tuple[str, int, bool]]:
    """Paths of the wrapper's texts, the characters that all pages have there, and whether the text is a constant."""
    for shape, inner, _, same, pages in wrapper:
        if isinstance(inner, list):
            yield from slots(inner)
        else:
            yield shape, inner, bool(same) and pages >= CONSTANT_PAGES


def expression(wrapper: list[Node]) -> str:
    """The wrapper written as a regular expression over its slots."""
    return " ".join(f"({node[0]})?" if node[2] else node[0] for node in wrapper)


def _is_boilerplate(path: str, framed: bool = False) -> bool:
    """Whether a block around the text is no part of the main text.

    Names of blocks around a main element never count, and with ``framed`` neither do
    those of blocks around the first article.
    """
    steps = path.split("/")
    frame = next((i for i, block in enumerate(steps) if block == "main" or framed and _is_main(block)), -1)
    inside = False
    for i, block in enumerate(steps):
        name, *words = block.split(".")
        if i <= frame:
            words = []
        if name in BOILERPLATE_TAGS or name == "title" or BOILERPLATE_WORDS.intersection(words):
            return True
        if not inside and (name == "header" or "header" in words):
            return True
        inside = inside or _is_main(block)
    return False


def _is_main(block: str) -> bool:
    name, *words = block.split(".")
    return name in ("article", "main") or "main" in words or "article" in words


def _in_main(path: str) -> bool:
    return any(map(_is_main, path.split("/")))


def content_slots(wrapper: list[Node]) -> set[str]:
    """The slots that hold the main text.

    Slots in menus, adverts and the like never do.  Of the rest, those inside an article
    do, constants included; without one, those in the smallest block that holds most of
    the text that differs between pages.  Constants beside it are no main text.

    A block named like a sidebar or a comment list may be the layout around the article,
    or a list of teasers or comments that are articles themselves.  It is taken for
    the layout if no article stands elsewhere, nor more than twice as much text.
    """
    everything: dict[str, int] = {}
    differs: set[str] = set()
    for path, chars, constant in slots(wrapper):
        everything[path] = everything.get(path, 0) + chars
        if not constant:
            differs.add(path)
    mass = {path: chars for path, chars in everything.items() if not _is_boilerplate(path)}
    inside = set(filter(_in_main, mass))
    if inside:
        return inside
    framed = {path for path in everything if _in_main(path) and not _is_boilerplate(path, framed=True)}
    if framed and 2 * sum(everything[path] for path in framed) >= sum(mass.values()):
        return framed
    # Where all pages are copies of each other, nothing tells constants apart.
    mass = {path: chars for path, chars in mass.items() if path in differs} or mass
    region: list[str] = []
    while True:
        below: dict[str, int] = {}
        for path, chars in mass.items():
            steps = path.split("/")
            if steps[: len(region)] == region and len(steps) > len(region) + 1:
                below[steps[len(region)]] = below.get(steps[len(region)], 0) + chars
        best = max(below, key=below.get, default=None)
        if best is None or below[best] < 0.7 * sum(mass.values()):
            return {path for path in mass if path.split("/")[: len(region)] == region}
        region.append(best)


def template_of(paths: Iterable[str]) -> str:
    """The template of a page, given the paths of its text: a digest of the outermost
    blocks that hold text outside boilerplate, and of those that are articles."""
    articles, others = set(), set()
    for path in set(paths):
        steps = path.split("/")[:-1]
        if _in_main(path):
            if not _is_boilerplate(path, framed=True):
                articles.add(tuple(steps[: next(i for i, block in enumerate(steps) if _is_main(block)) + 1]))
        elif not _is_boilerplate(path):
            others.add(tuple(steps[: next((i for i, block in enumerate(steps) if block.split(".")[0] in _LISTS), len(steps))]))
    # Stray text beside the outer blocks would hide them.
    others = {steps for steps in others if steps and steps[-1] not in ("html", "body")} or others
    outermost = {steps for steps in others if not any(steps[:i] in others for i in range(len(steps)))}
    return hashlib.md5(repr((sorted(articles), sorted(outermost))).encode()).hexdigest()


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different folded streams of each host and template, with their text added up."""
    found: dict[tuple, list[Node]] = {}

    def rows() -> pa.RecordBatch:
        hosts, templates = [key[0] for key in found], [key[1] for key in found]
        columns = [hosts, templates, [json.dumps(nodes) for nodes in found.values()]]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "template", "stream"])

    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            nodes = [text_node(path, text) for path, text in blocks(page.as_py() or "")]
            template = template_of(node[0] for node in nodes)
            stream = fold(nodes)
            key = (host, template, _shape(stream))
            found[key] = [_merge(a, b) for a, b in zip(found[key], stream)] if key in found else stream
        if len(found) > 10_000:
            yield rows()
    yield rows()


def _wrapper(rows: pd.DataFrame) -> list[Node]:
    wrapper: list[Node] | None = None
    for stream in sorted(rows["stream"], key=lambda s: (len(s), s)):
        wrapper = json.loads(stream) if wrapper is None else align(wrapper, json.loads(stream))
    return wrapper or []


def host_of(url: str = "url"):
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"//([^/:?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame, shares: int = 16) -> DataFrame:
    """``host, template, wrapper, content``: a regular expression for the pages of each
    template of a host and its main text slots.

    Equal streams collapse where they are read.  A template's streams are aligned in
    ``shares`` groups first and the wrappers of these groups then with each other, so a
    host with a third of all pages does not wait for one task.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(host_of().alias("host"), F.col("html").cast("string").alias("html"))
    streams = rows.mapInArrow(_streams, "host string, template string, stream string")
    shared = streams.withColumn("share", F.pmod(F.xxhash64("stream"), F.lit(shares)))

    def partial(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["host", "template"]][:1].assign(stream=json.dumps(_wrapper(rows)))

    def final(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = _wrapper(rows)
        return rows[["host", "template"]][:1].assign(wrapper=expression(wrapper), content=[sorted(content_slots(wrapper))])

    parts = shared.groupBy("host", "template", "share").applyInPandas(partial, "host string, template string, stream string")
    return parts.groupBy("host", "template").applyInPandas(final, "host string, template string, wrapper string, content array<string>")


def _main_text(found: list[tuple[str, str]], content: set[str]) -> str:
    return " ".join(text for path, text in found if path in content)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, content in zip(batch.column(2), batch.column(3).to_pylist()):
            found = list(blocks(page.as_py() or ""))
            # A page without text in the slots of its template is judged by itself.
            texts.append(_main_text(found, set(content or ())) or _main_text(found, content_slots([text_node(path, text) for path, text in found])))
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page.

    Character references are decoded, white space in a block is one space, and blocks are
    joined by one space.  A null or empty page, or one without main text, gives an empty
    text.  Pages without a host count as those of one host.  Repeated rows each get a
    row, and other columns are ignored.
    """
    wrappers = checkpointed(infer_wrappers(pages).select("host", "template", "content"))

    @F.arrow_udf("string")
    def template(htmls: pa.Array) -> pa.Array:
        return pa.array([template_of(path for path, _ in blocks(page.as_py() or "")) for page in htmls], pa.string())

    html_text = F.col("html").cast("string")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html_text.alias("html"), host_of().alias("host"), template(html_text).alias("template"))
    joined = rows.join(broadcast_if_small(wrappers), ["host", "template"], "left").select("page_id", "url", "html", "content")
    return joined.mapInArrow(_texts, "page_id long, url string, text string, n_chars long")
