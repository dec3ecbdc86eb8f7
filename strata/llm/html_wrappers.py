"""Extract the main text of web pages with wrappers that are inferred for each host.

Pages of a host come from the same templates. Aligning them shows which elements
the pages share, which repeat, and which text slots read the same throughout.
That pattern, without alternatives, is the host's wrapper. A page is aligned with
it in turn, and what the template says is not the page's own text.

All pages of a host take part. Each is a wrapper of its own at first, and any two
wrappers align to one. So tasks combine the shares of a large host side by side,
and then what came of them.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.url_rules import host_and_path

#: Shares of a host's pages that are combined side by side.
SHARES = 64
#: Wrappers of at least this many pages leave out parts that fewer than a quarter of them have.
SETTLED_PAGES = 16
#: Paths that a wrapper weighs apart; beyond them, elements with little text count as their parents.
WEIGHED_PATHS = 1000

#: Elements whose content is no text for readers.
SILENT = "script|style|noscript|template|iframe|svg|object|select|textarea|title"
#: Elements that stand within a line of text.
INLINE = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var "
    "math mfrac mi mn mo mrow msqrt msub msubsup msup mtext".split()
)
#: Elements without an end.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around text that is not the page's own.
ASIDE = set("nav footer aside form menu dialog".split())
#: Those, and headers, that stand beside the main text and never around it.
BESIDE = ASIDE - {"form"} | {"header"}
#: Words in a class, id or role that say the same.
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie cookies disclaimer menu nav navigation "
    "newsletter notice popup promo related respond share sidebar social sponsored subscribe".split()
)
#: Words that only say what kind of box it is. A name with any other word, such as share-price, is about the text itself.
BOX_WORDS = set("area bar block box button buttons container content inner item items link links list outer post posts section widget wrap wrapper".split())
#: Elements that a page marks as its main text.
MAIN = {"article", "main"}

# A quoted value can hold ">". Nothing that was read is given back, so open quotes cost no more than others.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({SILENT})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A block of text and the elements around it, from the outermost."""

    path: tuple[str, ...]
    text: str
    linked: int


class Part(NamedTuple):
    """A tag, a text slot or a repeated group of a page, with its blocks."""

    pattern: str
    blocks: list[Block]

    @property
    def text(self) -> str:
        return "\n".join(b.text for b in self.blocks)


class Slot(NamedTuple):
    """A part of a wrapper: on how many pages it was seen, and what it says.

    ``text`` is the digest of its most frequent text, which ``lead`` more pages
    have than all others. ``weight`` is how much text the pages have there, by path.
    """

    pattern: str
    seen: int
    text: str
    lead: int
    weight: dict[str, int]


class Wrapper(NamedTuple):
    """What a number of pages have in common; ``rest`` is the weight of their other text."""

    pages: int
    slots: list[Slot]
    rest: dict[str, int]

    @classmethod
    def read(cls, stored: str) -> Wrapper:
        pages, slots, rest = json.loads(stored)
        return cls(pages, [Slot(*x) for x in slots], rest)


def names_of(attributes: str) -> list[str]:
    """What classes, ids and roles say: the words of those that name an aside, and all others as they are."""
    names = set()
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split():
        words = re.findall("[a-z]+", name)
        names |= {*words} if {*words} <= ASIDE_WORDS | BOX_WORDS else {"-".join(words)} - {""}
    return sorted(names)


def parsed(html: str) -> tuple[list[Block], list[str]]:
    """The blocks of a page, and its stream of tags and text slots ("#").

    A paragraph or list item ends where the next one begins. Markup that a page
    leaves open ends with the page.
    """
    blocks, stream, path, text, links = [], [], [], [], [0, 0]

    def end_block() -> None:
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            blocks.append(Block(tuple(path), whole, links[1]))
            stream.append("#")
        text.clear()
        links[1] = 0

    def close(depth: int) -> None:
        end_block()
        while len(path) > depth:
            stream.append(f"</{path.pop()}>")

    for token in _TOKEN.finditer(html):
        silent, end, tag, attributes = token.groups()
        if tag is None:
            if silent is None and (token[0][0] != "<" or token[0] == "<"):
                text.append(token[0])
                links[1] += len(token[0]) * (links[0] > 0)
            continue
        tag = tag.lower()
        if tag in INLINE or tag in VOID:
            links[0] = max(0, links[0] + (-1 if end else 1)) if tag == "a" else links[0]
            if tag in VOID:
                text.append(" ")
        elif end:
            same = [k for k, name in enumerate(path) if name.split(".")[0] == tag]
            if same:
                close(same[-1])
        else:
            end_block()
            if path and path[-1].split(".")[0] in ("p", tag if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else "p"):
                close(len(path) - 1)
            path.append(".".join([tag, *names_of(attributes)]))
            stream.append(f"<{path[-1]}>")
    close(0)
    return blocks, stream


def folded(blocks: list[Block], stream: list[str]) -> list[Part]:
    """The parts of a page: its stream with each run of equal neighbouring groups as one repeated group."""
    out, begins = [], []
    for place, token in enumerate(stream):
        out.append(token)
        begins.append(place)
        for size in range(1, min(9, len(out))):
            earlier = out[-size - 1]
            if isinstance(earlier, tuple) and len(earlier) == size and earlier == tuple(out[-size:]):
                del out[-size:], begins[-size:]
                break
            if earlier == out[-1] and len(out) >= 2 * size and out[-2 * size : -size] == out[-size:]:
                out[-2 * size :], begins[-2 * size :] = [tuple(out[-size:])], [begins[-2 * size]]
                break
    spelled = lambda x: "(" + " ".join(map(spelled, x)) + ")+" if isinstance(x, tuple) else x
    parts, first = [], 0
    for item, begin, end in zip(out, begins, [*begins, len(stream)][1:], strict=True):
        last = first + stream[begin:end].count("#")
        parts.append(Part(spelled(item), blocks[first:last]))
        first = last
    return parts


def digest(text: str) -> str:
    return text and blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


@lru_cache(1000)
def _aligned(one: tuple[str, ...], other: tuple[str, ...]) -> list[tuple[str, int, int, int, int]]:
    return SequenceMatcher(None, one, other, autojunk=False).get_opcodes()


def _sum(one: dict[str, int], other: dict[str, int]) -> dict[str, int]:
    return {**one, **{path: n + one.get(path, 0) for path, n in other.items()}} if one and other else one or other


def _same_slot(x: Slot, y: Slot) -> Slot:
    text, lead = (x.text, x.lead + y.lead) if x.text == y.text else (max(x, y, key=lambda slot: slot.lead).text, abs(x.lead - y.lead))
    return Slot(x.pattern, x.seen + y.seen, text, lead, _sum(x.weight, y.weight))


def merged(one: Wrapper, other: Wrapper) -> Wrapper:
    """Align two wrappers; what only one of them has stays, as seen on fewer pages, until most pages are known to lack it."""
    slots: list[Slot] = []
    for kind, a, b, c, d in _aligned(tuple(x.pattern for x in one.slots), tuple(x.pattern for x in other.slots)):
        slots += map(_same_slot, one.slots[a:b], other.slots[c:d]) if kind == "equal" else one.slots[a:b] + other.slots[c:d]
    pages, rest = one.pages + other.pages, _sum(one.rest, other.rest)
    if pages >= SETTLED_PAGES:
        for slot in slots:
            rest = _sum(rest, slot.weight) if 4 * slot.seen < pages else rest
        slots = [x for x in slots if 4 * x.seen >= pages]
    return Wrapper(pages, slots, _lifted(rest))


def _lifted(weight: dict[str, int]) -> dict[str, int]:
    """Weights by path, with those of light elements added to their parents if there are many.

    The main element has at least half of the text, so it keeps its weight.
    """
    if len(weight) <= WEIGHED_PATHS:
        return weight
    light, out = sum(map(abs, weight.values())) / WEIGHED_PATHS, Counter(weight)
    by_depth: dict[int, set[str]] = {}
    for path in weight:
        by_depth.setdefault(path.count(" "), set()).add(path)
    for depth in range(max(by_depth), 0, -1):
        for path in by_depth.get(depth, ()):
            if abs(out[path]) < light:
                parent = path.rpartition(" ")[0]
                out[parent] += out.pop(path)
                by_depth.setdefault(depth - 1, set()).add(parent)
    return dict(out)


def combined(wrappers: Iterable[Wrapper]) -> Wrapper:
    """One wrapper of many, merged in pairs, pairs of pairs and so on, so that each counts alike."""
    ranks, stack = [], []
    for wrapper in wrappers:
        ranks.append(0)
        stack.append(wrapper)
        while len(ranks) > 1 and ranks[-1] == ranks[-2]:
            ranks[-2:], stack[-2:] = [ranks[-1] + 1], [merged(*stack[-2:])]
    while len(stack) > 1:
        stack[-2:] = [merged(*stack[-2:])]
    return stack[0]


def own_blocks(page: list[Part], pattern: list[str], template: list[str | None]) -> list[Block]:
    """The blocks of a page but those that align with a slot of the template and read the same, by their digests."""
    own = []
    for kind, a, b, c, d in SequenceMatcher(None, pattern, [x.pattern for x in page], autojunk=False).get_opcodes():
        said = template[a:b] if kind == "equal" else [None] * (d - c)
        own += [block for part, text in zip(page[c:d], said, strict=True) if text is None or digest(part.text) != text for block in part.blocks]
    return own


def around_main(blocks: list[Block]) -> frozenset:
    """Paths of the elements that enclose the main text although their tag or names are those of an aside.

    These are the whole page, and forms and named elements with nearly all of
    the text that the page marks as main, or of all text if it marks none.
    A named element without marked text must also hold navigation or the like,
    as a notice on an otherwise empty page doesn't.
    """
    found = {b.path[: k + 1] for b in blocks for k, name in enumerate(b.path) if _named_aside(name)}
    if not found:
        return frozenset()
    size = lambda some: sum(len(b.text) for b in some)
    beside = lambda path: any(name.split(".")[0] in BESIDE for name in path)
    texts = [b for b in blocks if not beside(b.path)]
    marked = [b for b in blocks if (inner := _within_main(b.path)) and not is_aside(inner)]
    main, around = marked or texts, set()
    for path in found:
        held = lambda some, path=path: [b for b in some if b.path[: len(path)] == path]
        tag = path[-1].split(".")[0]
        if tag in ("html", "body"):
            around.add(path)
        elif main and 10 * size(held(main)) >= 9 * size(main):
            if 2 * size(held(texts)) >= size(texts) if marked else tag == "form" or any(beside(b.path[len(path) :]) for b in held(blocks)):
                around.add(path)
    return frozenset(around)


def _named_aside(name: str) -> bool:
    tag, *words = name.split(".")
    return tag == "form" or tag not in BESIDE and bool(ASIDE_WORDS & set(words))


def _within_main(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path from the outermost marked main element on."""
    return next((path[k:] for k, name in enumerate(path) if name.split(".")[0] in MAIN), ())


def is_aside(path: tuple[str, ...], around: frozenset = frozenset()) -> bool:
    """Whether an element of the path, but those ``around`` the main text, is known to hold other than main text.

    A header counts unless it is the main text's own.
    """
    names = [name.split(".") for name in path]
    main = any(tag in MAIN for tag, *_ in names)
    return any(
        (tag in ASIDE or bool(ASIDE_WORDS & set(words))) and path[: k + 1] not in around or tag == "header" and not main
        for k, (tag, *words) in enumerate(names)
    )


def page_wrapper(html: str) -> Wrapper | None:
    """A page as a wrapper of its own; None without text."""
    blocks, stream = parsed(html)
    around, slots = around_main(blocks), []
    own = {path for path in {b.path for b in blocks} if not is_aside(path, around)}
    for part in folded(blocks, stream):
        weight = Counter()
        for block in part.blocks:
            if block.path in own:
                weight[" ".join(block.path)] += len(block.text) - 2 * block.linked
        slots.append(Slot(part.pattern, 1, digest(part.text), 1, dict(weight)))
    return Wrapper(1, slots, {}) if blocks else None


def texts_of(page: Wrapper) -> str:
    """A digest of all that a page says."""
    return digest(" ".join(x.text for x in page.slots if x.text))


def finished(wrapper: Wrapper) -> dict:
    """What extraction needs of a host's wrapper.

    ``pattern`` lists the parts of the aligned template, and ``template`` the
    digest of what each says on at least nine of ten pages, or null where texts
    vary; ``main`` is the path of the element that holds the main text.
    """
    template = [x.text if x.text and wrapper.pages > 2 and 5 * (x.seen + x.lead) >= 9 * wrapper.pages else None for x in wrapper.slots]
    weight = Counter(wrapper.rest)
    for slot, text in zip(wrapper.slots, template, strict=True):
        if text is None:
            weight.update(slot.weight)
    main = _main_path(Counter({tuple(path.split(" ")) if path else (): n for path, n in weight.items() if n > 0}))
    return {"pattern": [x.pattern for x in wrapper.slots], "template": template, "main": main}


def inferred(pages: list[str]) -> dict:
    """The wrapper of some pages of a host; pages with the same texts count once."""
    distinct = {texts_of(page): page for html in pages if (page := page_wrapper(html))}
    return finished(combined(distinct.values()) if distinct else Wrapper(0, [], {}))


def _main_path(weight: Counter) -> tuple[str, ...]:
    """The innermost marked main element, or else the innermost element with nearly all text that is not aside."""
    total, best = sum(weight.values()), ()
    under = Counter()
    for path, n in weight.items():
        for k in range(1, len(path) + 1):
            under[path[:k]] += n
    for path, n in sorted(under.items(), key=lambda x: len(x[0])):
        if path[-1].split(".")[0] in MAIN and 2 * n >= total:
            best = path
    if not best:
        for path, n in sorted(under.items(), key=lambda x: len(x[0])):
            if 10 * n >= 9 * total and path[-1].split(".")[0] not in ("p", "li", "td"):
                best = path
    return best


@lru_cache(10_000)
def _read(wrapper: str) -> tuple[tuple[str, ...], list[str], list[str | None]]:
    found = json.loads(wrapper)
    return tuple(found["main"]), found["pattern"], found["template"]


def main_text(html: str | None, wrapper: str | None) -> str:
    """The main text of a page: blocks joined by line ends.

    The main element that the page itself marks comes first. Another page is
    aligned with the wrapper and gives its own text in the wrapper's main
    element, or, if it lacks that, all its own text that is not aside.
    """
    blocks, stream = parsed(html or "")
    around = around_main(blocks)
    found = [b for b in blocks if _within_main(b.path) and not is_aside(b.path, around)]
    if not found:
        main, pattern, template = _read(wrapper) if wrapper else ((), [], [])
        own = [b for b in own_blocks(folded(blocks, stream), pattern, template) if not is_aside(b.path, around)]
        found = [b for b in own if b.path[: len(main)] == main] or own
    return "\n".join(b.text for b in found)


def _extracting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html, wrapper) for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
        found = [(host, texts_of(page), json.dumps(page)) for host, html in rows if (page := page_wrapper(html))]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in range(3)], ["host", "key", "wrapper"])


def _combining(result: Callable[[Wrapper], object]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Combines neighbouring rows (host, share, key, wrapper) of the same host and share; of rows with the same key, the first counts."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, str]]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (host, share), some in groupby(rows, itemgetter(0, 1)):
            distinct = (Wrapper.read(next(copies)[3]) for _, copies in groupby(some, itemgetter(2)))
            yield host, share, json.dumps(result(combined(distinct)))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(groups(batches), 100):
            hosts, shares, wrappers = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(shares, pa.int64()), pa.array(wrappers, pa.string())], ["host", "share", "wrapper"])

    return combine


def host_wrappers(pages: DataFrame) -> DataFrame:
    """Rows (host, wrapper as JSON) from all pages of each host that have text."""
    rows = pages.select(host_and_path(F.col("url"))[0].alias("host"), "html").where("html is not null")
    rows = rows.mapInArrow(_page_wrappers, "host string, key string, wrapper string")
    rows = rows.select("host", F.pmod(F.xxhash64("key"), F.lit(SHARES)).alias("share"), "key", "wrapper")
    schema = "host string, share long, wrapper string"
    shares = rows.repartition("host", "share").sortWithinPartitions("host", "share", "key", "wrapper").mapInArrow(_combining(lambda x: x), schema)
    shares = shares.select("host", F.lit(0).cast("long").alias("share"), F.col("share").alias("key"), "wrapper")
    return shares.repartition("host").sortWithinPartitions("host", "key").mapInArrow(_combining(finished), schema).select("host", "wrapper")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars), one per row of ``pages`` (page_id, url, html).

    Character references are decoded and white space within a block becomes
    one space. A null page is empty. Pages without a host share a wrapper.
    Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    rows = pages.withColumn("host", host_and_path(F.col("url"))[0]).join(host_wrappers(pages), "host", "left")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return rows.select("page_id", "url", "html", "wrapper").mapInArrow(_extracting, schema)
