"""Main text of web pages, located with a wrapper inferred for each host.

A page is a stream of text slots, each named by the sections around it. A host's
wrapper tells which section holds the articles, by how much text and how much
link text the slots hold on all of its pages, and which texts are literals: those
of a slot that holds the same from page to page, such as a notice or an advert in
a section of its own. What a page has in the article section besides literals is
its main text; a subheading that all articles share stays in it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.url_rules import url_host
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.scratch import materialize

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|button|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags that open a section of a page.
SECTIONS = frozenset("article main section div nav header footer aside form ul ol dl table blockquote figure details dialog".split())
#: Tags that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose text is never part of an article.
ASIDE_TAGS = frozenset("nav footer aside form dialog".split())
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "discussion disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription tags toolbar widget contentinfo".split()
)
#: Those of them that mark reader comments, which can be longer than the article.
COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply".split())
#: Words that say how a page is laid out (``no-sidebar``), not what a section holds.
LAYOUT_WORDS = frozenset("has have hide hides no not with without".split())
#: Words that may end the name of an aside (``related-posts``); others tell that it is something else (``related-work``).
HOLDERS = frozenset(
    "area articles bar block bottom box button buttons container count form icons inner items left links list message news outer overlay "
    "panel post posts right section slot stories text top unit wrap wrapper".split()
)
ARTICLE_TAGS = ("article", "main")
#: Tags of headlines, which often link to their own page and are no menus for that.
HEADLINES = ("h1", "h2")
#: Slots and texts that a task gathers before it hands them on.
GATHERED = 100_000
#: Share of a slot's pages, and least number of them, with a text that may be a literal; also the least share of literals in their slot.
CONSTANT, LEAST_PAGES = 0.9, 3


def _label(tag: str, attributes: str) -> str:
    names = (re.sub(r"[^a-z]+", "-", n).strip("-") for m in ATTRIBUTE.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split())
    return ".".join([tag, *dict.fromkeys(n for n in names if n)])


@lru_cache(100_000)
def _aside_words(label: str) -> frozenset[str]:
    """Words in a section's names that mark it as an aside."""
    found: set[str] = set()
    for name in label.split(".")[1:]:
        words = name.split("-")
        marks = ASIDE_WORDS.intersection(words)
        if marks and LAYOUT_WORDS.isdisjoint(words) and (words[-1] in ASIDE_WORDS or words[-1] in HOLDERS):
            found |= marks
    return frozenset(found)


def _by_name(label: str) -> bool:
    """Whether only its names can make a section an aside."""
    return label.split(".")[0] not in (*ARTICLE_TAGS, "header", *ASIDE_TAGS)


def _is_aside(path: Sequence[str], held: Container[str] = ()) -> bool:
    """Whether a section or one around it is an aside; those in ``held`` are none, whatever their names."""
    for i, label in enumerate(path):
        tag = label.split(".")[0]
        if tag in ASIDE_TAGS or tag == "header" and not any(x.split(".")[0] in ARTICLE_TAGS for x in path[:i]):
            return True
        if _by_name(label) and _aside_words(label) and " ".join(path[: i + 1]) not in held:
            return True
    return False


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Text blocks of a page: the sections around each, its text and the length of its links' text."""
    path: list[str] = []
    parts: list[str] = []
    linked, in_link, headline, at = 0, False, False, 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield tuple(path), text, linked
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += (in_link and not headline) * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = tag == "a" and not m[2] or in_link and tag != "a"
            continue
        yield from block()
        headline = tag in HEADLINES and not m[2]
        if tag in SECTIONS:
            if not m[2]:
                path.append(_label(tag, m[4]))
            elif any(x.split(".")[0] == tag for x in path):
                while path.pop().split(".")[0] != tag:
                    pass
    parts.append(page[at:])
    yield from block()


def _text_id(path: Sequence[str], text: str) -> int:
    """One number for a text in its slot."""
    return int.from_bytes(blake2b("\n".join([*path, text]).encode(), digest_size=8).digest(), "big", signed=True)


def _running_text(slots: dict[str, list[int]], held: Container[str] | None = None) -> dict[str, int]:
    """Characters of running text in each section, those within included; asides by name count if ``held`` is None."""
    text: dict[str, int] = {}
    for slot, (size, linked) in slots.items():
        path = slot.split(" ") if slot else []
        if 2 * linked > size or _is_aside([x.split(".")[0] for x in path] if held is None else path, held or ()):
            continue
        for n in range(len(path) + 1):
            text[" ".join(path[:n])] = text.get(" ".join(path[:n]), 0) + size
    return text


def held_sections(slots: dict[str, list[int]]) -> set[str]:
    """Sections named like asides that hold most of a host's running text; for reader comments, nearly all."""
    text = _running_text(slots)
    held = set()
    for path, size in text.items():
        if path and _by_name(label := path.split(" ")[-1]) and (words := _aside_words(label)):
            if size > (0.5 if COMMENT_WORDS.isdisjoint(words) else 0.9) * text[""]:
                held.add(path)
    return held


def article_section(slots: dict[str, list[int]], held: Container[str]) -> str:
    """The section, as a path of labels, whose slots hold a host's articles; empty for the whole page."""
    text = _running_text(slots, held)
    if not text:
        return ""
    tagged = [p for p in text if p and p.split(" ")[-1].split(".")[0] in ARTICLE_TAGS and text[p] >= 0.3 * text[""]]
    # Articles are tagged, or lie in the innermost section with all running text, so that no headline or introduction is left outside.
    near = tagged or [p for p in text if text[p] == text[""]]
    return max(near, key=lambda p: (-p.count(" ") if tagged else p.count(" "), text[p], p))


def wrapper_of(slots: dict[str, list[int]], repeated: list[tuple[str, int, int]]) -> tuple[str, list[str], list[int]]:
    """A host's article section, the sections that are no asides in spite of their names, and its literals.

    ``repeated`` has the slot, text id and size of texts found on nearly all
    pages. If they make up most of the articles, the pages are versions of one
    another, and the texts are no literals.
    """
    held = held_sections(slots)
    section = article_section(slots, held)
    inside = lambda slot: not section or slot == section or slot.startswith(section + " ")
    literals = [(slot, text, size) for slot, text, size in repeated if inside(slot) and not _is_aside(slot.split(" ") if slot else [], held)]
    whole = sum(size for slot, (size, _) in slots.items() if inside(slot) and not _is_aside(slot.split(" ") if slot else [], held))
    if 2 * sum(size for _, _, size in literals) > whole:
        literals = []
    # A slot with other texts besides is a part of the articles, repeated texts included.
    constant: dict[str, int] = {}
    for slot, _, size in literals:
        constant[slot] = constant.get(slot, 0) + size
    literals = [x for x in literals if x[0] != section and constant[x[0]] >= CONSTANT * slots[x[0]][0]]
    for slot, _, size in literals:
        slots[slot] = [slots[slot][0] - size, min(slots[slot][1], slots[slot][0] - size)]
    if literals:
        # Without the literals, the articles may lie in a smaller section.
        section = article_section({slot: size for slot, size in slots.items() if size[0]}, held)
    return section, sorted(held), sorted({text for _, text, _ in literals})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for every host of ``pages`` (``host``, ``html``): ``host``, ``section``, ``held``, ``literals``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slots (null ``text``) and their texts: pages that have them, sizes, and the first and last page by hash."""
        seen: dict[tuple[str, str, int | None], list[int]] = {}

        def handed_on() -> pa.RecordBatch:
            columns = [*zip(*((*key, *values) for key, values in seen.items()), strict=True)] or [()] * 8
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 2 + [pa.int64()] * 6, strict=True)], names)

        for batch in batches:
            for host, page, page_id in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "page")), strict=True):
                on_page: dict[tuple[str, int | None], list[int]] = {}
                for path, text, linked in blocks(page or ""):
                    for text_id in (None, _text_id(path, text)):
                        have = on_page.setdefault((" ".join(path), text_id), [0, 0])
                        have[0] += len(text)
                        have[1] += linked
                for (slot, text_id), (size, linked) in on_page.items():
                    have = seen.setdefault((host, slot, text_id), [0, 0, 0, page_id, page_id])
                    have[:] = have[0] + 1, have[1] + size, have[2] + linked, min(have[3], page_id), max(have[4], page_id)
                if len(seen) >= GATHERED:
                    yield handed_on()
        yield handed_on()

    def inferred(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        slots, repeated = {}, []
        for slot, text, size, linked in zip(rows["slot"], rows["text"], rows["size"], rows["linked"], strict=True):
            if pd.notna(text):
                repeated.append((slot, int(text), int(size)))
            else:
                slots[slot] = [int(size), int(linked)]
        section, held, literals = wrapper_of(slots, repeated)
        return pd.DataFrame({"host": [key[0]], "section": [section], "held": [held], "literals": [literals]})

    names = ["host", "slot", "text", "pages", "size", "linked", "first", "last"]
    rows = pages.select("host", "html", F.xxhash64("html").alias("page")).mapInArrow(found, "host string, slot string, text long, pages long, size long, linked long, first long, last long")
    sums = [F.sum(c).alias(c) for c in ("pages", "size", "linked")]
    counted = rows.groupBy("host", "slot", "text").agg(*sums, F.min("first").alias("first"), F.max("last").alias("last"))
    # Copies of one page repeat nothing.
    counted = materialize(counted.where(F.col("text").isNull() | (F.col("first") != F.col("last")) & (F.col("pages") >= LEAST_PAGES)), "page-slots")
    slots = counted.where("text is null")
    shares = counted.where("text is not null").join(slots.select("host", "slot", F.col("pages").alias("all_pages")), ["host", "slot"])
    repeated = shares.where(F.col("pages") >= CONSTANT * F.col("all_pages"))
    # Text ids are passed as strings, since pandas would round numbers in a column with nulls.
    columns = ["host", "slot", F.col("text").cast("string").alias("text"), "size", "linked"]
    return slots.select(columns).unionByName(repeated.select(columns)).groupBy("host").applyInPandas(
        inferred, "host string, section string, held array<string>, literals array<long>"
    )


def main_text(page: str, section: str, held: Container[str] = (), literals: Container[int] = ()) -> str:
    """Text of a page's blocks within ``section``, or of the whole page where it has no such section, without ``literals``."""
    wanted = tuple(section.split(" ")) if section else ()
    kept = [(path, text) for path, text, _ in blocks(page) if not _is_aside(path, held)]
    inside = [x for x in kept if x[0][: len(wanted)] == wanted]
    if not inside:
        inside = [x for x in kept if any(label.split(".")[0] in ARTICLE_TAGS for label in x[0])] or kept
    return " ".join(text for path, text in inside if not literals or _text_id(path, text) not in literals)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (``page_id``, ``url``, ``html``).

    Leaves out menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, reader comments and sections that say the same on nearly all
    pages of a host. Returns ``page_id``, ``url``, ``text`` (empty for a null page or one without text) and ``n_chars``. Pages without
    a host share one wrapper.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"))
    rows = ensure_parallelism(rows, "page_id", "url")
    sections = materialize(infer_wrappers(rows), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c) for c in ("html", "section", "held", "literals"))
            texts = [main_text(p.as_py() or "", s.as_py() or "", h.as_py() or (), set(t.as_py() or ())) for p, s, h, t in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    joined = rows.join(sections, "host", "left").select("page_id", "url", "html", "section", "held", "literals")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
