"""The main text of web pages by two passes over their text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import extended, map_batches, texts_of

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he in is it not of on or she that the their they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im in ist mit nach nicht sich sie sind und von vor war wie zu zum
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses son sur un une
    al como con de del el ella en entre era es esta este ha la las lo los más no o para pero por que se sin sobre su sus un una y ya
    """.split()
)

# Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|title|textarea|select|button|iframe|svg|math|object|canvas|audio|video"
_MARKUP = re.compile(
    # One that closes itself hides nothing; scripts and styles can't.
    rf"<!--.*?(?:-->|\Z)|<(?!script|style)(?:{_HIDDEN})\b(?:[^>/]|/(?!>))*+/>|<({_HIDDEN})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*+)>|<[!?/][^>]*+>""",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_UNNESTED = frozenset("p hr h1 h2 h3 h4 h5 h6 input link meta base col source track embed param area dt dd li tr td th option".split())
_AROUND_TEXT = frozenset("nav footer aside form menu dialog".split())
_HINTED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Names that sites give to the parts around an article.
_HINTS = frozenset(
    """
    ad ads advert adverts advertisement advertising adsense banner banners breadcrumb breadcrumbs comment comments commentlist consent contentinfo
    cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification paywall popup promo
    promoted related replies reply search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget
    """.split()
)
# With these a name tells what an element has or does, not what it is: has-sidebar, share-enabled.
_MODIFIERS = frozenset("has with without no is not enabled disabled open closed on off".split())
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'»”’)]*$""")


@dataclass
class Block:
    """A run of text between block elements, with what the two passes need to know."""

    text: str
    link_share: float
    region: int  # which article or main element holds it; 0 for none
    around: bool  # in an element that stands around the main text
    hinted: bool  # in an element whose names say that it does


def _hinted(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main") or not attributes:
        return False
    hints = {"comment", "comments", "reply"} if tag == "article" else _HINTS
    names = [set(re.split(r"[^a-z]+", name)) for value in _HINTED.findall(attributes) for name in value.lower().split()]
    return any(name & hints and not name & _MODIFIERS for name in names)


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    open_tags: list[tuple[str, bool, bool, int]] = []  # tag, around, hinted, region
    depth: dict[str, int] = {}
    in_link, regions, at = False, 0, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            linked = len(" ".join(unescape("".join(links)).split()))
            _, around, hinted, region = open_tags[-1] if open_tags else ("", False, False, 0)
            blocks.append(Block(text, linked / len(text), region, around, hinted))
        parts.clear()
        links.clear()

    for match in _MARKUP.finditer(html):
        if match.start() > at:
            parts.append(html[at : match.start()])
            if in_link:
                links.append(parts[-1])
        at = match.end()
        if not match[3]:
            continue
        tag, closing = match[3].lower(), bool(match[2])
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = False
        if tag in _UNNESTED:
            continue
        if not closing:
            _, around, hinted, region = open_tags[-1] if open_tags else ("", False, False, 0)
            around = around or tag in _AROUND_TEXT or (tag == "header" and not region)
            hinted = hinted or _hinted(tag, match[4])
            if tag in ("article", "main") and not region:
                regions += 1
                region = regions
            if not match[4].endswith("/"):
                open_tags.append((tag, around, hinted, region))
                depth[tag] = depth.get(tag, 0) + 1
        elif depth.get(tag):
            while True:
                last = open_tags.pop()[0]
                depth[last] -= 1
                if last == tag:
                    break
    if at < len(html):
        parts.append(html[at:])
    close_block()
    return blocks


def _is_prose(text: str, stop_share: float) -> bool:
    words = _WORD.findall(text.lower())
    return bool(words) and sum(w in STOP_WORDS for w in words) >= stop_share * len(words)


def main_blocks(
    blocks: list[Block], short: int = 70, most_links: float = 0.35, stop_share: float = 0.2
) -> list[Block]:
    """The blocks that belong to the main text.

    First pass: a block inside navigation, forms, adverts, comments and the
    like, or with more than ``most_links`` of its text in links, is out. One
    of at least ``short`` characters with ``stop_share`` stop words is in.
    Where no block of a page is, nor any left open in an article, its language
    may be unknown, and length and links decide; failing that, element names
    that speak of adverts and the like don't count.
    Second pass: every other block takes the label of the nearest decided
    block of its article (of the page, outside articles), the earlier one on
    a tie; without any, it is in if it stands in an article. Lists of links
    don't decide for a full sentence.
    """
    for prose, names in ((True, True), (False, True), (True, False), (False, False)):
        labels: list[bool | None] = []
        for block in blocks:
            label = None
            if block.around or (names and block.hinted) or block.link_share > most_links:
                label = False
            elif len(block.text) >= short and (not prose or _is_prose(block.text, stop_share)):
                label = True
            labels.append(label)
        if True in labels or any(label is None and block.region for block, label in zip(blocks, labels, strict=True)):
            break
    else:
        names = True
        labels = [False if b.around or b.hinted or b.link_share > most_links else None for b in blocks]

    def nearest(order: range, sentences: bool) -> dict[int, tuple[int, bool]]:
        """For each undecided block the distance and label of the last decided one of its region in this order."""
        seen: dict[int, tuple[int, bool]] = {}
        found = {}
        for i in order:
            block, label = blocks[i], labels[i]
            apart = block.around or (names and block.hinted)
            if label is None:
                if block.region in seen:
                    found[i] = (abs(i - seen[block.region][0]), seen[block.region][1])
            elif label or not (apart and block.region or sentences and not apart):
                seen[block.region] = (i, label)
        return found

    forth, back = range(len(blocks)), range(len(blocks) - 1, -1, -1)
    near = {full: (nearest(forth, full), nearest(back, full)) for full in (False, True)}
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            full = bool(_SENTENCE_END.search(block.text))
            decided = [x[i] for x in near[full] if i in x]
            label = min(decided, key=lambda x: x[0])[1] if decided else block.region > 0
        if label:
            kept.append(block)
    return kept


def extract_text(html: str) -> str:
    """The main text of a page, its blocks joined by empty lines; empty if there is none."""
    return "\n\n".join(block.text for block in main_blocks(blocks_of(html)))


def extract_main_text(pages: DataFrame, keep: list[Column], html: str = "html") -> DataFrame:
    """The columns ``keep`` with the ``text`` of every page and its length ``n_chars``.

    Null and empty pages, and pages without main text, give an empty text.
    """

    def work(batch: pa.RecordBatch) -> dict:
        texts = [extract_text(data.decode("utf-8", "replace")) for data in texts_of(batch, "_html")]
        kept = {c: batch.column(c) for c in batch.schema.names if c != "_html"}
        return {**kept, "text": texts, "n_chars": [len(t) for t in texts]}

    rows = pages.select(*keep, F.col(html).alias("_html"))
    return map_batches(rows, work, extended(rows, "text string, n_chars long"))
