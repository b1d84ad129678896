"""Main text of web pages by two-pass block rules.

The markup is cut into blocks.  The first pass labels each block by its density
of stop words, its length and the share of its text inside links; short blocks
stay open.  The second pass gives an open block the label of its nearest decided
neighbours.  Elements that state their own purpose (navigation, footers, forms,
blocks classed as adverts, notices or comments) are left out, unless the page's
text turns out to be inside them: a form or a layout class often wraps a whole
page.  Inside an article element the same two passes leave out less.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.tables import read_table

# Frequent words of English, German, French, Spanish and Italian.
STOP_WORDS = frozenset(
    """a about all an and are as at be been but by can for from had has have he her his if in is it its not of on or
    she that the their they this to was we were which will with would you
    aber als am auch auf aus bei bin das dass dem den der des die ein eine einem einen einer es für hat ich im ist mit
    nach nicht noch nur oder sich sie sind so über um und von vor war wie wir zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que
    qui sa se ses son sont sur un une vous
    como con del el ella ellos era esta este ha hay las lo los más no para pero por porque su sus también y ya yo
    che ci da dei del della di gli i nel non per più questo si sono tra uno""".split()
)
MIN_STOP_SHARE = 0.15
LONG_BLOCK = 80
LINK_SHARE = 0.5
FEW_LINKS = 0.2

INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr img
    math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder
    munderover semantics""".split()
)
# Elements whose content is never text of the page.  Those that are plain text for a
# browser go on to the end of the page if they are not closed; the others then count as empty.
PLAIN = frozenset("script style textarea title".split())
RAW = PLAIN | frozenset("noscript template iframe svg object select annotation annotation-xml".split())
# Elements around the text, by name or by a word of their class, id or role.
ASIDE = frozenset("nav footer aside form menu dialog button".split())
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent
    cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget complementary contentinfo""".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements that a start tag ends where their own end tag may be left out, and the elements this does not reach beyond.
_CELLS = frozenset(["td", "th"])
_ROWS = _CELLS | {"tr"}
_TABLE = frozenset(["table"])
_SCOPE = frozenset("table td th caption button".split())
_LISTS = _SCOPE | {"ul", "ol", "menu"}
_ENDS = dict.fromkeys(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hr main menu nav ol p pre section table ul li dd dt""".split(), [(frozenset("p"), _SCOPE)]
) | {"td": [(_CELLS, _TABLE)], "th": [(_CELLS, _TABLE)], "tr": [(_ROWS, _TABLE)]}
_ENDS |= dict.fromkeys(["tbody", "thead", "tfoot"], [(_ROWS | {"tbody", "thead", "tfoot", "caption"}, _TABLE)])
_ENDS["li"] = [*_ENDS["li"], (frozenset(["li"]), _LISTS)]
_ENDS |= dict.fromkeys(["dd", "dt"], [*_ENDS["dd"], (frozenset(["dd", "dt"]), _SCOPE | {"dl"})])
_TABLE_PARTS = _ROWS | {"table", "tbody", "thead", "tfoot", "caption"}

# Words that make a label of several words a part of the text, such as the price of a share.
TEXT_WORDS = frozenset("article body content copy data lead market paragraph price prices quote story table text value".split())

# How firmly an element says that it stands beside the text: by a part of a label, a whole label, or its kind.
HINTED, LABELLED, CERTAIN = range(3)

_TAG = re.compile(
    r"<(?:!--(?:.*?-->|.*\Z)|[!?][^>]*(?:>|\Z)"
    r"|(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z)))",
    re.DOTALL,
)
_LABELS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:\shidden(?=[\s>=/])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """White-space-normalised text, the share of it inside links, and where it stands.

    ``beside`` has the firmness and the label of each element around the block
    that says it stands beside the text.  ``loose`` marks blocks that a main
    element holds, and no article element.
    """

    text: str
    link_share: float
    in_article: bool
    heading: bool
    beside: frozenset[tuple[int, str]] = frozenset()
    loose: bool = False

    @cached_property
    def stop_share(self) -> float:
        words = self.text.lower().split()
        return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def _names_aside(words: list[str], in_article: bool) -> bool:
    return not ASIDE_WORDS.isdisjoint(words) and not (in_article and not TEXT_WORDS.isdisjoint(words))


def _beside(name: str, rest: str, in_article: bool) -> tuple[int, str] | None:
    """How firmly an element says that it stands beside the text, and by which name or label."""
    if name == "form":
        return HINTED, name
    if name in ASIDE or (name == "header" and not in_article):
        return CERTAIN, name
    if "=" not in rest and "hidden" not in rest:
        return None
    if name in ("html", "body", "article", "main"):
        return None
    if _HIDDEN.search(rest):
        return CERTAIN, "hidden"
    labels = [label for match in _LABELS.findall(rest) for label in "".join(match).lower().split()]
    found = [label for label in labels if _names_aside(_WORD.findall(label), in_article)]
    whole = [label for label in found if label in ASIDE_WORDS]
    return (LABELLED, whole[0]) if whole else (HINTED, found[0]) if found else None


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without scripts and comments; text beside a block's own is a block too."""
    found: list[Block] = []
    parts: dict[frozenset, tuple[list[str], list[str]]] = {}  # text and link text, by the elements beside the text around it
    opened: list[tuple[str, tuple[int, str] | None]] = []
    n_open: Counter[str] = Counter()
    position, articles, in_link, heading = 0, 0, False, False
    beside: frozenset[tuple[int, str]] = frozenset()

    def close() -> None:
        for around, (pieces, linked) in parts.items():
            text = " ".join(entities.unescape("".join(pieces)).split())
            if text:
                links = " ".join(entities.unescape(" ".join(linked)).split())
                found.append(Block(text, min(1.0, len(links) / len(text)), articles > 0, heading, around, not n_open["article"]))
        parts.clear()

    def end(names: frozenset[str], limits: frozenset[str]) -> None:
        """End the innermost open element of these names, and all inside it."""
        nonlocal articles, beside
        if not any(n_open[name] for name in names):
            return
        for i in range(len(opened) - 1, -1, -1):
            if opened[i][0] in names:
                gone = opened[i:]
                del opened[i:]
                n_open.subtract(name for name, _ in gone)
                articles = n_open["article"] + n_open["main"]
                if any(hint for _, hint in gone):
                    beside = frozenset(hint for _, hint in opened if hint)
                return
            if opened[i][0] in limits:
                return

    while True:
        tag = _TAG.search(page, position)
        piece = page[position : tag.start() if tag else len(page)]
        if piece:
            pieces, linked = parts.setdefault(beside, ([], []))
            pieces.append(piece)
            if in_link:
                linked.append(piece)
        if not tag:
            break
        position = tag.end()
        if tag["name"] is None:
            continue
        name, ending = tag["name"].lower(), bool(tag["end"])
        if name in RAW and not ending:
            if name in PLAIN or not tag["rest"].endswith("/>"):
                closing = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, position)
                position = closing.end() if closing else len(page) if name in PLAIN else position
            continue
        if name == "br":
            parts.setdefault(beside, ([], []))[0].append(" ")
            continue
        inline = name in INLINE
        if name == "a":
            in_link = not ending
        elif not inline:
            close()
            in_link = False
            heading = not ending and len(name) == 2 and name[0] == "h" and name[1].isdigit()
        if ending:
            limits = _TABLE if name in _TABLE_PARTS else _LISTS if name == "li" else _SCOPE
            # The end of an inline element never ends a block around it.
            if not inline or n_open[name] and next((n for n, _ in reversed(opened) if n == name or n not in INLINE), "") == name:
                end(frozenset([name]), limits)
            continue
        for names, limits in _ENDS.get(name, ()):
            end(names, limits)
        if name in VOID or tag["rest"].endswith("/>"):
            continue
        if name in ("article", "main"):
            if not articles:  # elements beside the text that were never closed
                opened[:] = [(n, None) for n, _ in opened]
                beside = frozenset()
            articles += 1
        hint = _beside(name, tag["rest"], articles > 0) if name != "a" else None
        opened.append((name, hint))
        n_open[name] += 1
        if hint:
            beside |= {hint}
    close()
    return found


def leave_out_asides(found: list[Block]) -> list[Block]:
    """The blocks outside elements beside the text.

    Elements of a label count as part of the page's text if they hold more
    running text than the rest: hints do so at any time, whole labels only if
    there is no other text.  Inside an article only its own blocks are weighed.
    """
    if not any(block.beside for block in found):
        return found
    foreign = _is_foreign(found)
    in_article = any(block.in_article and not block.beside for block in found)
    running = [b for b in found if b.in_article >= in_article and (_is_text(b, foreign) or (b.in_article and not b.beside))]
    taken: frozenset[tuple[int, str]] = frozenset()
    while True:
        sizes: Counter = Counter()
        for block in running:
            sizes[block.beside - taken] += len(block.text)
        own = sizes.pop(frozenset(), 0)
        open_to = HINTED if own else LABELLED
        able = [around for around in sizes if max(around)[0] <= open_to]
        best = max(able, key=lambda around: (-max(around)[0], sizes[around]), default=None)
        if best is None or sizes[best] <= own:
            return [block for block in found if block.beside <= taken]
        taken |= best


def _is_foreign(found: list[Block]) -> bool:
    """Whether the page is in a language without listed stop words, where length alone has to do."""
    return max((block.stop_share for block in found), default=0) < MIN_STOP_SHARE / 2


def _is_text(block: Block, foreign: bool) -> bool:
    """Whether a block is long running text with few links."""
    return len(block.text) >= LONG_BLOCK and block.link_share <= FEW_LINKS and (foreign or block.stop_share >= MIN_STOP_SHARE)


def _first_pass(block: Block, foreign: bool) -> bool | None:
    """Whether a block is main text by its own measures; None leaves it to its neighbours.

    A long block of an article is text; of a main element only if it has some stop
    words.  In both, a sentence that is mostly a link stays open.
    """
    if block.link_share > LINK_SHARE:
        sentence = block.text.rstrip("\"')»”’").endswith((".", "!", "?")) and block.stop_share >= MIN_STOP_SHARE
        return None if block.in_article and block.link_share < 1 and sentence else False
    if len(block.text) < LONG_BLOCK:
        return False if block.link_share > FEW_LINKS and not block.in_article else None
    if block.in_article:
        return foreign or not block.loose or block.stop_share >= MIN_STOP_SHARE / 3
    return _is_text(block, foreign)


def _second_pass(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Give each open block the label of its nearest decided neighbours.

    Of two that differ a heading follows the next one, a block inside an article
    the text, and others the nearer one.
    """
    decided = [i for i, label in enumerate(labels) if label is not None]
    result, at = [], 0
    for i, label in enumerate(labels):
        if label is not None:
            result.append(label)
            continue
        while at < len(decided) and decided[at] < i:
            at += 1
        left = decided[at - 1] if at else None
        right = decided[at] if at < len(decided) else None
        if left is None and right is None:
            result.append(True)
        elif left is None or right is None:
            known = labels[right if left is None else left]
            result.append(bool(known) and (found[i].heading or found[i].in_article or left is not None))
        elif labels[left] == labels[right]:
            result.append(bool(labels[left]))
        elif found[i].heading:
            result.append(bool(labels[right]))
        else:
            result.append(found[i].in_article or bool(labels[left if i - left <= right - i else right]))
    return result


def classify(found: list[Block]) -> list[bool]:
    """Which blocks belong to the main text.  Blocks inside an article have only each other as neighbours."""
    foreign = _is_foreign(found)
    labels = [_first_pass(block, foreign) for block in found]
    inside = [i for i, block in enumerate(found) if block.in_article]
    kept = _second_pass([found[i] for i in inside], [labels[i] for i in inside])
    for i, label in zip(inside, kept):
        labels[i] = label
    if not any(labels):  # nothing is clearly text: a page of short blocks
        return [label is None and block.stop_share >= MIN_STOP_SHARE for label, block in zip(labels, found)]
    return _second_pass(found, labels)


def main_text(page: str | None) -> str:
    """Main text of one page, its blocks joined by a blank line; empty if there is none."""
    found = leave_out_asides(blocks(page or ""))
    return "\n\n".join(block.text for block, keep in zip(found, classify(found)) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (never NULL) and ``n_chars`` for each page.

    NULL or empty ``html`` gives an empty text; repeated rows give one result
    each; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [main_text(page.as_py()) for page in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(read_table(spark, data_dir, "pages"))
