"""The main text of web pages, by two passes over their blocks.

Pass one judges each block by its length, the share of its characters inside
links, and its density of stop words; where no block has enough of these, as in
a language without a list here, by length and links alone.  Pass two gives short,
undecided blocks the label of the nearest decided block, first inside their own
section, then on the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import bytewords as bw
from shoplens.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which will with you
aber als am auch auf aus bei bin bis das dem den der des die ein eine einem einen einer er es für hat ich im ist mit
nach nicht noch nur oder sich sie sind so über um und uns vom von vor war wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et eu il ils je la le les leur lui mais ne nous on ou où par pas
pour qu que qui sa se ses son sont sur un une vous
al como con del el ella en entre era es esta este la las lo los más muy no o para pero por que se sin sobre su sus un
una y ya
""".split())

BLOCK_TAGS = frozenset("""address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead title tr ul""".split())
#: Elements that a page puts around its article, not into it.
SIDE_TAGS = frozenset("aside dialog fieldset footer form head header menu nav title".split())
_SIDE = (r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|modal|"
         r"nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|signup|social|"
         r"sponsor(?:ed)?|subscribe|toolbar|widget)")
#: Words that a class name may have besides, and still name a part of the frame ("site-footer", but not "has-sidebar").
_PLACE = (r"(?:area|bar|block|bottom|box|buttons|container|form|global|inner|left|links?|list|main|page|primary|right|"
          r"secondary|section|site|top|wrap|wrapper|[0-9]+)")
SIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_SIDE}(?:[_-]+(?:{_SIDE}|{_PLACE}))*(?!\S)", re.I)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?>[^<>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[^\W\d_]+")

SHORT, LONG = 70, 200
LINKED, FEW_STOPS, MANY_STOPS = 0.33, 0.12, 0.2


def blocks(page: str, with_forms: bool = False) -> Iterator[tuple[str, int, int, bool | None]]:
    """Text, characters inside links, section number and setting of each block.

    The setting is False inside a page's frame (menus, adverts, comments), True
    inside an article, and None elsewhere.  An article may stand in a form or in
    an element that only its class name marks as frame, unless another came before
    that.  ``with_forms`` takes forms for ordinary parts of the page.
    """
    stack: list[tuple[str, int, bool | None, bool]] = []   # open elements that change section or setting
    parts: list[str] = []
    section, sections, setting, link, linked = 0, 0, None, 0, 0
    named = had_article = False   # whether only a class name makes this a frame

    def text_of(raw: list[str]) -> str:
        return " ".join("".join(raw).split())

    at = 0
    page += ">"   # closes a tag that the page breaks off in
    for match in TOKEN.finditer(page):
        if match.start() > at:
            parts.append(text := html.unescape(page[at:match.start()]))
            linked += len(text) if link else 0
        at = match.end()
        name = (match[3] or "").lower()
        if name == "a":
            link = 0 if match[2] else 1
        if name not in BLOCK_TAGS:
            continue
        if text := text_of(parts):
            yield text, linked, section, setting
        parts, linked = [], 0
        if match[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    _, section, setting, named = stack[depth]
                    del stack[depth:]
                    break
        elif name not in VOID_TAGS and name not in ("p", "li"):
            stack.append((name, section, setting, named))
            names = " ".join(x.strip("\"'") for x in NAMES.findall(match[4]))
            headline = name == "header" and setting
            if name == "form" and with_forms:
                pass
            elif name in SIDE_TAGS and name != "form" and not headline:
                setting, named = False, False
            elif name == "form" or SIDE_NAMES.search(names) and name not in ("body", "html"):
                setting, named = False, named or setting is None and not had_article
            elif name in MAIN_TAGS and (setting is None or named):
                setting, named, had_article = True, False, True
            sections += 1
            section = sections if name not in ("h1", "h2", "h3", "h4", "h5", "h6") else section
    parts.append(html.unescape(page[at:-1]))
    if text := text_of(parts):
        yield text, linked, section, setting


def judge(text: str) -> bool | None:
    """Whether a block reads like content, or None if it is too short or too plain to tell."""
    words = WORD.findall(text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if len(text) < SHORT:
        return None
    if stops >= MANY_STOPS or stops >= FEW_STOPS and len(text) >= LONG:
        return True
    return None if stops >= FEW_STOPS or len(text) < LONG else False


def _nearest_labels(labels: list[bool | None], sections: list[int]) -> list[bool | None]:
    """For each block the label of the nearest decided block of its section; of two as near, content wins."""
    best: list[tuple[int, bool] | None] = [None] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        decided: dict[int, int] = {}
        for i in order:
            if labels[i] is not None:
                decided[sections[i]] = i
            if (j := decided.get(sections[i])) is not None:
                near = abs(i - j), not labels[j]
                best[i] = near if best[i] is None else min(best[i], near)
    return [None if near is None else not near[1] for near in best]


def main_text(page: str | None) -> str:
    """The page's content blocks in order, joined by one blank; forms count only if there is nothing else."""
    page = page or ""
    return _content(list(blocks(page))) or ("<form" in page.lower() and _content(list(blocks(page, with_forms=True))) or "")


def _content(found: list[tuple[str, int, int, bool | None]]) -> str:
    has_article = any(setting for *_, setting in found)
    labels: list[bool | None] = []
    open_to_all = []   # blocks that no mark and no links speak against
    for i, (text, linked, _, setting) in enumerate(found):
        if setting is False or has_article and setting is None or not setting and linked > LINKED * len(text):
            labels.append(False)
        else:  # neither links nor few stop words take a block out of an article
            labels.append(judge(text) or (None if setting else judge(text)))
            open_to_all.append(i)
    if not any(labels):
        for i in [i for i in open_to_all if len(found[i][0]) >= SHORT] or open_to_all:
            labels[i] = True
    near = _nearest_labels(labels, [section for _, _, section, _ in found])
    lost = any(x is y is setting is None for x, y, (*_, setting) in zip(labels, near, found))
    anywhere = _nearest_labels(labels, [0] * len(found)) if lost else labels
    kept = [next((x for x in (label, close, setting, far) if x is not None), False)
            for label, close, far, (_, _, _, setting) in zip(labels, near, anywhere, found)]
    return " ".join(block[0] for block, keep in zip(found, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page: its article without the page's frame.

    Menus, headers, footers, side bars, notices, adverts, forms, scripts, styles
    and comments go.  Character references are decoded, and white space is one
    blank.  A page that is null, empty or without content has an empty text.
    Columns other than ``page_id, url, html`` are ignored.
    """
    given = pages.select("page_id", "url", pages["html"].cast("string").alias("html"))
    types = [given.schema[c].dataType.simpleString() for c in ("page_id", "url")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in bw.text_slices(batch.column(2)):
                part = batch.slice(row, end - row)
                texts = [main_text(page) for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return given.mapInArrow(run, f"page_id {types[0]}, url {types[1]}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
