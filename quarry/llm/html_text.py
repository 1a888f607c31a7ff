"""Main text of web pages by a maximum-scoring subsequence.

Elements whose tag or class says that they are not part of an article (menus,
adverts, forms, notices, reader comments and the like) are left out first.  The rest
of a page is read as a sequence of words and tags.  Words score positive, tags
negative, and one linear scan finds the contiguous region with the highest sum.
Where the markup names an element around that region as an article, the region is
widened to all of it.  The scores are fitted on pages whose markup names the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.sources.tables import read_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*>
    |(?P<text>[^<]+|<)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
# Elements whose contents are no text of the page.
RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in (
    "script", "style", "noscript", "template", "svg", "iframe", "textarea", "select")}
_HINTS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = {"article", "main"}
UNWANTED_TAGS = set("head nav aside footer form button dialog object audio video canvas menu".split())
UNWANTED_HINTS = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                     "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
                     "subscription paywall sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
                     "footer masthead comment comments disqus replies respond share sharing social related "
                     "recommended recommendations widget toolbar search login complementary contentinfo".split())
# Words that stand beside those in the class names of such elements, as in "share-buttons".
WRAPPER_WORDS = set("area articles bar block box button buttons container form icons inner item items label "
                    "like links list outer panel posts section signup slot stories this thread unit widgets "
                    "wrap wrapper".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be missing: the tags that end them, and the lists or tables that can hold more of them.
_BLOCKS = HEADINGS | set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer "
                         "form header hr html li main menu nav ol p pre section table tbody td tfoot th thead tr "
                         "ul".split())
OPEN_ENDED = {"p": (_BLOCKS, set()), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
              "dd": ({"dt", "dd"}, {"dl"})}
DEFAULT_WEIGHTS = {"word": 1.0, "linked": 0.3, "tag": -0.2}


def _known_unwanted(name: str) -> bool:
    """Whether a whole class name, id or role is made of words for unwanted elements only."""
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    return bool(words & UNWANTED_HINTS) and words <= UNWANTED_HINTS | WRAPPER_WORDS


def _unwanted(tag: str, attrs: str, around: str, use_hints: bool) -> bool:
    """Whether an element is left out; ``around`` names the container that it stands in, if any.

    Outside containers one word of a class or id is enough.  Inside, whole names count,
    and ids only where they can't come from a heading of the article.
    """
    if tag in UNWANTED_TAGS or (tag == "header" and not around):
        return True
    if not attrs or not use_hints or tag in ("html", "body", "main"):
        return False
    hints = [(m[1].lower(), m[2].lower().strip("\"'")) for m in _HINTS.finditer(attrs)]
    if tag == "article":
        return any("comment" in re.split(r"[^a-z]+", value) for _, value in hints)
    if _HIDDEN.search(attrs):
        return True
    if not around:
        return any(w in UNWANTED_HINTS for _, value in hints for w in re.split(r"[^a-z]+", value))
    names = [n for kind, value in hints if kind != "id" or (around == "main" and tag not in HEADINGS)
             for n in value.split()]
    # highlighted source code marks its comments by a class
    return any(_known_unwanted(n) and not (n == "comment" and tag in INLINE) for n in names)


def markup(page: str) -> Iterator[dict[str, str | None]]:
    """The tags and text runs of a page in order, without comments, scripts and the like.

    Takes time in proportion to the page: the end of an element that was never closed
    is looked for once.
    """
    at, last, unclosed = 0, page.rfind(">"), set()
    while at <= last:
        found = _TOKEN.match(page, at)
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in RAW_END and not found["close"] and tag not in unclosed and not found["attrs"].endswith("/"):
            end = RAW_END[tag].search(page, at)
            if end:
                at = end.end()
                continue
            unclosed.add(tag)
        yield found.groupdict()
    rest = page[at:].partition("<!--")[0]
    if rest:
        yield {"text": rest, "tag": None}


def page_tokens(page: str, skip: bool = True, use_hints: bool = True) -> Iterator[tuple[str, str, int]]:
    """(kind, text, container) of every tag and text run of a page.

    The kind is ``word`` or ``linked`` for text and the tag's name for a tag; the
    container is the number of the ``article`` or ``main`` element around it, or 0.
    """
    skipped, nested, links, containers, opened = "", 0, 0, [], 0
    kinds: list[str] = []  # of the containers that are open
    lists = inner = 0      # open inside the skipped element: lists like its own, and containers
    for m in markup(page):
        if m["text"]:
            if not skipped:
                yield ("linked" if links else "word"), m["text"], (containers[0] if containers else 0)
            continue
        if not m["tag"]:
            continue
        tag, closing = m["tag"].lower(), bool(m["close"])
        if skipped:
            enders, holders = OPEN_ENDED.get(skipped, (set(), set()))
            if containers and tag in CONTAINERS:
                inner += -1 if closing else 1
            if inner < 0 or (tag in holders and closing and not lists) or (
                    tag in enders and not lists and not (closing and tag == skipped)):
                skipped = ""  # an end tag was left out
            elif tag in holders:
                lists += -1 if closing else 1
                continue
            elif tag == skipped:
                nested += 0 if lists else -1 if closing else 1
                skipped = skipped if nested else ""
                continue
            elif opened or closing or tag not in CONTAINERS | {"body"} or _unwanted(tag, m["attrs"], "", use_hints):
                continue
            else:
                skipped = ""  # an element that was never closed ends where the article begins
        around = "article" if "article" in kinds else "main" if kinds else ""
        if not closing and skip and tag not in VOID and _unwanted(tag, m["attrs"], around, use_hints):
            skipped, nested, lists, inner = tag, 1, 0, 0
            continue
        if tag in CONTAINERS:
            if not closing:
                opened += 1
                containers.append(containers[0] if containers else opened)
                kinds.append(tag)
            elif containers:
                containers.pop()
                kinds.pop()
        elif tag == "a":
            links = 0 if closing else 1
        yield tag, "" if tag in INLINE else " ", (containers[0] if containers else 0)


def fit_weights(pages: list[str]) -> dict[str, float]:
    """Scores of words and tags from pages that mark their article.

    A score is the log ratio of a token's share inside articles to its share
    outside, kept positive for words and negative for tags.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        for kind, text, container in page_tokens(page or "", skip=False):
            (inside if container else outside)[kind] += len(text.split()) if kind in ("word", "linked") else 1
    if not inside or not outside:
        return DEFAULT_WEIGHTS
    total_in, total_out = inside.total(), outside.total()
    ratio = {k: math.log((inside[k] + 1) / (total_in + 2) * (total_out + 2) / (outside[k] + 1))
             for k in inside.keys() | outside.keys()}
    weights = {k: min(max(r, -0.8), -0.05) for k, r in ratio.items()}
    return DEFAULT_WEIGHTS | weights | {"word": min(max(ratio.get("word", 1.0), 0.5), 2.0),
                                        "linked": min(max(ratio.get("linked", 0.3), 0.2), 1.0)}


def best_region(tokens: list[tuple[str, str, int]], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the contiguous tokens with the highest sum of scores."""
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for at, (kind, text, _) in enumerate(tokens):
        words = len(text.split()) if kind in ("word", "linked") else 0
        total += weights[kind] * words if kind in ("word", "linked") else weights.get(kind, weights["tag"])
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, best_span = total, (start, at + 1)
    return best_span


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Words of a page's article, joined by single spaces.

    The best region says where the article is.  If it lies in an ``article`` or
    ``main`` element for the most part, the text is all of that element, linked text
    at its ends included.
    """
    for use_hints in (True, False):
        tokens = list(page_tokens(page or "", use_hints=use_hints))
        region = tokens[slice(*best_region(tokens, weights))]
        sizes: Counter = Counter()
        for _, text, container in region:
            sizes[container] += len(text.split())
        around = max(sizes, key=lambda c: (sizes[c], c), default=0)
        if around:
            region = [t for t in tokens if t[2] == around]
        found = " ".join(html.unescape("".join(t[1] for t in region)).split())
        if found:
            return found
    return ""


def labelled_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = 400,
                   max_chars: int = 50_000) -> list[str]:
    """A bounded sample of pages, chosen by a hash of the id, of which those that mark an article are kept."""
    ids = [r[0] for r in pages.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_pages).collect()]
    rows = pages.where(F.col(id_col).isin(ids)).select(F.substring(html_col, 1, max_chars)).collect() if ids else []
    return sorted(r[0] for r in rows if r[0] and re.search(r"<(article|main)\b", r[0], re.IGNORECASE))


def extract_text(pages: DataFrame, weights: dict[str, float], id_col: str = "page_id",
                 html_col: str = "html") -> DataFrame:
    """Main text of every page: (id, text).

    Character references are decoded, white space becomes single spaces, and blocks
    are joined by a space.  A null or empty page, or one without words, has an
    empty text.
    """
    chosen = pages.select(F.col(id_col), F.col(html_col).cast("string").alias("html"))
    id_type = chosen.schema[0].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1024):
                texts = [main_text(page, weights) for page in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return chosen.mapInArrow(extract, f"`{id_col}` {id_type}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with the page's address and the text's length."""
    pages = read_table(spark, data_dir, "pages")
    weights = fit_weights(labelled_pages(pages))
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html", "page_id")
    texts = extract_text(keyed.drop("page_id"), weights, id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
