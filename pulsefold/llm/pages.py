"""Main text of web pages: the contiguous stretch of a page that scores best, words for it and tags against it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import slices

#: A comment, declaration, element whose content is no markup, or tag; what a broken page leaves open runs to its end.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?][^>]*+(?:>|\Z)
    |(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
    |(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that an open paragraph, list item, cell or row ends at.
ENDS = {name: frozenset(ended.split()) for name, ended in {"li": "li", "dt": "dt dd", "dd": "dt dd", "td": "td th", "th": "td th", "tr": "tr", "option": "option"}.items()}
PARAGRAPH = frozenset({"p"})
#: Inline elements that stand for white space.
SPACED = frozenset("br td th".split())
LISTS = frozenset("ul ol dl table menu".split())

#: Elements, roles and words of class names that mark what surrounds an article.
ASIDE = frozenset("nav footer aside form noscript template svg canvas object audio video button select datalist dialog menu head math map".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices notification alert comment comments "
    "disqus discussion reply replies sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social subscribe subscription newsletter signup login popup "
    "modal overlay related recommended pagination pager toolbar widget skip hidden".split()
)
#: Elements, ids and classes that mark an article itself.
MAIN = frozenset({"article", "main"})
MAIN_LABELS = frozenset("articlebody main content main-content maincontent article article-body article-content post-body post-content entry-content story story-body".split())
#: Elements that mean something without any attribute.
MARKED = ASIDE | MAIN | {"header"}
#: First words of class names that only say that a page has such a part.
ABOUT = frozenset("has no with without is not".split())

#: Names of what is counted besides tags: words, and the stretches of words between tags.
WORD, STRETCH = "word", "stretch"
#: Counts inside and outside of articles that are taken for granted before any labelled page was seen.
PRIOR = {WORD: (400, 50), STRETCH: (10, 10), "div": (2, 3), "section": (2, 3), "header": (1, 9), "article": (1, 20), "main": (1, 20), "body": (1, 20), "html": (1, 20)}


@dataclass(slots=True)
class Token:
    """Words between two tags, or a tag; ``aside`` is what never belongs to an article."""

    name: str
    text: str
    words: int
    aside: bool
    breaks: bool
    article: int


@dataclass(slots=True)
class Page:
    """A page's tokens, and first and last token of each element that its markup calls an article."""

    tokens: list[Token] = field(default_factory=list)
    articles: list[list[int]] = field(default_factory=list)


def marks(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element surrounds articles, and whether it is one, by its name, role and classes."""
    if name in ("html", "body", *HEADINGS):
        return False, False
    aside, main = name in ASIDE or (name == "header" and not in_article), name in MAIN
    if "=" in attributes or "hidden" in attributes:
        for key, *values in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), "".join(values).lower()
            if key == "hidden":
                aside |= value != "until-found"
            elif key == "role":
                aside, main = aside or value in ASIDE_ROLES, main or value in ("main", "article")
            else:
                for label in value.split():
                    parts = re.split(r"[-_]+", label)
                    aside |= parts[0] not in ABOUT and not ASIDE_WORDS.isdisjoint(parts)
                    main |= label in MAIN_LABELS
    return aside, main and not aside


class Reader:
    """Reads a page's tokens, and keeps which elements are open where it stands."""

    def __init__(self, forms: bool) -> None:
        self.page, self.forms = Page(), forms
        self.stack: list[tuple[str, bool, int, bool]] = []
        self.open: dict[str, int] = {}
        self.asides, self.article, self.headers = 0, -1, 0

    def text(self, source: str) -> None:
        words = " ".join((html.unescape(source) if "&" in source else source).split())
        if words:
            aside = self.asides > 0 or (self.headers > 0 and not any(self.open.get(h) for h in HEADINGS))
            self.page.tokens.append(Token(WORD, " " * source[0].isspace() + words + " " * source[-1].isspace(), words.count(" ") + 1, aside, False, self.article))
        else:
            self.page.tokens.append(Token("", " ", 0, False, False, self.article))

    def pop(self) -> str:
        name, aside, outer, header = self.stack.pop()
        self.open[name] -= 1
        self.asides -= aside
        self.headers -= header
        if outer != self.article:
            self.page.articles[self.article][1] = len(self.page.tokens)
            self.article = outer
        return name

    def close(self, names: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these names and all inside it, unless it lies outside of one of ``within``."""
        if any(self.open.get(n) for n in names):
            if within:
                inner = next(name for name, *_ in reversed(self.stack) if name in names or name in within)
                if inner not in names:
                    return
            while self.pop() not in names:
                pass

    def begin(self, name: str, attributes: str) -> None:
        if name in ENDS:
            self.close(ENDS[name], LISTS)
        elif self.open.get("p") and name not in INLINE:
            self.close(PARAGRAPH)
        if name in VOID:
            return
        aside, main = marks(name, attributes, self.article >= 0) if attributes or name in MARKED else (False, False)
        aside &= not (self.forms and name == "form")
        header = name == "header" and not aside
        self.stack.append((name, aside, self.article, header))
        self.open[name] = self.open.get(name, 0) + 1
        self.asides += aside
        self.headers += header
        if main and not self.asides:
            self.page.articles.append([len(self.page.tokens) + 1] * 2)
            self.article = len(self.page.articles) - 1

    def read(self, source: str) -> Page:
        at = 0
        start = source.find("<")
        while start >= 0:
            found = MARKUP.match(source, start)
            if not found:
                start = source.find("<", start + 1)
                continue
            if start > at:
                self.text(source[at:start])
            at = found.end()
            ending, name, attributes = found.group("end", "name", "attributes")
            if name:
                name, before = name.lower(), self.asides
                if not ending:
                    self.begin(name, attributes)
                elif self.open.get(name):
                    while self.pop() != name:
                        pass
                self.page.tokens.append(Token(name, " " if name in SPACED else "", 0, before > 0 or self.asides > 0, name not in INLINE, self.article))
            start = source.find("<", at)
        if at < len(source):
            self.text(source[at:])
        while self.stack:
            self.pop()
        return self.page


def read(source: str, forms: bool = False) -> Page:
    """The tokens of a page; with ``forms``, forms count as part of it, as on pages that are one form as a whole."""
    return Reader(forms).read(source)


def best_stretch(page: Page, weights: dict[str, float]) -> tuple[int, int]:
    """First and last token (exclusive) of the contiguous stretch with the greatest sum of weights, by one linear scan."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for i, token in enumerate(page.tokens):
        if token.aside or not token.name:
            continue
        if total <= 0:
            total, start = 0.0, i
        total += weights[WORD] * token.words if token.words else weights.get(token.name, weights[""])
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(source: str | None, weights: dict[str, float]) -> str:
    """Text of the best stretch of a page, one line per block.

    Where the stretch lies in an element that the markup calls an article, its ends are that element's.
    """
    for forms in (False, True):
        page = read(source or "", forms)
        first, last = best_stretch(page, weights)
        if first < last:
            break
    size = sum(t.words for t in page.tokens[first:last] if not t.aside)
    for a, b in reversed(page.articles):
        if a < last and first < b and 2 * sum(t.words for t in page.tokens[max(a, first) : min(b, last)] if not t.aside) > size:
            first, last = a, b
            break
    blocks, parts = [], []
    for token in page.tokens[first:last]:
        if token.breaks:
            blocks.append("".join(parts))
            parts = []
        if not token.aside:
            parts.append(token.text)
    blocks.append("".join(parts))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def fit(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Weights of words and tags, learned from all pages that label their own article.

    A page is labelled if its markup has an article or main element.  Words and tags
    inside and outside of it are counted; a token's weight is the logarithm of how much
    more frequent it is inside.  Words weigh more than nothing and tags less, whatever
    was counted.  Without labelled pages the weights are those of ``PRIOR``.
    """
    schema = "name string, inside bigint, outside bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter[str](), Counter[str]()
        for batch in batches:
            for source in (s for part in slices(batch, "html", 4_000_000) for s in part.column(0).to_pylist()):
                page = read(source)
                for token in page.tokens if page.articles else []:
                    if token.name and not token.aside:
                        counts = inside if token.article >= 0 and token.name not in MAIN else outside
                        counts[token.name if token.name in KNOWN else ""] += token.words or 1
                        counts[STRETCH] += token.words > 0
        names = [*(inside | outside)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()), pa.array([outside[n] for n in names], pa.int64())], ["name", "inside", "outside"])

    labelled = pages.select(F.col(html_col).alias("html")).where(F.lower("html").rlike("<(article|main)[\\s>]"))
    found = labelled.mapInArrow(count, schema).groupBy("name").agg(F.sum("inside"), F.sum("outside")).collect()
    return weights_of({name: (inside, outside) for name, inside, outside in found})


#: Names that get a weight of their own; all others share one.
KNOWN = VOID | INLINE | HEADINGS | ASIDE | MAIN | LISTS | frozenset([*PRIOR, *ENDS, "p", "pre", "blockquote", "figure", "figcaption", "tbody", "thead", "hr", "center", "address", "details", "summary"])


def weights_of(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Weights of words and tags from their counts inside and outside of articles, as log-likelihood ratios.

    A tag's is that of meeting it.  A word's is that of a stretch being one word longer:
    stretches of words between tags are longer inside articles.
    """
    both = {name: tuple(c + p for c, p in zip(counts.get(name, (0, 0)), PRIOR.get(name, (3, 3)))) for name in KNOWN | {""}}
    weights = {name: min(log(inside / outside), -0.01) for name, (inside, outside) in both.items()}
    longer = [1 - stretches / (words + 1) for words, stretches in zip(both[WORD], both[STRETCH])]
    return weights | {WORD: max(log(longer[0] / max(longer[1], 0.01)), 0.05)}


def extract_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html") -> DataFrame:
    """The main text of every page, as column ``text`` in the place of its markup; other columns stay.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out, also inside the article.  Each block is one line;
    white space inside it, line breaks included, is one space.  A null, empty or wordless page has an empty
    text.  Repeated rows each get their own text.  A column that is called ``text`` already is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, html_col, 4_000_000)):
            texts = [main_text(source, weights) for source in part.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], schema.names)

    return pages.select(*kept, html_col).mapInArrow(extract, schema)
