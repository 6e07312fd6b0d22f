"""Extract the main text of web pages with boosted trees over their elements.

Every element gets features of its subtree (text, links, tags, punctuation), its share of the
page and place in it, its tag, the words of its attributes (its own and those above), its depth and
its siblings. Boosted trees give the odds that it is content. A final choice over the whole tree
maximises these odds under one condition: nothing below an element that is dropped can stay.

The trees learn from pages built here with known parts, since such labels need no reading. Half of
these pages have no telling tags and names, so the trees also learn to judge by the text itself.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revlens.llm.boosting import BoostedTrees, fit
from revlens.llm.hashing import text_slices
from revlens.session import python_workers_see_package

#: Quoted values of attributes may hold ``>``.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
RAW = frozenset(["script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"])
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
#: Words in class, id and role attributes that tell what an element is for.
HINTS = (
    {"ad", "ads", "advert", "advertisement", "banner", "promo", "promoted", "sponsor", "sponsored"},
    {"nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "toolbar", "tabs", "pager", "pagination", "skip"},
    {"header", "masthead", "footer", "copyright", "legal", "colophon", "contentinfo"},
    {"sidebar", "aside", "widget", "related", "recommended", "share", "social", "complementary", "tags"},
    {"comment", "comments", "reply", "replies", "respond", "discussion", "disqus"},
    {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login"},
    {"article", "content", "post", "entry", "main", "story", "body", "text"},
)
TAGS = (RAW, {"nav", "menu"}, {"header", "footer"}, {"aside", "dialog"}, {"form", "button", "select", "input", "fieldset"},
        {"article", "main"}, {"h1", "h2", "h3", "h4", "p", "blockquote", "pre"}, {"ul", "ol", "li", "dl"}, INLINE)


@dataclass
class Element:
    tag: str
    attributes: str
    parent: int
    depth: int
    items: list = field(default_factory=list)  # texts and numbers of child elements


def parse(html: str) -> list[Element]:
    """Elements of a page in order; unclosed and stray tags are mended as browsers do."""
    found, stack, at = [Element("", "", -1, 0)], [0], 0
    while at < len(html):
        match = TOKEN.search(html, at)
        text = html[at:match.start() if match else len(html)]
        if text:
            found[stack[-1]].items.append(unescape(text))
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if match[1]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if found[stack[i]].tag == tag), 0)
            if place:
                del stack[place:]
        elif tag:
            closes = "li" if tag == "li" else "p" if tag not in INLINE else ""
            for i in range(len(stack) - 1, 0, -1):
                if found[stack[i]].tag == closes:
                    del stack[i:]
                    break
                if found[stack[i]].tag in ("ul", "ol", "table", "td", "div", "article", "section"):
                    break
            found[stack[-1]].items.append(len(found))
            found.append(Element(tag, match[3], stack[-1], len(stack)))
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
                stack.append(len(found) - 1)
            elif tag not in EMPTY and not match[3].endswith("/"):
                stack.append(len(found) - 1)
    return found


def _names(attributes: str) -> str:
    """Values of the class, id and role attributes."""
    return " ".join(value for name, value in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))


@lru_cache(maxsize=1 << 12)
def _hints(tag: str, names: str) -> tuple[int, ...]:
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    return tuple(int(bool(words & hint)) for hint in HINTS) + tuple(int(tag in group) for group in TAGS)


def features(page: list[Element]) -> np.ndarray:
    """Small whole numbers that describe every element."""
    n = len(page)
    size, links, tags, stops = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n)
    for i in range(n - 1, -1, -1):
        element = page[i]
        for item in element.items:
            if isinstance(item, str):
                size[i] += len(item)
                stops[i] += item.count(".") + item.count(",")
        if element.tag == "a":
            links[i] = size[i]
        if i:
            for total in (size, links, tags, stops):
                total[element.parent] += total[i]
    # Text before an element, in page order, and main headings and copyright signs inside it.
    before, heads = np.zeros(n), np.array([e.tag == "h1" for e in page])
    rights = np.array([any(isinstance(x, str) and "©" in x for x in e.items) for e in page])
    for i in range(n - 1, 0, -1):
        heads[page[i].parent] |= heads[i]
        rights[page[i].parent] |= rights[i]
    at = np.zeros(n)
    for i in range(1, n):
        before[i] = at[page[i].parent]
        at[page[i].parent] += size[i]
        at[i] = before[i]
    tenths = lambda part, whole: (10 * part / np.maximum(whole, 1)).astype(np.int64).clip(0, 10)
    children = np.array([sum(isinstance(x, int) for x in e.items) for e in page])
    parent = np.maximum([e.parent for e in page], 0)
    own = np.array([_hints(e.tag, _names(e.attributes)) for e in page])
    above = np.zeros_like(own)
    for i in range(1, n):
        above[i] = above[page[i].parent] | own[page[i].parent]
    log = lambda v: np.minimum(15, np.log2(v + 1)).astype(np.int64)
    return np.stack([
        log(size), (10 * links / np.maximum(size, 1)).astype(np.int64), log(size / tags), log(100 * stops / np.maximum(size, 1)),
        np.minimum(15, [e.depth for e in page]), log(children), log(children[parent]),
        tenths(size, size[parent]), tenths(size, size[0]), tenths(before, size[0]), heads, rights, log((links / 4)[parent]), tenths(links[parent], size[parent]),
        log((size / tags)[parent]), *own.T, *above.T], 1)


def choose(page: list[Element], odds: np.ndarray) -> np.ndarray:
    """Elements to keep: the best total odds where everything below a dropped one is dropped."""
    keep, drop = odds.copy(), -odds
    for i in range(len(page) - 1, 0, -1):
        keep[page[i].parent] += max(keep[i], drop[i])
        drop[page[i].parent] += drop[i]
    kept = keep > drop
    kept[0] = True
    for i in range(1, len(page)):
        kept[i] &= kept[page[i].parent]
    return kept


def _text(page: list[Element], kept: np.ndarray) -> str:
    blocks, stack = [[]], [(0, iter(page[0].items))]
    while stack:
        i, items = stack[-1]
        item = next(items, None)
        if isinstance(item, str):
            blocks[-1].append(item)
        elif item is None:
            stack.pop()
            if page[i].tag not in INLINE:
                blocks.append([])
        elif page[item].tag == "br":
            blocks[-1].append(" ")
        elif kept[item]:
            if page[item].tag not in INLINE:
                blocks.append([])
            stack.append((item, iter(page[item].items)))
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def training_pages(count: int = 600, seed: int = 7) -> Iterator[str]:
    """Made-up pages in many layouts. ``data-keep`` tells whether an element is content."""
    rng = random.Random(seed)
    pick = lambda *options: rng.choice(options)
    words = lambda a, b: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(a, b)))
    sentence = lambda: words(1, 16).capitalize() + "."
    link = lambda a, b: f"<a href='/x'>{words(a, b)}{pick('', '', '.', ',')}</a>"
    links = lambda: pick("<ul>{}</ul>", "<ul>{}</ul>", "{}").format("".join(f"<li>{link(1, 3)}</li>" for _ in range(rng.randint(2, 9)))) \
        if rng.random() < 0.7 else pick(" | ", " ").join(link(1, 3) for _ in range(rng.randint(2, 9)))
    prose = lambda: " ".join(sentence() for _ in range(pick(1, 1, 2, 4, 9)))
    many = lambda make, a, b: "".join(make() for _ in range(rng.randint(a, b)))

    def block() -> str:
        """A part of an article."""
        return pick(
            *[lambda: f"<p>{prose()}</p>"] * 9, lambda: f"<p><b>{prose()}<br>", lambda: f"<h2>{words(1, 6)}</h2><p>{prose()}</p>",
            lambda: f"<blockquote><p>{prose()}</p></blockquote>", lambda: f"<p>{prose()} {link(1, 3)} {prose()}</p>", lambda: f"<p>{link(2, 9)}</p>",
            lambda: pick("<ul>{}</ul>", "<ol>{}</ol>").format(many(lambda: f"<li>{pick(prose, lambda: words(1, 5))()}</li>", 1, 7)),
            lambda: "<table>" + many(lambda: "<tr>" + many(lambda: pick("<td>{}</td>", "<th>{}</th>").format(pick(words(1, 4), str(rng.randrange(9999)))), 2, 5) + "</tr>", 2, 8) + "</table>",
            lambda: f"<figure><img src=x><figcaption>{prose()}</figcaption></figure>", lambda: f"<pre><code>{words(3, 30)}</code></pre>",
            lambda: f"<dl>{many(lambda: f'<dt>{words(1, 3)}</dt><dd>{prose()}</dd>', 1, 4)}</dl>", lambda: f"<div><p>{prose()}</p><p>{prose()}</p></div>",
            lambda: f"<div>{prose()}</div>")()

    comment = lambda: pick("<div class=comment><b>{0}</b><p>{1}</p></div>", "<li class='comment-item'><p>{0}</p><p>{1}</p></li>",
                           "<div><span>{0}</span><div>{1}</div></div>").format(words(1, 2), prose())

    def other(kind: str) -> str:
        """A part of a page that is no content."""
        tag, names, inside = {
            "menu": (["nav", "div", "ul"], HINTS[1], links), "top": (["header", "div"], ["header", "masthead"], lambda: words(1, 5) + links()),
            "bottom": (["footer", "div"], HINTS[2] - {"header", "masthead"}, lambda: pick("&copy; {0} &middot; {1}", "<p>&copy; {0} 2024</p>{2}", "&copy; 2024 {0}", "<p>{1}</p>{2}").format(
                words(1, 3), prose(), links())),
            "side": (["aside", "div", "section"], HINTS[3], lambda: f"<h3>{words(1, 4)}</h3>" + pick(links, lambda: f"<p>{prose()}</p>")()),
            "ad": (["div", "aside", "section"], HINTS[0], lambda: pick(prose(), f"<p>{prose()}</p>", link(2, 8))),
            "notice": (["div", "section", "dialog"], HINTS[5], lambda: f"<p>{prose()}</p><button>{words(1, 2)}</button>"),
            "form": (["form"], HINTS[5], lambda: f"<label>{words(1, 3)}</label><input name=q><button>{words(1, 1)}</button>"),
            "comments": (["section", "div", "ol"], HINTS[4], lambda: pick("", f"<h3>{words(1, 3)}</h3>") + many(comment, 1, 8)),
            "code": (["script", "style"], ["x"], lambda: "var t = 'p';"),
        }[kind]
        tag = rng.choice(tag)
        # Prose is only told from the article's by a name.
        told = kind in ("comments", "ad", "notice", "side")
        name = f" {pick('class', 'id')}='{rng.choice(sorted(names))}'" if told or (named and (tag in ("div", "section", "ul") or rng.random() < 0.3)) else ""
        keep_tag = named or told or kind in ("form", "code")
        tag = tag if keep_tag else "div"
        return f"<{tag}{name} data-keep=0>{inside()}</{tag}>"

    def plain(shell: str) -> str:
        """A shell without telling tags and names."""
        shell = re.sub(r"<(/?)(?:article|main|section)", r"<\1div", re.sub(r" (?:class|id)='[^']*'", "", shell))
        return re.sub("<div", lambda m: m[0] + pick("", f" class='{''.join(rng.choices('bcdfgx0123456789', k=7))}'"), shell)

    kinds = ["menu", "menu", "top", "bottom", "side", "ad", "notice", "form", "comments", "code"]
    for _ in range(count):
        named = rng.random() < 0.5
        body = [f"<h1>{sentence()}</h1>"] if named or rng.random() < 0.7 else []
        for _ in range(pick(1, 1, 2, 5, 20) if named else pick(2, 3, 6, 12, 25)):
            body.append(block())
            if rng.random() < 0.05:
                body.append(other(pick("ad", "side", "form", "notice")))
        if rng.random() < 0.25:
            body.append(other("comments"))
        shell = pick(*["<article>{}</article>"] * 3, "<main><article>{}</article></main>", "<main>{}</main>", "<div class='content'>{}</div>",
                     "<div id='main'><div class='post entry'>{}</div></div>", "<section class='story'>{}</section>")
        shell = shell if named else pick(plain(shell), "{}", "<table><tr><td>{}</td></tr></table>")
        before, after = ([other(rng.choice(kinds)) for _ in range(rng.randint(0, 4))] for _ in range(2))
        yield (f"<html><head data-keep=0><title>{sentence()}</title><style>p{{}}</style></head><body>"
               + pick("{}", "{}", "<div>{}</div>", "<div class='page'><div>{}</div></div>").format("".join(before) + shell.format("".join(body)) + "".join(after))
               + pick("</body></html>", ""))


def element_labels(page: list[Element]) -> np.ndarray:
    keep = np.ones(len(page), np.int64)
    for i in range(1, len(page)):
        keep[i] = keep[page[i].parent] and "data-keep=0" not in page[i].attributes
    return keep


@lru_cache(maxsize=1)
def train_element_model(pages: int = 600) -> BoostedTrees:
    """Fit the trees on so many generated pages."""
    parsed = [parse(html) for html in training_pages(pages)]
    return fit(np.concatenate([features(p) for p in parsed]), np.concatenate([element_labels(p) for p in parsed]), trees=80)


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page; all their elements are scored together."""
    parsed = [parse(html or "") for html in pages]
    odds = model.score(np.concatenate([features(page) for page in parsed]))
    ends = np.cumsum([len(page) for page in parsed])
    return [_text(page, choose(page, own)) for page, own in zip(parsed, np.split(odds, ends[:-1]))]


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the column of pages by ``text``, their main text, one line for each block.

    Null and empty pages give an empty text. Pages are read alone and keep their other columns,
    so repeated rows and null ids need no care; an input column ``text`` is replaced.
    """
    python_workers_see_package(pages.sparkSession)
    others = [F.col(c) for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(html_col).alias("text"))
    model = train_element_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = main_texts(part.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("text", StringType())])).select("row.*", "text").drop("_")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
