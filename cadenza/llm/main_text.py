"""Main text of web pages, found with one inferred wrapper per host.

The pages of a host are aligned element by element.  Where they disagree, the wrapper gives way:
an element that some pages lack becomes optional, one that follows itself becomes repeated,
elements that follow each other in both orders become a repeated group, and text becomes a slot
that remembers whether it ever differs.  The result is a regular expression without alternatives, such as

    html(head? body(nav(ul(li(text)+)) article(h1(text) p(text)+) footer(text)))

What the pages agree on is layout.  The article is the part that holds most of the text in slots.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadenza.llm.common import attach_groups, saved, table

TEXT = "text"
TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|noscript|template|title|textarea|select|button|svg|iframe|object|math)\b [^>]*+ (?:>|\Z) .*? (?:</\1\s*+>|\Z)
    | <(/?+)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+(?:"|\Z) | '[^']*+(?:'|\Z))?+)*+) (?:>|\Z)
    | <[!?/] [^>]*+ (?:>|\Z)
    | ([^<]++ | <)""",
    re.S | re.I | re.X,
).finditer
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I).findall

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br".split())
VOID = set("area base col embed hr input link meta param source track".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = set("html body div main article section center table tbody tr td".split())
# An element of these ends where the next one of its set starts, unless one of the third kind lies between.
SIBLINGS = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"}), ({"tbody", "thead", "tfoot"}, {"table"})]
CLOSES = {tag: siblings for siblings in SIBLINGS for tag in siblings[0]}

# Elements, and words in the class, id or role of others, that are never part of an article.
APART = set("nav aside footer form menu dialog fieldset head".split())
APART_NAMES = set(
    """ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal
    overlay newsletter subscribe subscription signup login search share sharing social related recommended sidebar widget menu nav
    navbar navigation breadcrumb breadcrumbs pagination pager footer comment comments reply replies respond disqus complementary
    contentinfo""".split()
)
HEADERS = set("header masthead topbar".split())  # apart as well, unless inside the article


@lru_cache(20_000)
def signature(tag: str, attributes: str) -> str:
    """An element as the wrapper knows it: its tag and its names, without those that hold digits."""
    names = " ".join("".join(found) for found in NAMES(attributes)).lower().split()
    return ".".join([tag, *dict.fromkeys(n for n in names if re.fullmatch("[a-z_-]+", n))])


@lru_cache(20_000)
def is_apart(element: str, inside: bool) -> bool:
    """Whether an element is no part of an article; ``inside`` tells that it stands in one."""
    tag, *names = element.split(".")
    if tag in APART:
        return True
    if tag in ("html", "body", "main", "article") and not {"comment", "reply", "ad"} & set(names):
        return False
    words = {w for n in names if not re.match("(has|no|with|without|is)[-_]", n) for w in re.split("[-_]+", n)}
    return bool(words & APART_NAMES) or not inside and (tag in HEADERS or bool(words & HEADERS))


@dataclass
class Element:
    """An open element: its path, and what has been seen inside it."""

    tag: str
    path: str
    before: str = ""
    inside: set[str] = field(default_factory=set)

    def follow(self, signature: str) -> tuple[str, str, bool]:
        """(path, sibling before it, whether it is the first of its kind here) of the next child."""
        seen = self.path + "/" + signature, self.before, signature not in self.inside
        self.before = signature
        self.inside.add(signature)
        return seen


def aligned(page: str) -> Iterator[tuple[str, str, bool, str, int]]:
    """All elements and texts of a page in order: (path, sibling before, first of its kind, text, letters in links).

    Elements have no text.  White space inside a text is one space, and references are decoded.
    Missing end tags are implied as in HTML; scripts, styles, comments and form fields are skipped.
    """
    stack = [Element("", "")]
    words: list[str] = []
    linked, in_link = 0, False

    def text() -> Iterator[tuple[str, str, bool, str, int]]:
        nonlocal linked
        whole = " ".join(references.unescape("".join(words)).split()) if words else ""
        words.clear()
        if whole:
            yield *stack[-1].follow(TEXT), whole, linked
        linked = 0

    for token in TOKENS(page):
        raw, ends, tag, attributes, plain = token.groups()
        if plain:
            words.append(plain)
            linked += len(plain) if in_link else 0
        elif tag:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    in_link = not ends
                elif tag == "br":
                    words.append(" ")
                continue
            yield from text()
            if ends:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
                del stack[at or len(stack) :]
                continue
            if stack[-1].tag == "p" or stack[-1].tag in HEADINGS and tag in HEADINGS:
                stack.pop()
            if tag in CLOSES:
                siblings, limits = CLOSES[tag]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in limits:
                        break
                    if stack[i].tag in siblings:
                        del stack[i:]
                        break
            seen = stack[-1].follow(signature(tag, attributes))
            yield *seen, "", 0
            if tag not in VOID and not attributes.endswith("/"):
                stack.append(Element(tag, seen[0]))
    yield from text()


def observed(pages: DataFrame) -> DataFrame:
    """How often each element and text slot occurs on the pages of each host, and after which sibling."""

    def observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str, str], list[int]] = {}

        def rows() -> pd.DataFrame:
            out = [(*key, *counts) for key, counts in seen.items()]
            seen.clear()
            return pd.DataFrame(out, columns=["host", "path", "before", "times", "parents", "letters", "linked", "low", "high"])

        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                for path, before, first, text, linked in aligned(page or ""):
                    said = xxh3_64_intdigest(text.encode()) >> 1
                    counts = seen.get((host, path, before))
                    if counts is None:
                        seen[host, path, before] = [1, int(first), len(text), linked, said, said]
                        continue
                    counts[0] += 1
                    counts[1] += first
                    counts[2] += len(text)
                    counts[3] += linked
                    if said < counts[4]:
                        counts[4] = said
                    elif said > counts[5]:
                        counts[5] = said
            if len(seen) > 100_000:
                yield rows()
        yield rows()

    found = pages.select("host", "html").mapInPandas(observe, "host string, path string, before string, times long, parents long, letters long, linked long, low long, high long")
    return found.groupBy("host", "path", "before").agg(*(F.sum(c).alias(c) for c in ("times", "parents", "letters", "linked")), F.min("low").alias("low"), F.max("high").alias("high"))


@dataclass
class Part:
    """An element or a text slot of a wrapper."""

    times: int = 0
    parents: int = 0  # parent elements that have it
    letters: int = 0
    linked: int = 0
    low: int = 2**63
    high: int = -1
    after: set[str] = field(default_factory=set)
    children: dict[str, Part] = field(default_factory=dict)

    def add(self, before: str, times: int, parents: int, letters: int, linked: int, low: int, high: int) -> None:
        self.times += times
        self.parents += parents
        self.letters += letters
        self.linked += linked
        self.low, self.high = min(self.low, low), max(self.high, high)
        self.after.add(before)

    def groups(self) -> list[list[str]]:
        """The children in order; those that follow each other in both orders stand together."""
        reached: dict[str, set[str]] = {}
        for name in self.children:
            todo, earlier = [name], set()
            while todo:
                for other in self.children[todo.pop()].after & self.children.keys() - earlier:
                    earlier.add(other)
                    todo.append(other)
            reached[name] = earlier
        together = {n: tuple(sorted({n} | {m for m in reached[n] if n in reached[m]})) for n in self.children}
        return [list(g) for g in sorted(set(together.values()), key=lambda g: (len(reached[g[0]] | set(g)), g))]

    def expression(self) -> str:
        """The children as a regular expression without alternatives."""
        out = []
        for group in self.groups():
            items = []
            for name in group:
                part = self.children[name]
                inner = part.expression()
                item = f"{name}({inner})" if inner else name
                optional, repeated = part.parents < self.times or len(group) > 1, part.times > part.parents and len(group) == 1
                items.append(item + ("*" if optional and repeated else "?" if optional else "+" if repeated else ""))
            out.append(f"[{' '.join(items)}]*" if len(group) > 1 else items[0])
        return " ".join(out)


def wrapper_of(rows: Iterable[tuple], pages: int) -> Part:
    """The wrapper of ``pages`` pages from rows (path, before, counts...)."""
    root = Part(times=pages)
    for path, *counts in rows:
        part = root
        for name in path.split("/")[1:]:
            part = part.children.setdefault(name, Part())
        part.add(*counts)
    return root


def article_of(wrapper: Part) -> str:
    """Path of the element that holds the article, from the root down to where the text divides.

    Elements that are apart don't count.  ``article`` and ``main`` win over other elements if at
    least half of the pages have them; else the child with at least half of the text outside links
    is entered.
    """

    def letters(part: Part, inside: bool) -> int:
        return part.letters - part.linked + sum(letters(p, inside) for name, p in part.children.items() if not is_apart(name, inside))

    path, part = "", wrapper
    while True:
        sizes = {n: letters(p, False) for n, p in part.children.items() if n.split(".")[0] in CONTAINERS and not is_apart(n, False)}
        usual = {n: size for n, size in sizes.items() if 2 * part.children[n].parents >= part.times}
        marked = {n: size for n, size in usual.items() if n.split(".")[0] in ("article", "main") or "main" in n.split(".")[1:]}
        chosen = max(sorted(marked or sizes), key=(marked or sizes).get, default=None)
        if chosen is None or not marked and (2 * sizes[chosen] < letters(part, False) or part.children[chosen].times > part.children[chosen].parents):
            return path
        path, part = f"{path}/{chosen}", part.children[chosen]


def layout_texts(wrapper: Part, article: str, least: int = 8) -> list[str]:
    """Paths of texts that stand in every article, in at least ``least`` of them, and are always equal; headings are left aside.

    If no text differs, the pages are copies of each other and none of it is layout.
    """
    part = wrapper
    for name in article.split("/")[1:]:
        part = part.children[name]
    least = max(part.times, least)
    found, differing = [], False
    todo = [(article, part)]
    while todo:
        path, part = todo.pop()
        todo += [(f"{path}/{name}", p) for name, p in part.children.items()]
        if path.endswith("/" + TEXT):
            same = part.low == part.high
            differing |= not same
            if same and part.times >= least and not HEADINGS & {n.split(".")[0] for n in path.split("/")}:
                found.append(path)
    return sorted(found) if differing else []


def wrappers(pages: DataFrame, rare: float = 0.01) -> DataFrame:
    """(host, pages, wrapper, article, layout): what the pages of each host have in common.

    ``pages`` has (host, html).  All pages take part.  Elements that occur less than once in
    1/``rare`` pages of their host are left out of its wrapper, which so stays small however
    many pages there are; pages without the article found here are judged by themselves.
    """
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = saved(observed(pages), "page-elements")
    usual = counts.groupBy("host", "path").agg(F.sum("parents").alias("all")).join(sizes, "host").where(F.col("all") >= F.col("pages") * rare)
    usual = counts.join(usual.select("host", "path", "pages"), ["host", "path"])

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        pages = int(rows["pages"].iloc[0])
        wrapper = wrapper_of(rows[["path", "before", "times", "parents", "letters", "linked", "low", "high"]].itertuples(index=False, name=None), pages)
        article = article_of(wrapper)
        return pd.DataFrame([(rows["host"].iloc[0], wrapper.expression(), article, layout_texts(wrapper, article))], columns=["host", "wrapper", "article", "layout"])

    inferred = usual.groupBy("host").applyInPandas(infer, "host string, wrapper string, article string, layout array<string>")
    return sizes.join(inferred, "host", "left")


def main_text(page: str, article: str | None, layout: Iterable[str]) -> str:
    """The texts inside ``article``, one line each, without parts that are apart and without ``layout``."""
    texts = [(path, before, first, text, linked) for path, before, first, text, linked in aligned(page) if text]
    if article is None or not any(path.startswith(article + "/") for path, *_ in texts):
        own = wrapper_of(((path, before, 1, first, len(text), linked, 0, 0) for path, before, first, text, linked in aligned(page)), 1)
        article, layout = article_of(own), ()
    depth, skipped = article.count("/"), set(layout)
    in_article = any(n.split(".")[0] in ("article", "main") for n in article.split("/"))
    return "\n".join(
        text
        for path, _, _, text, _ in texts
        if path.startswith(article + "/") and path not in skipped and not any(is_apart(n, in_article) for n in path.split("/")[depth + 1 : -1])
    )


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of every page, one line for each block.

    ``pages`` has (page_id, url, html).  Pages belong together if their URLs name the same host;
    those without a URL form one more group.  Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments are left out.  A missing or empty page has an empty
    text; repeated rows are all returned.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    found = saved(wrappers(named), "page-wrappers").select("host", "pages", "article", "layout")

    @F.pandas_udf("string")
    def extract(pages: pd.Series, articles: pd.Series, layouts: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, a, () if l is None else l) for p, a, l in zip(pages, articles, layouts)], dtype=object)

    texts = attach_groups(named, found, ["host"], "pages").select("page_id", "url", extract(F.coalesce("html", F.lit("")), "article", "layout").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all of ``pages``."""
    return main_texts(table(spark, tables, "pages"))
