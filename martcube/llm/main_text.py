"""The main text of web pages, found with wrappers inferred from the pages of each host.

After Crescenzi, Mecca and Merialdo (2001): pages of one host come from few
templates, so their token streams are aligned one after the other into a
regular expression without unions.  Tokens that some page lacks become optional,
runs of equal groups become repeated groups, and text that differs between pages
becomes a slot.  The container whose slots hold most of the text is the host's
article.  Menus, notices and the like are known by their tags and class names,
unless most of the host's slot text would go with them.

Wrappers can be merged like pages.  Each task first merges the pages it reads,
so a host of any size is only a few wrappers for the final merge.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcube.llm.documents import content
from martcube.llm.tables import stored

_RAW = "script|style|noscript|template|textarea|svg|iframe|title|select|button|object|math|canvas|audio|video"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_CONTAINERS = set("article aside body center details dialog div fieldset footer form header main menu nav section table ul ol dl".split())
_APART = set("aside dialog fieldset footer form menu nav".split())
_APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu"
    r"|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|respond|search|share|sharing|sidebar|social"
    r"|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_ARTICLE = ("+article", "+main")
#: Their names tell of the page's layout.
_WHOLE = ("body", "main")
#: Longest run of tokens that is looked for as a repeated group.
_GROUP = 8


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """The page as tokens: ``+name`` and ``-name`` for containers, else the tag and text of a block."""
    parts: list[str] = []
    tag, at, open_names = "text", 0, []

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tag, text

    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        closing, name = token[2], (token[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        yield from flush()
        tag = "text" if closing else name
        if name not in _CONTAINERS:
            continue
        if not closing:
            names = " ".join(sorted("".join(m.groups("")[1:]) for m in _NAMES.finditer(token[4])))
            open_names.append((name, f"{name} {re.sub('[0-9]+', '#', names)}".strip()))
            yield "+" + open_names[-1][1], ""
        elif any(name == n for n, _ in open_names):
            while True:
                n, full = open_names.pop()
                yield "-" + full, ""
                if n == name:
                    break
    parts.append(page[at:])
    yield from flush()


def _stands_apart(key: str) -> bool:
    name, _, names = key[1:].partition(" ")
    return name in _APART or name not in _WHOLE and bool(names and _APART_NAMES.search(names))


# A wrapper is a list of tokens [key, optional, repeated, text, length].  ``text`` marks the one text that
# all pages have there, and is None for a slot; ``length`` sums the characters seen.


def _merged(a: list, b: list) -> list:
    text = a[3] if a[3] == b[3] else None
    return [a[0], a[1] or b[1], a[2] or b[2], text, a[4] + b[4]]


def _fold(wrapper: list) -> list:
    """Turn equal groups of tokens that follow each other into one repeated group."""
    for width in range(1, _GROUP + 1):
        out: list = []
        for token in wrapper:
            out.append(token)
            group, before = out[-width:], out[-2 * width : -width]
            if len(before) == width and [t[0] for t in group] == [t[0] for t in before]:
                depth = [t[0][0] for t in group]
                if depth.count("+") == depth.count("-") and (width == 1 or depth[0] == "+"):
                    out[-2 * width :] = [[*_merged(x, y)[:2], True, None, x[4] + y[4]] for x, y in zip(before, group)]
        wrapper = out
    return wrapper


def page_wrapper(page: str) -> list:
    """The wrapper that fits one page."""
    return _fold([[key, False, False, crc32(text.encode()), len(text)] for key, text in blocks(page)])


def align(a: list, b: list) -> list:
    """The wrapper that fits whatever ``a`` or ``b`` fits."""
    keys_a, keys_b = [t[0] for t in a], [t[0] for t in b]
    if keys_a == keys_b:
        return [_merged(x, y) for x, y in zip(a, b)]
    out: list = []
    for what, i, j, k, m in SequenceMatcher(None, keys_a, keys_b, autojunk=False).get_opcodes():
        if what == "equal":
            out += [_merged(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[t[0], True, *t[2:]] for t in a[i:j] + b[k:m]]
    return _fold(out)


def _slot_texts(wrapper: list) -> Iterator[tuple[list[str], int]]:
    """The open containers and the length of every slot; of every text if there are no slots."""
    slots = any(t[3] is None for t in wrapper)
    stack: list[str] = []
    for key, _, _, text, length in wrapper:
        if key[0] == "+":
            stack.append(key)
        elif key[0] == "-":
            if "+" + key[1:] in stack:
                del stack[len(stack) - 1 - stack[::-1].index("+" + key[1:]) :]
        elif text is None or not slots:
            yield list(stack), length


def main_parts(wrapper: list) -> list[str]:
    """Containers with the tag or name of a part that stands apart, which yet hold most of the slot text.

    A layout with the class ``has-sidebar`` is one.  Text in a further such part
    inside does not count for the outer one, so a list of comments is none.
    """
    texts = list(_slot_texts(wrapper))
    found: list[str] = []
    while True:
        plain, held = 0, {}
        for stack, length in texts:
            apart = [k for k in stack if _stands_apart(k) and k not in found]
            if apart:
                # A form may hold a whole page; the other tags say clearly what they are.
                if apart[-1][1:].split(" ")[0] not in _APART - {"form"}:
                    held[apart[-1]] = held.get(apart[-1], 0) + length
            else:
                plain += length
        largest = max(held, key=lambda k: (held[k], k), default="")
        if not largest or held[largest] <= plain:
            return found
        found.append(largest)


def article_container(wrapper: list, kept: Sequence[str] = ()) -> str:
    """The key of the container that holds the main text; empty if no container does.

    The containers in ``kept`` do not stand apart.
    """
    held: dict[str, int] = {}
    depth: dict[str, int] = {}
    total = 0
    for stack, length in _slot_texts(wrapper):
        for at, key in enumerate(stack):
            depth[key] = max(depth.get(key, 0), at + 1)
        if not any(_stands_apart(k) and k not in kept for k in stack):
            total += length
            for container in set(stack):
                held[container] = held.get(container, 0) + length
    named = [k for k in held if k.split(" ")[0] in _ARTICLE and held[k] >= total / 2]
    most = named or [k for k in held if held[k] >= 0.9 * total]
    return max(most, key=lambda k: (held[k] if named else depth[k], k), default="")


def text_in(page: str, container: str, kept: Sequence[str] = ()) -> str:
    """The blocks inside the container, without parts that stand apart; of the whole page if it has no such container."""
    inside, everywhere, stack = [], [], []
    for key, text in blocks(page):
        if key[0] == "+":
            apart = _stands_apart(key) and key not in kept
            stack.append((key, apart or key == "+header" and not any(k == container for k, _ in stack)))
        elif key[0] == "-":
            stack.pop()
        elif not any(apart for _, apart in stack):
            everywhere.append(text)
            if any(k == container for k, _ in stack):
                inside.append(text)
    return "\n".join(inside or everywhere)


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def _merge_all(wrappers: Iterable[list]) -> list:
    merged: list | None = None
    for wrapper in wrappers:
        merged = wrapper if merged is None else align(merged, wrapper)
    return merged or []


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, container, kept)`` for every host of ``pages`` (host, html)."""

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                wrapper = page_wrapper(page)
                found[host] = align(found[host], wrapper) if host in found else wrapper
        yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]}, dtype=object)

    def final(part: pd.DataFrame) -> pd.DataFrame:
        wrapper = _merge_all(map(json.loads, sorted(part["wrapper"])))
        kept = main_parts(wrapper)
        return pd.DataFrame({"host": part["host"].iloc[:1], "container": [article_container(wrapper, kept)], "kept": [kept]})

    partial = pages.mapInPandas(own, "host string, wrapper string")
    return partial.groupBy("host").applyInPandas(final, "host string, container string, kept array<string>")


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(<id>, <url>, text, n_chars)``: the article of every page, its blocks joined by line ends.

    Character references are decoded and white space inside a block becomes one
    space.  Null html counts as an empty page and gives an empty text.  Pages
    without a host in their url share one wrapper.  Repeated rows are kept;
    further columns are ignored.
    """
    own = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), _host(url).alias("host"), content(html).alias("html"))
    # As a stored table its size is known: it is broadcast while small, and a large host's pages can be split after.
    wrappers = stored(infer_wrappers(own.select("host", "html")), "wrappers")

    @F.pandas_udf("string")
    def text(page: pd.Series, container: pd.Series, kept: pd.Series) -> pd.Series:
        return pd.Series([text_in(p, c, list(k)) for p, c, k in zip(page, container, kept)], dtype=object)

    found = own.join(wrappers, "host").select("id", "url", text("html", "container", "kept").alias("text"))
    return found.select(
        F.col("id").alias(id), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars")
    )
