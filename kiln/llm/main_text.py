"""Main text of web pages by template deduction over the pages of each host.

Tags of a page are tokens, told apart by their path of tags and classes. Tokens
whose number of occurrences agrees on every page of a host form an equivalence
class: they come from the same part of the host's template. Classes nest along
the paths. Lines of text are tokens as well; a line that stands on every page of a
host belongs to the template and is left out, whatever it is called.
The deepest template element that occurs once a page and holds all other running
text of the host, titles and leads included, is the slot of the article; what
remains in that slot, without the template's own furniture, is the main text.

An occurrence vector is never collected: pages add a hash of (page, count) to
each token's signature, and equal signatures mean equal vectors. So a host of
any size is summed up map-side, one row per token and task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Container, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kiln.llm.urls import host_of
from kiln.operators.joins import join_dealt, stored
from kiln.session import read_table

LEAST_PAGES = 3  # on which a line must stand to count as the template's

# Elements whose content is never text of the article.
_HIDDEN = "script style noscript template svg iframe object head title textarea select button form nav footer aside menu dialog".split()
# Names in class, id or role for furniture, also in parts joined by hyphens ("cookie-notice", "site-footer").
_FURNITURE = "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices pagination popup promo related reply replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
_BESIDE = "area bar block box container inner item items link links list outer section site top wrap wrapper".split()
_INLINE = "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
_VOID = "area base br col embed hr img input link meta param source track wbr".split()
# What an opening tag closes if it is still open.
_CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_CLOSES |= dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split(), "p")
_CLOSES = {tag: frozenset(closed.split()) for tag, closed in _CLOSES.items()}
_SCOPE = frozenset("article aside body div footer form header html li main nav ol section table td th ul".split())

_hidden, _furniture, _beside, _inline, _void = map(frozenset, (_HIDDEN, _FURNITURE, _BESIDE, _INLINE, _VOID))
_shown = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())  # whatever they are called
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[-_]+")


def _is_furniture(name: str) -> bool:
    parts = set(_PART.split(name)) - {""}
    return bool(parts & _furniture) and parts <= _furniture | _beside


def _names(attributes: str) -> tuple[str, bool]:
    """The class for the path, and whether class, id or role name furniture."""
    css, furniture = "", False
    for name, *values in _NAMED.findall(attributes):
        value = "".join(values).lower()
        furniture = furniture or any(map(_is_furniture, value.split()))
        css = "." + ".".join(sorted(value.replace("/", "|").split())) if name.lower() == "class" and value.split() else css
    return css, furniture


def walk(html: str) -> Iterator[tuple[str, list[tuple[str, str, bool]], str]]:
    """Goes through a page: ("open", stack, path), ("text", stack, text) and ("break", stack, "").

    The stack holds (tag, path, hidden) of the open elements. Breaks stand where
    a block begins or ends. Scripts, styles, comments and markup give nothing.
    """
    stack: list[tuple[str, str, bool]] = []
    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            yield "text", stack, html[at : token.start()]
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _inline:
            yield "break", stack, ""
        elif tag == "br":
            yield "text", stack, " "
        if token[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        closed = _CLOSES.get(tag, ())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in closed:
                del stack[k:]
                break
            if stack[k][0] in _SCOPE:
                break
        css, furniture = _names(token[4]) if token[4] else ("", False)
        path = f"{stack[-1][1] if stack else ''}/{tag}{css}"
        inside = any(name in ("article", "main") for name, _, _ in stack)
        hidden = bool(stack and stack[-1][2]) or tag in _hidden or (tag == "header" and not inside) or (furniture and tag not in _shown)
        if tag in _void:
            continue
        stack.append((tag, path, hidden))
        if tag not in _inline:
            yield "open", stack, path
    if at < len(html):
        yield "text", stack, html[at:]


def plain(parts: list[str]) -> str:
    """The text of a line: character references decoded, white space collapsed."""
    return " ".join(unescape("".join(parts)).split())


def line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) >> 1


def tokens(html: str) -> tuple[dict[str, list[int]], dict[int, int]]:
    """Occurrences of every block element's path, with size and CRC-32 of the running text directly in it, and the hash and size of every line.

    Text outside of all block elements has the path "".
    """
    found: dict[str, list[int]] = {}
    lines: list[list[str]] = [[]]
    for kind, stack, content in walk(html):
        if kind == "break":
            lines.append([])
        elif kind == "text" and not (stack and stack[-1][2]):
            lines[-1].append(content)
        if kind == "open":
            found.setdefault(content, [0, 0, 0])[0] += 1
        elif kind == "text" and not (stack and stack[-1][2]) and (content := content.strip()):
            entry = found.setdefault(next((path for tag, path, _ in reversed(stack) if tag not in _inline), ""), [0, 0, 0])
            entry[1] += len(content)
            entry[2] = zlib.crc32(content.encode("utf-8", "replace"), entry[2])
    return found, {line_hash(line): len(line) for line in map(plain, lines) if line}


def text_in(html: str, slot: str | None, template: Container[int] = ()) -> str:
    """The lines within a slot, joined by empty lines; within the whole page if it has no such slot.

    Lines whose hash is in ``template`` are left out.
    """
    blocks: list[list[str]] = [[]]
    within: list[list[str]] = [[]]
    seen = False
    for kind, stack, content in walk(html):
        if kind == "text":
            if stack and stack[-1][2]:
                continue
            blocks[-1].append(content)
            if slot and any(path == slot for _, path, _ in stack):
                within[-1].append(content)
        elif kind == "break":
            blocks.append([])
            within.append([])
        else:
            seen = seen or content == slot
    clean = (plain(parts) for parts in (within if seen else blocks) if parts)
    return "\n\n".join(line for line in clean if line and not (template and line_hash(line) in template))


def article_slots(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """The template of every host: (host, slot, lines), with the path of the article's slot and the hashes of its own lines.

    A slot belongs to an equivalence class of two tokens or more, stands on at
    least half of the host's pages, once on each, and holds all running text of
    the host but what every page repeats. Of several, the deepest is taken. A
    host without such an element has no slot.

    Template lines stand on every page of a host with ``LEAST_PAGES`` or more. If
    they make up most of its text, the pages are copies of each other, and the
    lines are no template.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[str, str], list[int]] = {}
            for host, page, content in zip(*(c.to_pylist() for c in batch.columns)):
                paths, lines = tokens(content or "")
                for line, size in lines.items():
                    entry = total.setdefault((host, line), [0, 0, 0, 0, 0, 0])
                    entry[0] += 1
                    entry[2] += size
                total.setdefault((host, None), [0, 0, 0, 0, 0, 0])[0] += 1
                for path, (count, size, text) in paths.items():
                    entry = total.setdefault((host, path), [0, 0, 0, 0, text, text])
                    entry[0] += 1
                    entry[1] += count
                    entry[2] += size
                    entry[3] += ((page * 0x9E3779B97F4A7C15 + count * 0xBF58476D1CE4E5B9) * 0x94D049BB133111EB >> 20) % (1 << 32)
                    entry[4:] = min(entry[4], text), max(entry[5], text)
            keys, values = list(total), list(total.values())
            columns = [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] if isinstance(k[1], str) else None for k in keys], pa.string())]
            columns.append(pa.array([k[1] if isinstance(k[1], int) else None for k in keys], pa.int64()))
            columns += [pa.array([v[i] for v in values], pa.int64()) for i in range(6)]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "line", "pages", "occurrences", "size", "vector", "low", "high"])

    rows = pages.select(host_of(F.col(f"`{url}`")).alias("host"), F.xxhash64(F.col(f"`{url}`"), F.col(f"`{html}`")).alias("page"), F.col(f"`{html}`").alias("html"))
    parts = stored(rows.mapInArrow(summed, "host string, path string, line long, pages long, occurrences long, size long, vector long, low long, high long"), "page-tokens")
    sums = [F.sum(c).alias(c) for c in ("pages", "occurrences", "size", "vector")]
    paths = parts.where("path IS NOT NULL").groupBy("host", "path").agg(*sums, F.min("low").alias("low"), F.max("high").alias("high"))
    by_host = Window.partitionBy("host")
    paths = paths.withColumns({"of_pages": F.max("pages").over(by_host), "members": F.count(F.lit(1)).over(Window.partitionBy("host", "pages", "vector")), "key": F.concat("path", F.lit("/"))})
    repeated = (F.col("pages") > 1) & (F.col("pages") == F.col("of_pages")) & (F.col("low") == F.col("high"))
    own = F.when((F.col("size") > 0) & ~repeated, F.col("key"))
    # What the first and the last path in order begin with, all paths between them begin with too.
    paths = paths.withColumns({"first": F.min(own).over(by_host), "last": F.max(own).over(by_host)})
    slots = paths.where("path <> '' AND members > 1 AND pages = occurrences AND 2 * pages >= of_pages AND startswith(first, key) AND startswith(last, key)")
    slots = slots.groupBy("host").agg(F.max_by("path", F.length("path")).alias("slot"))

    hosts = parts.where("path IS NULL").groupBy("host").agg(F.sum(F.when(F.col("line").isNull(), F.col("pages"))).alias("of_pages"), F.sum("size").alias("of_size"))
    lines = parts.where("line IS NOT NULL").groupBy("host", "line").agg(F.sum("pages").alias("pages"), F.sum("size").alias("size"))
    lines = lines.where(F.col("pages") >= LEAST_PAGES).join(hosts, "host").where("pages = of_pages")
    lines = lines.groupBy("host").agg(F.collect_list("line").alias("lines"), F.sum("size").alias("size"), F.max("of_size").alias("of_size"))
    return slots.join(lines.where("2 * size <= of_size").select("host", "lines"), "host", "full")


@F.arrow_udf(StringType())
def _text(html: pa.Array, slot: pa.Array, lines: pa.Array) -> pa.Array:
    return pa.array([text_in(h or "", s, frozenset(own or ())) for h, s, own in zip(html.to_pylist(), slot.to_pylist(), lines.to_pylist())], pa.string())


def extract(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Adds ``text``, the main text, and ``n_chars``, its code points, to every page.

    Pages without text, and null pages, get an empty text. Pages whose URL is
    null or has no host form a group of their own. Input columns with these two
    names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("text", "n_chars") or c in (html, url)]
    keyed = pages.select(*kept, host_of(F.col(f"`{url}`")).alias("_host"))
    # One row for each host. It is sent to all tasks while it is small, and dealt to them in copies when it is not.
    found = join_dealt(keyed, article_slots(pages, html, url).toDF("_host", "_slot", "_lines"), ["_host"])
    found = found.withColumn("_text", _text.asNondeterministic()(F.col(f"`{html}`"), F.col("_slot"), F.col("_lines")))
    names = [c for c in pages.columns if c not in ("text", "n_chars")]
    return found.select(*[F.col(f"`{c}`") for c in names], F.col("_text").alias("text"), F.length("_text").alias("n_chars"))


def main_text_job(spark, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, tables, "pages").select("page_id", "url", "html")).drop("html")
