"""Reducing an HTML page to its article text with native column expressions.

The steps, with tag names matched case-insensitively and broken markup
tolerated:

1. remove ``script`` and ``style`` elements and comments, then ``head``,
   ``nav``, ``header``, ``footer`` and ``aside`` elements, nested ones too;
2. keep the first ``article`` element if there is one, else all that is left;
3. a paragraph runs from a ``<p>`` tag to the next ``<p>``, ``</p>`` or the end;
4. in each, ``<br>`` becomes a space, other tags go, character references are
   decoded in one left-to-right pass (so ``&amp;lt;`` gives ``&lt;``), and
   white space collapses to one space and is trimmed;
5. paragraphs that are empty, or whose link text is more than half their
   length, are dropped;
6. the rest are joined with a blank line; a page without paragraphs gives ``''``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named character references that are decoded: those of HTML 5.  The common ones
# of HTML 4 stand first, as a map is searched from its start.
NAMED_REFERENCES = {f"&{name};": chr(code) for name, code in name2codepoint.items()}
NAMED_REFERENCES |= {f"&{name}": text for name, text in html5.items() if name.endswith(";")}

# The rest of a tag after its name; a quoted attribute value may hold ">".
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_SCRIPTS = rf"(?is)<(script|style)\b{_REST}.*?(?:</\1\s*>|$)|<!--.*?(?:-->|$)"
_BLOCK_TAG = r"(?i)<(/?)(?:head|nav|header|footer|aside)\b"
# A block without another of its name inside.
_INNER_BLOCK = rf"(?i)<(head|nav|header|footer|aside)\b{_REST}(?:[^<]++|<(?!/?\1\b))*+</\1\s*>"
_ARTICLE_OPEN = r"(?i)<article\b"
_ARTICLE_OPEN_HERE = r"(?i)^<article\b"
_BEFORE_ARTICLE_TAG = r"(?i)(?=</?article\b)"
_P_OPEN = rf"(?i)<p\b{_REST}"
_P_CLOSE = r"(?i)</p\s*>"
_BR = rf"(?i)<br\b{_REST}"
_TAG = rf"<[A-Za-z/!?]{_REST}"
_ANCHOR = rf"(?is)<a\b{_REST}(.*?)(?:</a\s*>|$)"
_REFERENCE_PIECES = r"&#[0-9]{1,8};|&#[xX][0-9a-fA-F]{1,8};|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"


def _code_point_text(code: Column) -> Column:
    # A code point as text; invalid code points become U+FFFD.
    valid = (code > 0) & (code <= 0x10FFFF) & ~((code >= 0xD800) & (code <= 0xDFFF))
    safe = F.when(valid, code).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def decode_references(text: Column) -> Column:
    """Decode named and numeric character references in one pass."""
    names = F.from_json(F.lit(json.dumps(NAMED_REFERENCES)), "map<string,string>")
    pieces = F.regexp_extract_all(text, F.lit(_REFERENCE_PIECES), 0)

    def one(p: Column) -> Column:
        return (
            F.when(
                p.startswith("&#x") | p.startswith("&#X"),
                _code_point_text(F.conv(F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);$", 1), 16, 10).cast("long")),
            )
            .when(p.startswith("&#"), _code_point_text(F.regexp_extract(p, r"^&#([0-9]+);$", 1).cast("long")))
            .when(p.startswith("&") & (F.length(p) > 2), F.coalesce(F.element_at(names, p), p))
            .otherwise(p)
        )

    return F.array_join(F.transform(pieces, one), "")


def clean_fragment(html: Column) -> Column:
    """Text of an HTML fragment: ``<br>`` as a space, tags removed, references
    decoded, white space collapsed and trimmed."""
    text = F.regexp_replace(F.regexp_replace(html, _BR, " "), _TAG, "")
    text = decode_references(text)
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.regexp_replace(text, r"^ | $", "")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    # use(value), with value computed once however often it is used.
    return F.get(F.transform(F.array(value), use), 0)


def _without_blocks(body: Column) -> Column:
    # Each pass removes the innermost blocks, so the deepest nesting tells how many are needed.
    depth = F.aggregate(
        F.regexp_extract_all(body, F.lit(_BLOCK_TAG), 1),
        F.struct(F.lit(0).alias("open"), F.lit(0).alias("most")),
        lambda acc, slash: _deeper(acc, F.greatest(acc["open"] + F.when(slash == "", 1).otherwise(-1), F.lit(0))),
        lambda acc: acc["most"],
    )
    passes = F.array_repeat(F.lit(0), depth)
    return F.aggregate(passes, body, lambda left, _: F.regexp_replace(left, _INNER_BLOCK, ""))


def _deeper(acc: Column, opened: Column) -> Column:
    return F.struct(opened.alias("open"), F.greatest(acc["most"], opened).alias("most"))


def _first_article(body: Column) -> Column:
    """The inside of the first article element, up to the end tag that closes it."""

    def follow(acc: Column, piece: Column) -> Column:
        depth = acc["depth"] + F.when(piece.rlike(_ARTICLE_OPEN_HERE), 1).when(piece.startswith("</") & (acc["depth"] > 0), -1).otherwise(0)
        begins = (acc["first"] < 0) & (depth == 1)
        ends = (acc["last"] < 0) & (acc["first"] >= 0) & (depth == 0)
        return F.struct(
            (acc["at"] + 1).alias("at"),
            depth.alias("depth"),
            F.when(begins, acc["at"]).otherwise(acc["first"]).alias("first"),
            F.when(ends, acc["at"]).otherwise(acc["last"]).alias("last"),
        )

    def inside(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("depth"), F.lit(-1).alias("first"), F.lit(-1).alias("last"))
        found = F.aggregate(pieces, start, follow, lambda acc: F.struct(
            acc["first"].alias("first"), F.when(acc["last"] < 0, acc["at"]).otherwise(acc["last"]).alias("last")
        ))
        text = _bind(found, lambda f: F.array_join(F.slice(pieces, f["first"] + 1, f["last"] - f["first"]), ""))
        return F.regexp_replace(text, _ARTICLE_OPEN_HERE + _REST, "")

    return _bind(F.split(body, _BEFORE_ARTICLE_TAG), inside)


def article_text(html: Column) -> Column:
    """The article text of an HTML page (see the module notes)."""
    body = _bind(F.regexp_replace(html, _SCRIPTS, ""), _without_blocks)
    body = _bind(body, lambda b: F.when(b.rlike(_ARTICLE_OPEN), _first_article(b)).otherwise(b))
    # Everything before the first <p> tag is not a paragraph.
    chunks = F.slice(F.split(body, _P_OPEN), 2, 1 << 30)
    paragraphs = F.transform(chunks, lambda c: F.split(c, _P_CLOSE, 2)[0])

    def keep(p: Column) -> Column:
        text = clean_fragment(p)
        link_chars = F.aggregate(
            F.regexp_extract_all(p, F.lit(_ANCHOR), 1),
            F.lit(0),
            lambda acc, a: acc + F.length(clean_fragment(a)),
        )
        return F.struct(text.alias("text"), link_chars.alias("link_chars"))

    scored = F.transform(paragraphs, keep)
    kept = F.filter(
        scored,
        lambda s: (F.length(s["text"]) > 0) & ~(s["link_chars"] * 2 > F.length(s["text"])),
    )
    return F.array_join(F.transform(kept, lambda s: s["text"]), "\n\n")


def looks_like_html(text: Column) -> Column:
    """True when the text holds an opening html, head, body, article, div or p
    tag, i.e. it is a raw page rather than cleaned text."""
    return text.rlike(r"(?i)<(html|head|body|article|div|p)[>\s]")
