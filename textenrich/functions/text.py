"""Token, sentence and mention expressions over whole texts.

Everything here is a native column expression: the tokenizer is one
``regexp_extract_all`` over the whole text and sentences are cut from the
token array with ``slice``, so a document is processed inside its own row with
no shuffle and no Python.  Work per document is linear in its token count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern, tried alternative by alternative at each point, leftmost
# first: upper-case initialisms (U.S.), the fixed abbreviations below, numbers
# with inner separators (5,177 and 10:30), words with inner hyphens, the
# possessive ending, and any other single non-space character.  Valid in both
# Java regex and RE2.
TOKEN_PATTERN = (
    r"(?:\p{Lu}\.){2,}"
    r"|(?:Dr|Mrs|Mr|Ms|Prof|St|Jan|Feb|Aug|Sept|Oct|Nov|Dec|Inc|Corp)\."
    r"|[0-9]+(?:[.,:][0-9]+)+"
    r"|[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*"
    r"|['’]s[\p{L}\p{N}]*"
    r"|[^\p{Z}\t\n\r\f\x0B]"
)

# A character that no token holds.
BETWEEN_TOKENS = r"[\p{Z}\t\n\r\f\x0B]"

# Tokens that end a sentence when the next token is not one of them.
SENTENCE_END = (".", "!", "?")


def tokens_of(text: Column) -> Column:
    """The token texts of ``text`` in order; an empty text gives ``[]``."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def spaced_tokens_of(text: Column) -> Column:
    """The tokens of ``text`` as in ``tokens_of``, each with the white space after it.

    Only white space lies between tokens, so joined they give the text from its first
    token on.
    """
    return F.regexp_extract_all(text, F.lit(f"(?:{TOKEN_PATTERN}){BETWEEN_TOKENS}*"), 0)


def sentence_starts(tokens: Column) -> Column:
    """0-based indexes where sentences start: 0, then every token that follows
    a sentence-end token and is not one itself.

    ``tokens`` should be a column computed in an earlier projection, so the
    tokenizer is not re-evaluated inside the lambda.
    """
    ends = F.array(*[F.lit(x) for x in SENTENCE_END])
    marked = F.transform(
        tokens,
        lambda t, i: F.when(
            (i > 0) & F.array_contains(ends, F.get(tokens, i - 1)) & ~F.array_contains(ends, t),
            i,
        ).otherwise(F.lit(-1)),
    )
    return F.concat(F.array(F.lit(0)), F.filter(marked, lambda i: i > 0))


def sentences(tokens: Column, starts: Column) -> Column:
    """``array<struct<sent, start, words>>``: the token array cut at ``starts``."""
    n = F.size(tokens)
    return F.transform(
        starts,
        lambda s, k: F.struct(
            k.alias("sent"),
            s.alias("start"),
            F.slice(tokens, s + 1, F.coalesce(F.get(starts, k + 1), n) - s).alias("words"),
        ),
    )


def token_structs(sents: Column, lookahead: int = 0) -> Column:
    """Flatten sentences into ``array<struct<pos, sent, text[, next]>>``.

    With ``lookahead > 0`` each token also carries ``next``, up to that many
    following token texts of its own sentence, which is what a phrase match
    starting at the token needs.
    """

    def one(snt: Column) -> Column:
        def token(w: Column, j: Column) -> Column:
            fields = [
                (snt["start"] + j).alias("pos"),
                snt["sent"].alias("sent"),
                w.alias("text"),
            ]
            if lookahead > 0:
                fields.append(F.slice(snt["words"], j + 2, F.lit(lookahead)).alias("next"))
            return F.struct(*fields)

        return F.transform(snt["words"], token)

    return F.flatten(F.transform(sents, one))


def render_parts(parts: Column) -> Column:
    """Join span parts with one space, with no space before a part that is
    exactly ``,``.  No trimming or case folding."""
    return F.array_join(
        F.transform(
            parts,
            lambda p, i: F.when((i == 0) | (p == F.lit(",")), p).otherwise(F.concat(F.lit(" "), p)),
        ),
        "",
    )
