"""Labelling amounts, dates and times from token shapes and their neighbours.

Tokens start as ``O`` and no match crosses a sentence end.  A token takes the
highest of these labels whose rule covers it, and a label covers every token
of its match, sign and unit included:

MONEY     ``$``, ``€`` or ``£`` before a number run; a number run before
          dollars, euros or cents
PERCENT   a number run before ``%`` or percent
SET       daily, weekly, monthly, yearly; every or each before a unit or weekday
DURATION  a number run before a unit; one token such as ``six-month`` or
          ``25-year-old``
DATE      a capitalised month with an optional day before or after it and optional
          year (May and March need a number); a weekday; today, yesterday,
          tomorrow; last or next before a unit; ``yyyy-mm-dd``; a lone year from
          1900 to 2099
TIME      ``h:mm`` or ``h:mm:ss`` with optional am or pm; an hour before am or pm;
          noon, midnight, tonight, morning, afternoon, evening
ORDINAL   digits ending in st, nd, rd or th; first to tenth
NUMBER    any other number run

A number run is a maximal run of digit tokens or English number words; a unit
is second, minute, hour, day, week, month or year, singular or plural.

Each token gets a class, written as one letter, so a sentence becomes a short text
of letters.  One regular expression over it then cuts the sentence into matches from
left to right, as a state machine would; where several rules fit, the first counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textenrich.operators.tokens import labelled_words, sentence_rows
from textenrich.schemas import OUTSIDE, TEXT_QUALIFIER

# Classes of tokens that are found by their lower-case text.
WORD_CLASSES = {
    # English number words that make up number runs.
    "w": "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion trillion",
    # Ordinal words; "second" is a unit as well and has a class of its own.
    "o": "first third fourth fifth sixth seventh eighth ninth tenth",
    "q": "second",
    # Time units.
    "u": "seconds minute minutes hour hours day days week weeks month months year years",
    "C": "dollar dollars euro euros cent cents",
    "%": "% percent",
    "s": "daily weekly monthly yearly",
    "e": "every each",
    "r": "today yesterday tomorrow",
    "l": "last next",
    "t": "noon midnight tonight morning afternoon evening",
    "a": "am pm",
}
# Classes of tokens that are found by their exact text.  May and March are also verbs
# and need a number beside them.  Some month names are abbreviated; the tokenizer keeps
# their full stop.
EXACT_CLASSES = {
    "$": "$ € £",
    ",": ",",
    "W": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
    "M": "January February April June July August September October November December "
    "Jan. Feb. Aug. Sept. Oct. Nov. Dec.",
    "m": "March May",
}
# Classes of tokens that begin with a digit, tried in this order: hours and other days
# of a month, years of our time and others, other numbers, clock times, ordinals, dates.
DIGIT_CLASSES = {
    "h": r"^(?:[1-9]|1[0-2])$",
    "d": r"^(?:1[3-9]|2[0-9]|3[01])$",
    "y": r"^(?:19|20)[0-9]{2}$",
    "Y": r"^[0-9]{4}$",
    "n": r"^[0-9]+(?:[.,][0-9]+)*$",
    "c": r"^[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?$",
    "o": r"^[0-9]+(?:st|nd|rd|th)$",
    "i": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}
# A duration in one token, such as six-month or 25-year-old.
_DURATION = (
    r"(?i)^(?:[0-9]+|" + WORD_CLASSES["w"].replace(" ", "|") + r")-(?:second|minute|hour|day|week|month|year)s?(?:-old)?$"
)
_OTHER = "_"

_RUN = "[hdyYnw]"
# What each label covers, in classes.
LABEL_PATTERNS = {
    "MONEY": rf"\${_RUN}+C?|{_RUN}+C",
    "PERCENT": rf"{_RUN}+%",
    "SET": "s|e[uqW]",
    "DURATION": rf"{_RUN}+[uq]|D",
    "DATE": rf"[hd]?M(?:[hd](?:,[yY])?|,?[yY])?|[hd]m(?:,?[yY])?|m(?:[hd](?:,[yY])?|,?[yY])|W|r|l[uq]|i|y(?!{_RUN})",
    "TIME": "ca?|ha|t",
    "ORDINAL": "o|q",
    "NUMBER": f"{_RUN}+",
}
_MATCHES = "|".join([f"{_OTHER}+", *LABEL_PATTERNS.values(), "."])


def _token_class(word: Column) -> Column:
    lower = F.lower(word)
    digits = F.lit(_OTHER)
    for letter, pattern in reversed({**DIGIT_CLASSES, "D": _DURATION}.items()):
        digits = F.when(word.rlike(pattern), letter).otherwise(digits)
    known = F.lit(_OTHER)
    for letter, texts in WORD_CLASSES.items():
        known = F.when(lower.isin(texts.split()), letter).otherwise(known)
    for letter, texts in EXACT_CLASSES.items():
        known = F.when(word.isin(texts.split()), letter).otherwise(known)
    listed = " ".join([*WORD_CLASSES.values(), *EXACT_CLASSES.values()]).lower().split()
    # Most tokens are in no list, so one lookup settles them.
    return (
        F.when(word.between("0", ":"), digits)
        .when(lower.isin(listed), known)
        .when(word.contains("-") & word.rlike(_DURATION), "D")
        .otherwise(_OTHER)
    )


def rule_labels(words: Column) -> Column:
    """The rule label, or ``O``, of each word of a sentence."""
    matches = F.regexp_extract_all(F.array_join(F.transform(words, _token_class), ""), F.lit(_MATCHES), 0)

    def labels(match: Column) -> Column:
        label = F.lit(OUTSIDE)
        for name, pattern in reversed(LABEL_PATTERNS.items()):
            label = F.when(match.rlike(f"^(?:{pattern})$"), name).otherwise(label)
        return F.array_repeat(F.when(match.startswith(_OTHER), OUTSIDE).otherwise(label), F.length(match))

    return F.flatten(F.transform(matches, labels))


def rule_tagged_tokens(docs: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key") -> DataFrame:
    """Every token with its rule label or ``O``: ``key, pos, sent, text, label``."""
    sents = sentence_rows(docs, text_col, key).withColumn("labels", rule_labels(F.col("words")))
    return sents.select(key, F.inline(labelled_words()))
