"""Reading scraped records from raw JSON lines.

A line is a record when it parses as exactly one JSON object, surrounding
white space allowed.  The declared fields ``title``, ``url`` and
``cleaned_text`` are read by name under a fixed schema, never inferred: a
string is kept exactly, any other JSON value becomes its JSON text, and a
missing key or null gives null.  Blank lines and lines that are not one JSON
object are set aside with a reason instead of failing the job.

Parsing is Spark's JSON reader on the line wrapped in ``[...]``: a line with
anything after its object, or several values, is then not valid JSON, and a
line holding a scalar or an array does not fit the object schema, so exactly
one array element that is a non-null object marks a record.

The reader rewrites numbers (``1.10`` to ``1.1``).  Where a field may hold one, the
line is read again with its numbers put into marked strings, and the marks are taken
off the fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textenrich.schemas import SCRAPE_FIELDS, SCRAPE_SCHEMA

# Strict JSON: Spark's reader allows single quotes and NaN unless told not to.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_WRAPPED = T.ArrayType(SCRAPE_SCHEMA)
# Follows the line as another array element.  Where a line closes the array
# itself, as the last line of a dumped array does, the element is not reached.
_END = "end of line 5d1f0c"
# A field that is, or holds, a number as Spark writes it; a string may look so too.
_REWRITTEN = r"^(?:-?(?:[0-9][0-9.]*+(?:E-?[0-9]+)?|Infinity)$|[\[{])"
# Begins a string that was a number.
_NUMBER = "number 5d1f0c "
# From the end of the last match: text without numbers, in which strings count as
# a whole, and then a JSON number that ends a value.  Numbers of any other form
# stay as they are and make the line malformed.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\n\r]*+[,}\]])"
)
_BLANK = r"(?U)^\s*$"


def parse_line(line: Column) -> Column:
    """``struct<status, title, url, cleaned_text>`` for one raw line.

    ``status`` is ``record``, ``blank`` or ``malformed``; the fields are null
    unless it is ``record``.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"title":"{_END}"}}]'))
    parsed = F.from_json(wrapped, _WRAPPED, JSON_OPTIONS)
    is_record = (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & (F.get(parsed, 1)["title"] == _END)
    status = (
        F.when(line.isNull() | line.rlike(_BLANK), F.lit("blank"))
        .when(is_record, F.lit("record"))
        .otherwise(F.lit("malformed"))
    )
    first = F.get(parsed, 0)
    return F.struct(
        status.alias("status"),
        *[F.when(status == "record", _exact(wrapped, f, first[f])).alias(f) for f in SCRAPE_FIELDS],
    )


def _exact(wrapped: Column, field: str, value: Column) -> Column:
    quoted = F.regexp_replace(wrapped, _NEXT_NUMBER, f'$1"{_NUMBER}$2"')
    marked = F.get(F.from_json(quoted, _WRAPPED, JSON_OPTIONS), 0)[field]
    # A field that is a number itself has no quotes; numbers inside an object or array have.
    inside = F.regexp_replace(marked, f'"{_NUMBER}([^"]*)"', "$1")
    return F.when(value.rlike(_REWRITTEN), F.regexp_replace(inside, f"^{_NUMBER}", "")).otherwise(value)


def parse_feed(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` and the three record fields to every feed row."""
    return feed.withColumn("_parsed", parse_line(F.col(line_col))).select(
        "*", *[F.col("_parsed")[c].alias(c) for c in ("status",) + SCRAPE_FIELDS]
    ).drop("_parsed")


def read_scrapes(feed: DataFrame) -> DataFrame:
    """One row per line that is a record: ``line_id`` and the three fields."""
    return parse_feed(feed.select("line_id", "line")).where(F.col("status") == "record").select(
        "line_id", *SCRAPE_FIELDS
    )


def quarantine_scrape_lines(feed: DataFrame) -> DataFrame:
    """Every line that is not a record, copied unchanged with its ``reason``
    (``blank`` or ``malformed``)."""
    return (
        parse_feed(feed)
        .where(F.col("status") != "record")
        .select("line_id", "crawl_id", "site", "received_at", "line", F.col("status").alias("reason"))
    )


def read_scrape_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files of scraped records into ``title, url,
    cleaned_text``; blank and malformed lines are dropped."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_feed(lines).where(F.col("status") == "record").select(*SCRAPE_FIELDS)
