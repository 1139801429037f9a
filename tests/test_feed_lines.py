"""Feed lines are read as Python's JSON parser reads them."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textenrich.schemas import SCRAPE_FIELDS
from textenrich.sources.feed import parse_feed


class Number(str):
    """A number's text as it stands in the line."""


def _text(value):
    if isinstance(value, Number) or not isinstance(value, (str, dict, list, bool, type(None))):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_text_json(k)}:{_inner(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_inner, value)) + "]"
    return value if isinstance(value, str) or value is None else json.dumps(value)


def _text_json(value):
    return json.dumps(value, ensure_ascii=False)


def _inner(value):
    return _text_json(value) if isinstance(value, str) and not isinstance(value, Number) else "null" if value is None else _text(value)


def expected(line):
    try:
        record = json.loads(line, parse_float=Number, parse_int=Number, parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    return tuple(_text(record.get(f)) for f in SCRAPE_FIELDS) if isinstance(record, dict) else None


def parsed(spark, lines):
    feed = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = parse_feed(feed).orderBy("line_id").collect()
    return [tuple(r[f] for f in SCRAPE_FIELDS) if r["status"] == "record" else None for r in rows]


def test_nested_numbers_and_strings_that_look_like_numbers(spark):
    lines = [
        '{"title":"1.5","meta":{"title":7}}',
        '{"meta":{"title":7},"title":2.50}',
        '{"title":[1.50,2, {"a":-0.10e+5}],"url":"[1.50]","cleaned_text":{"title":"3.0","url":3.0}}',
        '{"title":"a \\"title\\": 1.10, b","url":"\\\\","cleaned_text":1E5}',
        '{"title":1,"title":"2","url":"x","url":3.0}',
        '{"title":01}', '{"title":1.}', '{"title":.5}', '{"title":+1}', '{"title":-}', '{1:2}', '{"title":1 2}', '{"title":1-2}',
        '{"title":true,"url":null,"cleaned_text":false}', '{"title":NaN}', "7", '["a",1]', '{"title":12345678901234567890.12345678901234567890}',
    ]
    assert parsed(spark, lines) == [expected(x) for x in lines]


numbers = st.sampled_from(["0", "-0", "7", "1.50", "-2.0e10", "1E5", "100000000000000000000.10"]).map(Number)
strings = st.sampled_from(["", "a", "1.50", 'say "url": 1.10,', "back\\slash", "{1,2}", "é 漢", "line\nend", "-"])
values = st.recursive(
    st.one_of(numbers, strings, st.none(), st.booleans()),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["title", "url", "x"]), inner, max_size=3)),
    max_leaves=6,
)
records = st.lists(st.tuples(st.sampled_from([*SCRAPE_FIELDS, "lang", "5"]), values), max_size=5)


def _line(pairs):
    return "{" + " , ".join(f"{json.dumps(k)}: {_inner(v)}" for k, v in pairs) + "}"


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(records.map(_line), min_size=40, max_size=60))
def test_any_line_is_read_as_written(spark, lines):
    assert parsed(spark, lines) == [expected(x) for x in lines]


def test_very_long_texts_do_not_exhaust_the_stack(spark):
    text = 'many 1.5 words, "quoted" \\ and \n more ' * 20_000
    line = json.dumps({"n": 1.10, "cleaned_text": text, "title": 3})
    assert parsed(spark, [line]) == [("3", None, text)]
