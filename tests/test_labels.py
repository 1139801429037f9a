"""Rule and gazetteer labels, and their comparison with stored tagger output."""

import pytest

from textenrich.jobs import tagged
from textenrich.operators.tokens import sentence_rows
from textenrich.plans import extract as plan

EXAMPLES = {
    "on 19 November 2014 and 5 May": {("DATE", "19 November 2014"), ("DATE", "5 May")},
    "on November 19, 2014 or Dec. 2014": {("DATE", "November 19, 2014"), ("DATE", "Dec. 2014")},
    "we may march on": set(),
    "at 10 am or 10:30 pm, I am told": {("TIME", "10 am"), ("TIME", "10:30 pm")},
    "every second week, wait a second": {("SET", "every second"), ("ORDINAL", "second")},
    "for twenty seconds last year": {("DURATION", "twenty seconds"), ("DATE", "last year")},
    "a 25-year-old paid $ 3 million dollars": {("DURATION", "25-year-old"), ("MONEY", "$ 3 million dollars")},
    "1492 people in 1992 and 2014-11-19": {("NUMBER", "1492"), ("DATE", "1992"), ("DATE", "2014-11-19")},
    "the 5th of 12 percent": {("ORDINAL", "5th"), ("PERCENT", "12 percent")},
    "": set(),
}


def _gazetteer(spark, names):
    return spark.createDataFrame([(p, label, "test") for p, label in names], "phrase string, label string, source string")


def test_rule_labels(spark):
    docs = spark.createDataFrame([(t, t) for t in EXAMPLES], "row_key string, cleaned_text string")
    found = {t: set() for t in EXAMPLES}
    for r in plan.extract_entities_all_labels(docs, _gazetteer(spark, [])).collect():
        found[r["row_key"]].add((r["label"], r["mention"]))
    assert found == EXAMPLES


def test_names_overlap_and_stay_in_their_sentence(spark):
    names = [("a b", "X"), ("b c d", "Y"), ("b c d", "W"), ("e", "Z"), ("e f", "Z"), ("5", "N"), (" ", "X"), ("g", None)]
    docs = spark.createDataFrame([("1", "a b c d e 5 g. e"), ("2", "a. b b c"), ("3", "a b"), ("4", "")], "row_key string, cleaned_text string")
    labels = {}
    for r in plan.labelled_tokens(docs, _gazetteer(spark, names)).orderBy("row_key", "pos").collect():
        labels.setdefault(r["row_key"], []).append(r["label"])
    assert labels == {"1": ["X", "W", "W", "W", "Z", "N", "O", "O", "Z"], "2": ["O"] * 5, "3": ["X", "X"]}


def test_names_of_missing_keys_and_texts_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "x a b"), ("n", None), ("e", ""), ("r", "a b. x"), ("r", "a b. x")], "row_key string, cleaned_text string")
    got = plan.name_tokens(sentence_rows(docs), _gazetteer(spark, [("a b", "X"), ("a b", "X")])).collect()
    assert sorted((r["row_key"] or "", r["pos"], r["sent"], r["text"], r["label"]) for r in got) == [
        ("", 0, 0, "x", "O"), ("", 1, 0, "a", "X"), ("", 2, 0, "b", "X"),
        ("r", 0, 0, "a", "X"), ("r", 1, 0, "b", "X"), ("r", 2, 0, ".", "O"), ("r", 3, 1, "x", "O"),
    ]


@pytest.fixture
def quality(spark, tmp_path):
    def run(taggings, names):
        schema = "row_key string, tagger string, tagged_at timestamp, tokens array<struct<pos:int, sent:int, text:string, label:string>>"
        rows = [(key, "ner-std-3", None, [(i, 0, *t) for i, t in enumerate(tokens)]) for key, tokens in taggings.items()]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "tagged_tokens.parquet"))
        _gazetteer(spark, names).write.parquet(str(tmp_path / "gazetteer.parquet"))
        return {r["label"]: tuple(r)[1:] for r in tagged.label_quality_against_tagger(spark, str(tmp_path)).collect()}

    return run


def test_quality_counts_distinct_entities_and_keeps_zero_divisors(quality):
    # Made-up tagger output.
    found = quality(
        {
            "a": [("Ann", "PERSON"), ("Lee", "PERSON"), ("met", None), ("Omar", "PERSON"), ("in", "O"), ("2014", "DATE")],
            "b": [("Ann", "O"), ("Lee", "O"), ("Kessa", "GEO"), ("12", "NUMBER"), ("Ann", "PERSON"), ("Lee", "PERSON")],
        },
        [("Ann Lee", "PERSON"), ("met", "MISC")],
    )
    assert found["PERSON"] == (3, 2, 2, 1.0, 2 / 3)
    assert found["GEO"] == (1, 0, 0, None, 0.0) and found["MISC"] == (0, 1, 0, 0.0, None)
    assert found["DATE"] == found["NUMBER"] == (1, 1, 1, 1.0, 1.0)
    assert found["MONEY"] == found["SET"] == (0, 0, 0, None, None) and len(found) == 11
