"""Worked examples: feed parsing, span rules, the rule and gazetteer taggers,
article extraction and in-place enrichment of a small cell table."""

from pyspark.sql import functions as F

from textenrich.functions.html import article_text
from textenrich.jobs.enrichment import entity_candidates
from textenrich.operators.cells import documents_from_cells, require_text
from textenrich.operators.spans import entities_of_tokens
from textenrich.plans import extract as plan
from textenrich.sources.feed import read_scrapes

TOKENS = "row_key string, tokens array<struct<pos:int, sent:int, text:string, label:string>>"

GAZETTEER = [
    ("Ann Lee", "PERSON"), ("Omar Diaz", "PERSON"),
    ("New York", "LOCATION"), ("New York City", "LOCATION"), ("Sierra Leone", "LOCATION"),
    ("Liberia", "LOCATION"), ("Guinea", "LOCATION"), ("Geneva", "LOCATION"), ("U.S.", "LOCATION"),
    ("Health Department", "ORGANIZATION"), ("World Health Organization", "ORGANIZATION"),
    ("New York Times", "ORGANIZATION"), ("Apache", "ORGANIZATION"), ("GNU", "ORGANIZATION"),
    ("MIT", "ORGANIZATION"), ("Cuban", "MISC"), ("Eriner", "MISC"),
]


def _gazetteer(spark):
    return spark.createDataFrame([(p, l, "test") for p, l in GAZETTEER], "phrase string, label string, source string")


def _entities(df, key="row_key"):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], set()).add((r["label"], r["mention"]))
    return out


def test_feed_lines_become_records(spark):
    lines = [
        '{"title":"a","url":"u","cleaned_text":"x"}',
        '{"url":"u2","cleaned_text":"y","title":"b","z":1}',
        '{"title":5,"url":"u3"}',
        "{broken",
        "",
        "   ",
    ]
    feed = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = sorted(tuple(r) for r in read_scrapes(feed).select("title", "url", "cleaned_text").collect())
    assert got == [("5", "u3", None), ("a", "u", "x"), ("b", "u2", "y")]


def _labelled(spec):
    """``text/LABEL`` tokens, sentences separated by ``¶``."""
    toks, sent, pos = [], 0, 0
    for item in spec.split():
        if item == "¶":
            sent += 1
            continue
        text, label = item.rsplit("/", 1)
        toks.append((pos, sent, text, label))
        pos += 1
    return toks


SPAN_CASES = {
    "S1": ("New/LOCATION York/LOCATION City/LOCATION", {("LOCATION", "New York City")}, None),
    "S2": ("Nov./DATE 19/DATE ,/DATE 2014/DATE", {("DATE", "Nov. 19, 2014")}, None),
    "S3": ("$/MONEY 30,000/MONEY", {("MONEY", "$ 30,000")}, None),
    "S4": ("Liberia/LOCATION ,/O Guinea/LOCATION", {("LOCATION", "Liberia"), ("LOCATION", "Guinea")}, None),
    "S5": ("Liberia/LOCATION Guinea/LOCATION", {("LOCATION", "Liberia Guinea")}, None),
    "S6": ("Mali/LOCATION ¶ Guinea/LOCATION", {("LOCATION", "Mali"), ("LOCATION", "Guinea")}, None),
    "S7": ("Mali/LOCATION and/O MALI/LOCATION and/O Mali/LOCATION", {("LOCATION", "Mali"), ("LOCATION", "MALI")}, None),
    "S8": ("Gold/PERSON Gold/ORGANIZATION", {("PERSON", "Gold"), ("ORGANIZATION", "Gold")}, None),
    "S9": ("nothing/O here/O", set(), None),
    "S10": ("Ann/PERSON Lee/I-PERSON Jr/PERSON", {("PERSON", "Ann Lee Jr")},
            {("PERSON", "Ann"), ("I-PERSON", "Lee"), ("PERSON", "Jr")}),
    "S11": ("in/O Mali/GEO", set(), {("GEO", "Mali")}),
}


def test_span_rules_in_both_modes(spark):
    rows = [(k, _labelled(spec)) for k, (spec, _, _) in SPAN_CASES.items()]
    tagged = spark.createDataFrame(rows, TOKENS)
    suffix = _entities(entities_of_tokens(tagged, ("row_key",), "suffix"))
    equal = _entities(entities_of_tokens(tagged, ("row_key",), "equal"))
    for key, (_, want_suffix, want_equal) in SPAN_CASES.items():
        assert suffix.get(key, set()) == want_suffix, key
        assert equal.get(key, set()) == (want_suffix if want_equal is None else want_equal), key


def test_first_pos_is_earliest_span(spark):
    tagged = spark.createDataFrame([("d", _labelled("Mali/LOCATION and/O MALI/LOCATION and/O Mali/LOCATION"))], TOKENS)
    got = {(r["mention"], r["first_pos"]) for r in entities_of_tokens(tagged, ("row_key",)).collect()}
    assert got == {("Mali", 0), ("MALI", 2)}


SEEDS = {
    "T0": ("Dr. Ann Lee flew from New York City to Geneva on Nov. 19, 2014.",
           {("PERSON", "Ann Lee"), ("LOCATION", "New York City"), ("LOCATION", "Geneva"), ("DATE", "Nov. 19, 2014")}),
    "T1": ("The World Health Organization spent $1.16 million, up 12%.",
           {("ORGANIZATION", "World Health Organization"), ("MONEY", "$ 1.16 million"), ("PERCENT", "12 %")}),
    "T2": ("Liberia, Sierra Leone and Guinea reported 5,177 cases.Liberia was first.",
           {("LOCATION", "Liberia"), ("LOCATION", "Sierra Leone"), ("LOCATION", "Guinea"), ("NUMBER", "5,177"),
            ("ORDINAL", "first")}),
    "T3": ("The Liberia Guinea border shut for three weeks.",
           {("LOCATION", "Liberia Guinea"), ("DURATION", "three weeks")}),
    "T4": ("Omar Diaz’s Cuban team meets daily at 10:30 am.",
           {("PERSON", "Omar Diaz"), ("MISC", "Cuban"), ("SET", "daily"), ("TIME", "10:30 am")}),
    "T5": ("The New York Times quoted the U.S. Health Department on Tuesday.",
           {("ORGANIZATION", "New York Times"), ("LOCATION", "U.S."), ("ORGANIZATION", "Health Department"),
            ("DATE", "Tuesday")}),
    "T6": ("nothing to see here.", set()),
    "N1": ("A nurse in New York City wrote to the city's Health Department",
           {("LOCATION", "New York City"), ("ORGANIZATION", "Health Department")}),
}


def test_seed_sentences_with_every_label(spark):
    docs = spark.createDataFrame([(k, t) for k, (t, _) in SEEDS.items()], "row_key string, cleaned_text string")
    got = _entities(plan.extract_entities_all_labels(docs, _gazetteer(spark)))
    for key, (_, want) in SEEDS.items():
        assert got.get(key, set()) == want, key
    labels = {label for ents in got.values() for label, _ in ents}
    assert len(labels) == 12


def test_gazetteer_only_extraction(spark):
    docs = spark.createDataFrame([("N1", SEEDS["N1"][0]), ("T1", SEEDS["T1"][0])], "row_key string, cleaned_text string")
    got = _entities(plan.extract_entities(docs, _gazetteer(spark)))
    assert got == {
        "N1": {("LOCATION", "New York City"), ("ORGANIZATION", "Health Department")},
        "T1": {("ORGANIZATION", "World Health Organization")},
    }


HTML = {
    "H1": ('<nav><p>Home</p></nav><p>Ad</p><article><h1>T</h1><p>One.</p><p>Two.</p></article>', "One.\n\nTwo."),
    "H2": ('<script>var t="<p>x</p>";</script><!-- <p>y</p> --><P class="a">Kept.</P>', "Kept."),
    "H3": ("<p><b>Open<br><p>Next</p>", "Open\n\nNext"),
    "H4": ("<p>A &amp; B &amp;lt; &quot;C&quot;</p>", 'A & B &lt; "C"'),
    "H5": ('<p><a href="/x">Read more here</a> now</p><p>See <a href="/y">it</a> in print.</p>', "See it in print."),
    "less than": ("<p>1 < 2 and 3 > 2</p>", "1 < 2 and 3 > 2"),
    "quoted": ('<p title="a>b">t <img alt=\'>\'>u</p>', "t u"),
    "open quote": ('<p title="a>t</p><p>u</p>', "t\n\nu"),
    "nested": ("<nav><p>A</p><nav><p>B</p></nav><aside>C</aside><p>D</p></nav><p>E</p><nav><p>F</p>", "E\n\nF"),
    "nested article": (
        '</article><ARTICLE id="a>b"><p>a</p><article><p>b</p><article></article></article ><p>c</p></Article><p>d</p><article><p>e</p></article>',
        "a\n\nb\n\nc",
    ),
    "open article": ("<p>z</p><article><p>a</p><article><p>b</p></article><p>c</p>", "a\n\nb\n\nc"),
    "many articles": ("<article>" + "<article><p>x</p></article>" * 5_000 + "<p>y</p></article><p>z</p>", "x\n\n" * 5_000 + "y"),
    "references": ("<p>&dollar;5 &lpar;&check;) &nosuch; &#8364;</p>", "$5 (\u2713) &nosuch; \u20ac"),
    "long": ("<nav>" + "<b>x</b>" * 50_000 + "</nav><p>" + "<i>y=</i>" * 50_000 + "</p>", "y=" * 50_000),
    "H6": ("<div>No paragraphs</div><pre>code</pre>", ""),
    "null": (None, None),
}


def test_article_text(spark):
    pages = spark.createDataFrame([(k, h) for k, (h, _) in HTML.items()], "row_key string, html string")
    got = {r["row_key"]: r["a"] for r in pages.select("row_key", article_text(F.col("html")).alias("a")).collect()}
    assert got == {k: want for k, (_, want) in HTML.items()}


CELLS = "store string, row_key string, family string, qualifier string, value string, version long"


def test_enrich_in_place_adds_only_missing_declared_cells(spark):
    rows = [
        ("r1", "orig", "title", "Trip", 1),
        ("r1", "orig", "cleaned_text", "Ann Lee left Liberia.", 1),
        ("r1", "PERSON", "Ann Lee", "", 1),
        ("r1", "LOCATION", "Liberia", "", 1),
        ("r1", "orig", "cleaned_text", "Ann Lee reached Geneva on Tuesday.", 2),
        ("r2", "orig", "title", "Guinea", 1),
        ("r3", "orig", "cleaned_text", "", 1),
    ]
    cells = spark.createDataFrame([("s",) + r for r in rows], CELLS)
    families = spark.createDataFrame(
        [("s", f, 3, None) for f in ("orig", "PERSON", "LOCATION")],
        "store string, family string, max_versions int, created_at timestamp",
    )
    docs = require_text(documents_from_cells(cells, "s")).select("row_key", "cleaned_text")
    found = plan.extract_entities_all_labels(docs, _gazetteer(spark))
    added = entity_candidates(found, cells, families, "s", 3)
    assert [tuple(r) for r in added.collect()] == [("s", "r1", "LOCATION", "Geneva", "", 3)]
    again = entity_candidates(found, cells.unionByName(added), families, "s", 4)
    assert again.count() == 0
