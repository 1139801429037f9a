"""Span merging agrees with a plain-Python reading of the rule on random
labelled sentences, in both match modes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textenrich.operators.spans import merge_spans

TOKENS = "row_key string, tokens array<struct<pos:int, sent:int, text:string, label:string>>"
LABELS = ["O", "PERSON", "I-PERSON", "GEO", "LOCATION", None]


def model_spans(tokens, match):
    """Spans by walking each sentence: a token joins the open span when its
    label equals (or, for ``suffix``, ends with) the span's first label."""
    out, current = [], None
    for pos, sent, text, label in tokens:
        label = "O" if label is None else label
        if current is not None and current[0] == sent:
            first = current[2]
            joins = label == first if match == "equal" else label.endswith(first)
            if joins:
                current[3].append(text)
                continue
        if current is not None:
            out.append(tuple(current[:3]) + (tuple(current[3]),))
        current = [sent, pos, label, [text]]
    if current is not None:
        out.append(tuple(current[:3]) + (tuple(current[3]),))
    return out


token_lists = st.lists(
    st.tuples(st.booleans(), st.sampled_from(LABELS), st.sampled_from(["a", ",", "B", "1"])), max_size=12
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(token_lists, min_size=1, max_size=4), match=st.sampled_from(["equal", "suffix"]))
def test_merge_spans_matches_model(spark, docs, match):
    rows, want = [], set()
    for d, items in enumerate(docs):
        toks, sent = [], 0
        for pos, (new_sentence, label, text) in enumerate(items):
            if new_sentence and pos > 0:
                sent += 1
            toks.append((pos, sent, text, label))
        rows.append((f"d{d}", toks))
        want |= {(f"d{d}",) + s for s in model_spans(toks, match)}
    df = spark.createDataFrame(rows, TOKENS)
    got = {
        (r["row_key"], r["sent"], r["pos"], r["label"], tuple(r["parts"]))
        for r in merge_spans(df, match).collect()
    }
    assert got == want
