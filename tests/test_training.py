"""The trained tagger learns from context and shape, and enrich jobs can load it."""

from comparison import data_dir
from textenrich.jobs import extraction, training
from textenrich.operators import learned
from textenrich.operators.learned import decision_list, feature_counts, list_tagger, token_features, word_shape


def sentences(spark, rows):
    return spark.createDataFrame([(w.split(), l.split()) for w, l in rows], "words array<string>, labels array<string>")


def test_shapes_and_features():
    assert [word_shape(w) for w in ("Kessa", "2024-06", "U.S.", "é", "")] == ["Aa", "0-0", "A.A.", "a", ""]
    assert token_features([]) == []
    assert token_features(["a", "B"])[1][:3] == ["word B", "before a B", "after B "]


def test_unseen_names_are_found_by_their_neighbours(spark):
    # Sentences made up for the test.
    rows = [(f"yesterday Dr. {name} spoke", "O O PERSON O") for name in ("Arla", "Bento", "Corvi", "Delu")] * 3
    counts = feature_counts(sentences(spark, rows + [("The end came", "O O O")] * 9))
    decisions = decision_list(counts)
    assert list_tagger(decisions, 0.5)()("then Dr. Zemi spoke".split()) == ["O", "O", "PERSON", "O"]
    assert list_tagger(decisions, None)()("then Dr. Zemi saw Arla".split()) == ["O", "O", "O", "O", "PERSON"]
    assert list_tagger(decisions, 0.5)()([]) == []


def test_all_settings_are_tried_in_one_pass(spark):
    # Sentences made up for the test.
    seen = sentences(spark, [("Dr. Arla spoke", "O PERSON O")] * 3 + [("Dr. who", "O O"), ("Arla town", "LOCATION O")])
    tuning = sentences(spark, [("Dr. Bento spoke", "O PERSON O"), ("Arla town", "LOCATION O"), ("Dr. who", "O O")])
    decisions = decision_list(feature_counts(seen))
    doubts = (None, 0.1, 100.0)
    together = learned.list_taggers(decisions, doubts)()
    for words in (r["words"] for r in tuning.collect()):
        assert together(words) == [list_tagger(decisions, doubt)()(words) for doubt in doubts]
    assert training.best_doubt(tuning, decisions, doubts) == 0.1


def test_a_long_decision_list_is_not_cut_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(learned, "ENTRIES", 3)
    counts = spark.createDataFrame([(f, "O", n) for f, n in (("a", 1), ("b", 5), ("c", 2), ("d", 2), ("e", 2))], "feature string, label string, n long")
    cut = decision_list(counts)
    assert sorted((r["feature"], r["total"]) for r in cut.collect()) == [("b", 5), ("c", 2), ("d", 2)]
    assert "TakeOrdered" not in cut._jdf.queryExecution().executedPlan().toString()


def test_quality_is_no_worse_than_a_lookup_and_the_model_loads(spark, tmp_path):
    base, folder = data_dir("sf0.01"), str(tmp_path / "model")
    rows = training.train_tagger(spark, base, folder=folder).collect()

    def agreement(rows):
        return 2 * sum(r["matched"] for r in rows) / sum(r["expected"] + r["found"] for r in rows)

    sents = training.stored_sentences(
        training.taggings(spark, base).where("tagger = 'ner-std-3'").select("row_key", "tokens")
    ).withColumn("part", training._part())
    lookup = list_tagger(decision_list(feature_counts(sents.where("part <> 'held out'"))), None)
    assert agreement(rows) >= agreement(training._compare(sents.where("part = 'held out'"), lookup).collect())
    assert all(r["precision"] == (r["matched"] / r["found"] if r["found"] else None) for r in rows)
    found = extraction.extract_entities_with_model(spark, data_dir("sf0.001"), load_model=training.load_tagger(spark, folder))
    assert found.where("label = 'PERSON'").count() > 0


def test_a_tagger_without_taggings_gives_no_rows(spark):
    assert training.train_tagger(spark, data_dir("sf0.001"), tagger="none").count() == 0
