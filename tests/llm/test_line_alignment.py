"""Aligned line blocks are deleted from the later document."""

from samples import documents, texts

from textenrich.llm.line_alignment import align, drop_shared_lines

LONG = "A line that was made up for the test and is rather long, number {}."


def cleaned(spark, rows):
    return {r["doc_id"]: r["text"] for r in drop_shared_lines(documents(spark, rows)).collect()}


def test_longest_rising_sequence():
    assert align([]) == []
    assert [(1, 5), (2, 1), (3, 2), (4, 9), (5, 3)][align([(1, 5), (2, 1), (3, 2), (4, 9), (5, 3)])[-1]] == (5, 3)


def test_shared_block_goes_from_the_later_document(spark):
    block = "\n".join(LONG.format(i) for i in range(4))
    rows = [(1, f"first\n{block}\nend"), (2, f"second\n{block}\nother end"), (3, "quite\nanother\ntext"), (4, None), (5, "")]
    assert cleaned(spark, rows) == {1: rows[0][1], 2: "second\nother end", 3: rows[2][1], 4: None, 5: ""}


def test_short_lines_in_common_stay_and_long_runs_of_them_go(spark):
    rows = [(1, "yes\nno\na\nb\nc"), (2, "yes\nother"), (3, "x\na\nb\nc\ny")]
    assert cleaned(spark, rows) == {1: rows[0][1], 2: "yes\nother", 3: "x\ny"}


def test_copies_lose_all_lines_and_other_columns_stay(spark):
    text = "\n".join(LONG.format(i) for i in range(3))
    got = drop_shared_lines(documents(spark, [(i, text) for i in range(1, 60)])).collect()
    assert sorted((r["doc_id"], r["text"], r["score"], r["n_lines"], r["n_removed"]) for r in got) == [
        (i, text if i == 1 else "", "own", 3, 0 if i == 1 else 3) for i in range(1, 60)
    ]


def test_no_line_is_lost_that_no_earlier_document_holds(spark):
    rows = list(enumerate(texts(), 1))
    got, seen = cleaned(spark, rows), set()
    for i, text in rows:
        lines = (text or "").split("\n")
        assert [x for x in lines if x not in seen] == [x for x in (got[i] or "").split("\n") if x not in seen] or not got[i]
        seen.update(lines)
    assert drop_shared_lines(documents(spark, [])).count() == 0


def test_a_long_line_goes_however_many_documents_hold_it(spark):
    got = cleaned(spark, [(i, f"own {i}\n{LONG.format(0)}\nown end {i}") for i in range(1, 60)])
    assert got == {i: f"own {i}\n{LONG.format(0)}\nown end {i}" if i == 1 else f"own {i}\nown end {i}" for i in range(1, 60)}


def test_blank_lines_do_not_part_a_block(spark):
    rows = [(1, "a\n\nb\n\nc"), (2, "x\n\na\n\nb\n \nc\ny"), (3, "\na\n\nb\nc\n")]
    assert cleaned(spark, rows) == {1: rows[0][1], 2: "x\n\ny", 3: ""}


def test_a_block_goes_whose_lines_first_occur_in_different_documents(spark):
    rows = [(1, "a\n1"), (2, "b\n2"), (3, "c\n3"), (4, "4\na\nb\nc\nd"), (5, "5\na\n\nb\nc\n6")]
    assert cleaned(spark, rows) == {**dict(rows), 5: "5\n6"}
