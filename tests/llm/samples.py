"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, score string, gone long"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"{rng.choice('bdfgklmnprstv')}{rng.choice('aeiou')}{rng.randrange(vocabulary):x}" for _ in range(n)]


def texts(seed: int = 1) -> list[str | None]:
    """Exact and near copies, shared passages, repeats and odd texts."""
    rng = random.Random(seed)
    out: list[str | None] = [None, "", "   \n\t ", "one", "One two", "one  two", "a" * 3000, "é ü 漢字 ☃ " * 30, None, ""]
    passage = " ".join(prose(rng, 30))
    for _ in range(12):
        words = prose(rng, rng.randrange(20, 160))
        out.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            near = list(words)
            for _ in range(rng.randrange(4)):
                near[rng.randrange(len(near))] = "changed"
            out.append((" " if rng.random() < 0.5 else "\n").join(near).upper())
        out.append(" ".join([*prose(rng, 10), passage, *prose(rng, 10)]))
        out.append("\n".join([" ".join(words[:20]), passage, " ".join(words[20:])]))
    out += [out[12]] * 5
    rng.shuffle(out)
    return out


def documents(spark, rows=None):
    """A table of (id, text) with further columns whose names an operator may use itself."""
    rows = list(enumerate(texts(), 1)) if rows is None else rows
    return spark.createDataFrame([(i, t, None, "own", 7) for i, t in rows], SCHEMA).repartition(3)
