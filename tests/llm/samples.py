"""Invented texts for the tests: words drawn at random, with copies and odd rows."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ren", "tu", "vas", "zor") for b in ("", "da", "lek", "min", "por", "sti")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "", "", ",", ".")) for _ in range(words))


def odd_documents() -> list[tuple]:
    """(doc_id, text) with copies, near copies, nulls, repeated ids and very short or long texts."""
    base = prose(1, 120)
    near = base.split(" ")
    near[60] = "changed"
    rows = [(k, prose(k + 10, 30 + 7 * k)) for k in range(12)]
    rows += [(20, base), (21, base), (22, " ".join(near)), (23, base.upper()), (24, "  " + base.replace(" ", "\n", 5))]
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, "one"), (34, "one"), (35, "ONE two"), (None, base), (None, None)]
    rows += [(40, prose(99, 40)), (40, prose(99, 40)), (41, prose(5, 20_000)), (42, "x" * 50_000), (43, "naïve “quotes” 東京 <|endoftext|> it's  two   blanks\u00a0 here")]
    return rows


def documents(spark, rows=None):
    """A table with columns whose names could clash with those that operators use."""
    rows = odd_documents() if rows is None else rows
    full = [(i, t, "xx", "a", len(t or ""), 1, 2, "kept", 3, 4) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, k1 int, score int, kept string, component_id int, spans int")
