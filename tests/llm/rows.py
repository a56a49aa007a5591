"""Small documents that the tests of the corpus operators share. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, mark int, label int, score int, key string"


def passage(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 7))) for _ in range(words))


def documents() -> list[tuple]:
    """Copies, near copies, shared passages, one word over and over, nulls, empty and very long texts, a repeated row."""
    shared, long = passage(1, 90), passage(2, 30_000)
    near = passage(3, 300).split()
    texts = [
        "one two  three", "one two three", " one two three", "one\ttwo\nthree", None, "", " \n\t ", None,
        f"{passage(4, 20)} {shared} {passage(5, 30)}", f"{passage(6, 35)} {shared}", f"{shared}\n{shared}", shared.upper(),
        "again " * 500, "again " * 130, passage(7, 49), passage(7, 50), long, long + " end", passage(8, 3),
        " ".join(near), " ".join([*near[:150], "changed", *near[151:]]), "é ü 漢字 \U0001f600 \u00a0 x\u2003y", "a", "b c",
    ]
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, None, "x", i, 1, 7, None) for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, "no id", None, None, None, None, None, None, None, None),
            (None, "one two three", None, "s1", None, None, None, None, None, None)]
