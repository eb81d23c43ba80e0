"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, `row` string"

# Invented texts: empty, null, white space only, repeated, very long, non-ASCII,
# with a special token's string in them.
ODD_TEXTS = ["", None, " \t\n", "one", "One  two", "one two", " one two", "x" * 70_000,
             "été à la  plage\r\n", "a b　c d", "<|endoftext|> a<|endoftext|>", "🙂 🙂\x0b🙂 end ",
             "it's  we'll\n\n\ttab", "word " * 9_000, "1234 5.6,7 (x)"]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeiorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def document_rows(n: int = 60, seed: int = 5) -> list[tuple]:
    """Rows with odd texts, copies, repeated rows, null columns and clashing extra columns."""
    rng = random.Random(seed)
    texts = ODD_TEXTS + [words(rng, rng.choice([3, 40, 300])) for _ in range(n)]
    texts += texts[-10:] + [t.replace(" ", " \n ") for t in texts[-5:]]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", "é", None]),
             None, i, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "one", None, None, None, None, None), (None, None, None, None, None, None, None)]
    rng.shuffle(rows)
    return rows


def document_table(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)
