"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an el ir on um".split()


def generate_text(seed, n_words):
    """Generate ``n_words`` synthetic words with random sentence and line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )


def apply_random_edits(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"x{rng.randrange(10**9)}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "one"),
    (-5, "ñ 😀\xa0日本語 \x00 a\x1cb ▁   İ"),
    (-6, generate_text("long", 40_000)),
    (-7, "x" * 20_000),
    (-8, generate_text("repeated", 60)),
    (-8, generate_text("repeated", 60)),
    (None, generate_text("nameless", 60)),
]


def make_docs_df(spark, rows, *conflicting_cols):
    """Create a ``doc_id, text`` DataFrame with extra columns that collide with operator outputs."""
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    return docs.selectExpr(
        "*", *(f"'kept aside' AS `{name}`" for name in conflicting_cols)
    )
