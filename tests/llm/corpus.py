"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = [
    "an",
    "ber",
    "cho",
    "dí",
    "el",
    "fu",
    "gra",
    "hi",
    "ko",
    "lu",
    "mé",
    "no",
    "pa",
    "ri",
    "sa",
    "tu",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "kept",
    "score",
    "row",
    "n",
    "key",
    "block",
    "rank",
    "length",
    "fingerprint",
    "_cell",
    "host",
    "ids",
    "size",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words).strip()


def awkward() -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows: nulls, blanks, a very long text, ties, a duplicate row and null IDs."""
    shared_text = generate_text(1, 40)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "One  two",
        shared_text,
        shared_text,
        "日本語 🙂 é x\x00y\x1cz",
        generate_text(2, 60_000),
    ]
    texts += [
        f"{generate_text(3, 30)} {shared_text}",
        "a" * 3000,
        "ab " * 700,
        f"{shared_text}\n\n{shared_text}\r\n",
    ]
    return [
        *enumerate(texts, -2),
        (3, shared_text),
        (None, "a row without an id"),
        (None, None),
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding mostly null metadata and conflicting column names."""
    full_rows = [
        (doc_id, text, None if n % 3 else "en", None if n % 4 else "site", None)
        for n, (doc_id, text) in enumerate(rows)
    ]
    df = spark.createDataFrame(full_rows, SCHEMA).repartition(num_partitions)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def drop_null_ids(rows) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
