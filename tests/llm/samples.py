"""Helpers for building small synthetic test corpora."""

import random
import re

from marginkit.sources.literals import create_literal_df

# Null, empty and blank text, non-Latin scripts, unusual whitespace, a special token and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "naïve café 日本語 😀 é ΟΔΟΣ",
    "no\u00a0break\u2003em\x1cunit\x00nul",
    "before<|endoftext|>after <|endoftext|>",
    "12345 !!! ###",
    "x" * 30_000,
    "la " * 5_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, count, letters="abcdefghiklmnoprstu"):
    """Generate random words, so that texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def rant(seed, count):
    """Return the output of `prose` with some words replaced by made-up toxic words."""
    rng = random.Random(seed)
    toxic_words = ["zorvex", "quizzwax", "jyxxy"]
    clean_words = prose(seed, count)
    return [
        rng.choice(toxic_words) if i % 25 == 3 else word
        for i, word in enumerate(clean_words)
    ]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def make_documents_df(spark, texts):
    """Create a DataFrame from (`doc_id`, `text`) pairs, or from texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def collect_by_id(df, *columns):
    """Collect the values of `columns` into a dict keyed by the DataFrame's unique first column."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def brute_force_components(ids, are_linked):
    """Map each id to its degree and the minimum id in its connected component, by brute force."""
    neighbours = {a: [b for b in ids if a != b and are_linked(a, b)] for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {a: (len(neighbours[a]), component_ids[a]) for a in ids}
