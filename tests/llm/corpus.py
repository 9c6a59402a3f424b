"""Helpers for building small test corpora. All words, languages and texts are synthetic."""

import random

from dishlane.operators.frames import create_literal_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch en ung ch ie ber keit ä tz ein".split(),
    "fr": "eau é ou que oi elle ment ç è ier".split(),
    "es": "ción ñ ado ll rr os ue ez ja ci".split(),
}

# Covers null and duplicate IDs; null, empty and whitespace-only text; and an exact duplicate row.
EDGE_CASE_ROWS = [
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (9004, "lone"),
    (9004, "lone"),
    (None, "unnamed"),
]


def words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."])
        for word in words(rng, n_words, lang)
    )


def make_documents_df(spark, rows, extra_columns=""):
    return create_literal_table(
        spark, rows, f"doc_id bigint, text string{extra_columns}"
    )


def with_conflicting_columns(df, *column_names):
    """Add string columns with the given names, plus one whose dotted name requires quoting."""
    return df.selectExpr(
        "*", *[f"'own {name}' AS `{name}`" for name in (*column_names, "a.b")]
    )


def min_node_per_component(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}
