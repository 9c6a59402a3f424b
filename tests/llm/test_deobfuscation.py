"""Tests for the character n-gram model, using synthetic words in several scripts."""

import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from dishlane.llm import character_grams
from dishlane.llm.deobfuscation import CharacterModel
from tests.llm.corpus import make_documents_df

SCRIPTS = [
    "abcdefghijklmnopqrstuvwxyz",
    "абвгдежзиклмнопрстуфхцчшщыэюя",
    "αβγδεζηθικλμνξοπρτυφχψω",
]
SCRIPTS += [
    "".join(
        chr(0x4E00 + 4095 * step + offset) for step in range(5) for offset in range(6)
    )
]


def char_ngrams(word):
    padded = f"^^^^{word} "
    return [padded[i : i + 5] for i in range(len(word) + 1)]


def test_ngram_counts_do_not_collide(spark):
    rng = random.Random(25)
    words = ["".join(rng.choices(rng.choice(SCRIPTS), k=12)) for _ in range(70_000)]
    training_words = words[100:]
    query_grams = [gram for word in words[:200] for gram in char_ngrams(word)]
    texts = [
        " ".join(training_words[start : start + 100] * 2)
        for start in range(0, len(training_words), 100)
    ]
    model = CharacterModel.fit(
        make_documents_df(spark, list(enumerate(texts))).coalesce(1), max_shipped=10**7
    )

    grams = [gram for word in training_words for gram in char_ngrams(word)]
    suffix_counts = Counter(gram[-order:] for gram in grams for order in range(1, 6))
    context_counts = Counter(gram[-order:-1] for gram in grams for order in range(1, 6))

    def compute_expected_cost(gram):
        probability = 1 / character_grams._ALPHABET_SIZE
        smoothing = character_grams._SMOOTHING
        for order in range(1, 6):
            probability = (
                2 * suffix_counts[gram[-order:]] + smoothing * probability
            ) / (2 * context_counts[gram[-order:-1]] + smoothing)
        return -math.log(probability)

    *context_chars, last_chars = np.array(
        [list(map(ord, gram.replace("^", "\0"))) for gram in query_grams], np.uint32
    ).T
    states = reduce(
        character_grams.following,
        context_chars,
        np.tile(character_grams.WORD_START, (len(query_grams), 1)),
    )
    assert model.shipped.costs(states, last_chars) == pytest.approx(
        list(map(compute_expected_cost, query_grams)), abs=1e-5
    )


def test_counts_above_size_limit_remain_distributed(spark):
    model = CharacterModel.fit(
        make_documents_df(spark, [(1, "several words")]), max_shipped=10
    )
    assert model.shipped is None and model.counts.count() > 10
