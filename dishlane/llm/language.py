"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed character n-grams and words.
Each within-family classifier is trained only on its two languages, so its weights focus on the features that
distinguish closely related languages.

Voting can only select a language seen in training. The text must therefore also fit the predicted language's profile
(its feature frequencies); otherwise the score drops to 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby, islice
from math import comb
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    sigmoid,
)
from dishlane.llm.documents import (
    Columns,
    annotate,
    map_batches,
    map_texts,
    sample_training_rows,
)
from dishlane.llm.words import EncodedWords, code_points, hash_strings, matches_pattern
from dishlane.operators.frames import create_literal_table, repartition_for_fanout
from dishlane.operators.joins import lookup
from dishlane.runtime import materialize

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 2_000

# ISO 639-1 codes by language family. Unlisted languages are clustered by profile similarity.
FAMILIES = {
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "si", "ur"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Austronesian": ("id", "jv", "mg", "ms", "su", "tl"),
}

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_SVM_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Sigmoid slope: a text on the SVM margin (decision value 1) gets a pairwise confidence of 98%.
_STEEPNESS = 4.0
# The score ramps from 0 to its full value over this range of profile fit, relative to a typical text.
_TYPICALITY_RANGE = (0.7, 0.9)
# With these limits on learned family size and weights per classifier, 200 languages take about 70 MB.
_MAX_LEARNED_FAMILY_SIZE = 8
_MAX_CLASSIFIER_WEIGHTS = 1 << 13
_MAX_PROFILE_WEIGHTS = 1 << 14


class SparseFeatureVector(NamedTuple):
    """A sparse vector indexed by feature hash slot."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def largest(cls, dense: np.ndarray, max_features: int) -> SparseFeatureVector:
        slots = np.sort(np.argpartition(-np.abs(dense), max_features)[:max_features])
        slots = slots[dense[slots] != 0]
        return cls(slots.astype(np.int32), dense[slots].astype(np.float16))

    @classmethod
    def from_bytes(cls, slots: bytes, values: bytes) -> SparseFeatureVector:
        return cls(np.frombuffer(slots, np.int32), np.frombuffer(values, np.float16))

    def as_row(self) -> Columns:
        return {"slots": [self.slots.tobytes()], "values": [self.values.tobytes()]}

    def dense(self) -> np.ndarray:
        dense = np.zeros(1 << _FEATURE_BITS, np.float32)
        dense[self.slots] = self.values
        return dense


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical one-vs-one language classifier.

    ``families`` groups the trained languages by family, and ``weights`` holds one vector per pairwise classifier.
    A language's profile holds the log frequency of each feature, scaled to average 1 over a typical text.
    """

    families: list[list[str]]
    weights: list[SparseFeatureVector]
    profiles: dict[str, SparseFeatureVector]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        families: Mapping[str, tuple[str, ...]] = FAMILIES,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` of at most ``examples_per_language`` documents per language.

        Rows with a null ``lang`` or no letters are ignored. Each classifier is trained within a single task.
        """
        labelled = docs.select("doc_id", "text", "lang").filter(F.isnotnull("lang"))
        sample = repartition_for_fanout(
            sample_training_rows(labelled, examples_per_language, F.col("lang")),
            "doc_id",
        )
        sample = sample.filter(F.col("text").rlike(_LETTER)).withColumn(
            "draw", F.xxhash64("text")
        )
        examples = materialize(
            map_texts(
                sample,
                _vectorize,
                "lang string, draw bigint, slots binary, values binary",
            )
        )

        by_language = repartition_for_fanout(examples, "lang").sortWithinPartitions(
            "lang", "draw"
        )
        profile_rows = sorted(
            map_batches(
                by_language,
                _fit_language_profiles,
                "lang string, slots binary, values binary",
            ).collect()
        )
        profiles = {
            lang: SparseFeatureVector.from_bytes(*profile)
            for lang, *profile in profile_rows
        }

        family_by_code = {
            code: family for family, codes in families.items() for code in codes
        }
        by_family: dict[str | None, list[str]] = {}
        for lang in profiles:
            by_family.setdefault(
                family_by_code.get(lang.lower().replace("_", "-").partition("-")[0]), []
            ).append(lang)
        unlisted_profiles = {lang: profiles[lang] for lang in by_family.pop(None, [])}
        model_families = sorted(
            [*by_family.values(), *_cluster_language_families(unlisted_profiles)]
        )
        class_pairs = _build_one_vs_one_pairs(model_families)

        label_rows = [
            (pair_id, lang, label)
            for pair_id, pair in enumerate(class_pairs)
            for languages, label in zip(pair, (1, -1))
            for lang in languages
        ]
        pair_labels = create_literal_table(
            docs.sparkSession, label_rows, "duel int, lang string, sign int"
        )
        pair_examples = lookup(examples, pair_labels, "lang", "inner")
        by_pair = repartition_for_fanout(pair_examples, "duel").sortWithinPartitions(
            "duel", "draw", "sign"
        )
        weight_rows = sorted(
            map_batches(
                by_pair,
                _train_pairwise_classifiers,
                "duel int, slots binary, values binary",
            ).collect()
        )
        return cls(
            model_families,
            [SparseFeatureVector.from_bytes(*weights) for _, *weights in weight_rows],
            profiles,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the product of the family and language confidences.

        Text in an unseen language is assigned the closest known language, with a score at or near 0. The ``text`` is
        never truncated. The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and empty input
        yields empty output. Other columns pass through; an existing ``lang_pred`` or ``score`` column is overwritten.
        """
        return annotate(docs, self.predict, "lang_pred string, score double")

    def predict(self, texts: pa.Array) -> Columns:
        words = EncodedWords.of(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            valid_rows = np.flatnonzero(
                words.totals(matches_pattern(words.vocabulary, _LETTER)) > 0
            )
            classifiers = iter(self.weights)
            family_svms, *language_svms = (
                list(islice(classifiers, comb(len(classes), 2)))
                for classes in (self.families, *self.families)
            )
            batch = _FeatureBatch(
                np.arange(len(texts)), words, *_extract_features(words.vocabulary)
            )
            for family, family_batch, family_score in batch.only(valid_rows).tournament(
                self.families, family_svms
            ):
                for lang, lang_batch, score in family_batch.tournament(
                    family, language_svms[self.families.index(family)]
                ):
                    confidence = (
                        family_score[
                            np.searchsorted(family_batch.rows, lang_batch.rows)
                        ]
                        * score
                    )
                    languages[lang_batch.rows], scores[lang_batch.rows] = (
                        lang,
                        confidence * lang_batch.typicality(self.profiles[lang]),
                    )
        return {"lang_pred": pa.array(languages, pa.string()), "score": scores}


@dataclass(frozen=True)
class _FeatureBatch:
    """Selected ``rows`` of a text batch, with the feature ``slots`` and feature count of each distinct word."""

    rows: np.ndarray
    words: EncodedWords
    slots: np.ndarray
    lengths: np.ndarray

    def only(self, indices: np.ndarray) -> _FeatureBatch:
        if len(indices) == len(self.rows):
            return self
        counts = self.words.counts[indices]
        codes = pa.array(
            self.words.codes[
                concat_ranges(lengths_to_offsets(self.words.counts)[indices], counts)
            ]
        ).dictionary_encode()
        used_codes = codes.dictionary.to_numpy()
        words = EncodedWords(
            self.words.vocabulary.take(used_codes), codes.indices.to_numpy(), counts
        )
        slots = self.slots[
            concat_ranges(
                lengths_to_offsets(self.lengths)[used_codes], self.lengths[used_codes]
            )
        ]
        return _FeatureBatch(self.rows[indices], words, slots, self.lengths[used_codes])

    def sums(self, weights: SparseFeatureVector) -> np.ndarray:
        return self.words.totals(
            row_sums(weights.dense().take(self.slots), self.lengths).astype(float)
        )

    def tournament(
        self, classes: Sequence, classifiers: list[SparseFeatureVector]
    ) -> Iterator[tuple[object, _FeatureBatch, np.ndarray]]:
        """Run one-vs-one voting and yield each predicted class, its texts and their minimum pairwise confidences."""
        norms = _estimate_norms(self.words.totals(self.lengths))
        shape = (len(classes), len(self.rows))
        votes = np.zeros(shape)
        confidence = np.ones(shape)
        for (positive, negative), weights in zip(
            combinations(range(len(classes)), 2), classifiers
        ):
            positive_prob = sigmoid(_STEEPNESS * self.sums(weights) / norms)
            for class_idx, prob in (
                (positive, positive_prob),
                (negative, 1 - positive_prob),
            ):
                votes[class_idx] += prob > 0.5
                confidence[class_idx] = np.minimum(confidence[class_idx], prob)
        predictions = np.argmax(votes + confidence / 2, axis=0)
        for label in np.unique(predictions):
            yield classes[label], self.only(
                np.flatnonzero(predictions == label)
            ), confidence[label, predictions == label]

    def typicality(self, profile: SparseFeatureVector) -> np.ndarray | float:
        """Score each text's profile fit from 0 to 1. An empty profile (a single-example language) always scores 1."""
        if not len(profile.slots):
            return 1.0
        return np.interp(
            self.sums(profile) / self.words.totals(self.lengths),
            _TYPICALITY_RANGE,
            (0, 1),
        )


def _cluster_language_families(
    profiles: Mapping[str, SparseFeatureVector],
) -> list[list[str]]:
    """Group languages by average-linkage clustering on profile cosine similarity, with a cap on cluster size."""
    if not profiles:
        return []
    clusters = [[lang] for lang in profiles]
    dense = (profile.dense() for profile in profiles.values())
    products = np.array(
        [
            [vector[other.slots] @ other.values for other in profiles.values()]
            for vector in dense
        ]
    )
    norms = np.sqrt(products.diagonal()).clip(1)
    cosines = products / np.outer(norms, norms)
    while True:
        sizes = np.array(list(map(len, clusters)))
        can_merge = np.triu(np.add.outer(sizes, sizes) <= _MAX_LEARNED_FAMILY_SIZE, 1)
        if not can_merge.any():
            return list(map(sorted, clusters))
        target, source = np.unravel_index(
            np.where(can_merge, cosines / np.outer(sizes, sizes), -1).argmax(),
            can_merge.shape,
        )
        clusters[target] += clusters.pop(source)
        cosines[target] += cosines[source]
        cosines[:, target] += cosines[:, source]
        cosines = np.delete(np.delete(cosines, source, 0), source, 1)


def _build_one_vs_one_pairs(
    families: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return each classifier's positive and negative languages: all family pairs, then the pairs within each family."""
    language_pairs = [
        ([first], [second])
        for family in families
        for first, second in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature slots of all words and the count per word, using only lowercased letters."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", ""
    )
    codepoints, lengths = code_points(letters)
    padded = np.insert(
        codepoints, np.repeat(lengths_to_offsets(lengths), 2)[1:-1], ord(" ")
    ).astype(np.uint64)
    offsets = lengths_to_offsets(lengths + 2)
    remaining = np.repeat(offsets[1:] * (lengths > 0), lengths + 2) - np.arange(
        len(padded)
    )

    slots = np.empty((len(padded), _MAX_NGRAM_LENGTH), np.int32)
    ngram_hashes = np.zeros(len(padded), np.uint64)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes + np.roll(padded, -shift)) * GOLDEN_GAMMA
        slots[:, shift] = ngram_hashes >> 64 - _FEATURE_BITS
    # The leading padding unigram carries no information, so replace it with the whole-word hash.
    slots[offsets[:-1], 0] = hash_strings(letters) >> 64 - _FEATURE_BITS
    return slots[remaining[:, None] > np.arange(_MAX_NGRAM_LENGTH)], row_sums(
        remaining.clip(0, _MAX_NGRAM_LENGTH), lengths + 2
    )


def _estimate_norms(n_features: np.ndarray) -> np.ndarray:
    """Approximate the L2 norm of a count vector from its total feature count.

    Assumes that features are all distinct in short texts and occur in fixed proportions in long ones.
    """
    return np.sqrt(1 + n_features + (n_features / 10) ** 2)


def _vectorize(docs: pa.RecordBatch) -> Columns:
    words, term_counts = EncodedWords.of(docs["text"]).frequencies()
    slots, lengths = _extract_features(words.vocabulary)
    slot_offsets = lengths_to_offsets(lengths)
    doc_bounds = lengths_to_offsets(words.counts)[1:-1]
    doc_slots, doc_values = [], []
    for codes, frequencies in zip(
        np.split(words.codes, doc_bounds), np.split(term_counts, doc_bounds)
    ):
        unique_slots, inverse = np.unique(
            slots[concat_ranges(slot_offsets[codes], lengths[codes])],
            return_inverse=True,
        )
        counts = np.bincount(inverse, np.repeat(frequencies, lengths[codes]))
        doc_slots.append(unique_slots)
        doc_values.append((counts / _estimate_norms(counts.sum())).astype(np.float16))
    sizes = np.array([len(unique_slots) for unique_slots in doc_slots])
    return {
        "lang": docs["lang"],
        "draw": docs["draw"],
        "slots": as_binary(np.concatenate(doc_slots), sizes),
        "values": as_binary(np.concatenate(doc_values), sizes),
    }


def _group_examples_by(
    key: str, batches: Iterator[pa.RecordBatch], *extra_cols: str
) -> Iterator[tuple[object, list[tuple]]]:
    """Yield the vectors and ``extra_cols`` values for each run of rows with the same ``key``.

    Vectors are zero-copy views, so a task holds only one copy of one group's examples.
    """

    def iter_examples() -> Iterator[tuple]:
        for batch in batches:
            slots, sizes = from_binary(batch["slots"], np.int32)
            values, _ = from_binary(batch["values"], np.float16)
            vectors = map(
                SparseFeatureVector,
                *(
                    np.split(flat, lengths_to_offsets(sizes)[1:-1])
                    for flat in (slots, values)
                ),
            )
            yield from zip(
                batch[key].to_pylist(),
                vectors,
                *(batch[name].to_pylist() for name in extra_cols),
            )

    return (
        (value, [example[1:] for example in group])
        for value, group in groupby(iter_examples(), key=itemgetter(0))
    )


def _fit_language_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Fit one profile per language, scaled by the median fit of half its examples to a profile of the other half."""

    def compute_log_frequencies(
        examples: list[tuple[SparseFeatureVector]],
    ) -> SparseFeatureVector:
        totals = np.zeros(1 << _FEATURE_BITS)
        for ((slots, values),) in examples:
            totals[slots] += values
        return SparseFeatureVector.largest(
            np.log1p(totals / totals.mean()), _MAX_PROFILE_WEIGHTS
        )

    for lang, examples in _group_examples_by("lang", batches):
        train_profile = compute_log_frequencies(examples[::2]).dense()
        holdout_scores = [
            np.average(train_profile[slots], weights=values)
            for ((slots, values),) in examples[1::2]
        ]
        baseline = np.median(holdout_scores or [0])
        profile = compute_log_frequencies(examples).dense()
        yield {
            "lang": [lang],
            **SparseFeatureVector.largest(
                profile / (baseline or np.inf), _MAX_PROFILE_WEIGHTS
            ).as_row(),
        }


def _train_pairwise_classifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for pair_id, examples in _group_examples_by("duel", batches, "sign"):
        yield {
            "duel": [pair_id],
            **SparseFeatureVector.largest(
                _train_linear_svm(examples), _MAX_CLASSIFIER_WEIGHTS
            ).as_row(),
        }


def _train_linear_svm(examples: list[tuple[SparseFeatureVector, int]]) -> np.ndarray:
    """Minimize the squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    alphas = [0.0] * len(examples)
    diagonal = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for idx in rng.permutation(len(examples)):
            (slots, values), label = examples[idx]
            values = values.astype(np.float32)
            gradient = (
                label * float(weights.take(slots) @ values) - 1 + diagonal * alphas[idx]
            )
            if gradient < 0 or alphas[idx]:
                step = max(
                    -gradient / (float(values @ values) + diagonal), -alphas[idx]
                )
                alphas[idx] += step
                weights[slots] += label * step * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights
