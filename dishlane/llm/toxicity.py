"""Toxicity scoring on deobfuscated text.

A few words can make a text toxic regardless of its length. The scorer therefore learns a lexicon of words and
stems that indicate toxicity, and sums the evidence of the matching terms instead of averaging over the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dishlane.llm.arrays import as_lists, row_indices, sigmoid
from dishlane.llm.deobfuscation import CharacterModel
from dishlane.llm.documents import Columns, sample_labelled_documents, map_texts
from dishlane.llm.words import EncodedWords
from dishlane.operators.frames import repartition_for_fanout
from dishlane.runtime import run_concurrently, materialize

MAX_EXAMPLES = 20_000

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# A term is a candidate if its counts fit the hypothesis "this fraction of its documents is toxic" better than chance.
_MARKER_PRECISION = 0.8
_MIN_EVIDENCE = 3.0
# Prior log odds that a term is a toxicity marker.
_MARKER_LOG_ODDS = -6.0
# A term only contributes once its frequency exceeds its rate in clean text by this factor.
_CHANCE_MARGIN = 3.0
_PENALTY = 0.1
_EXAMPLES_PER_TASK = 5_000
# Spark ML's VectorUDT type tag for a sparse vector.
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class Lexicon:
    """Candidate ``terms``: whole words (with a trailing space) and stems.

    ``credence`` is each term's probability of being a toxicity marker, and ``clean_rates`` is its baseline rate per
    word in clean text.
    """

    terms: list[str]
    credence: np.ndarray
    clean_rates: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, toxic_share: float) -> Lexicon:
        """Select the terms whose log-likelihood ratio (toxicity marker versus ordinary word) meets the threshold."""
        n_words = F.size(F.split("text", " "))
        avg_words, n_clean_words = examples.agg(
            F.avg(n_words), F.sum(n_words * (1 - F.col("toxic")))
        ).first()
        compute_evidence = partial(_compute_term_evidence, toxic_share, avg_words)
        markers = (
            map_texts(
                examples, compute_evidence, "term string, evidence double, n double"
            )
            .groupBy("term")
            .agg(
                F.round(F.sum("evidence"), 6).alias("evidence"),
                F.sum("n").alias("n_clean"),
            )
            .filter(F.isnotnull("term") & (F.col("evidence") >= _MIN_EVIDENCE))
        )
        terms, evidence, n_clean = (
            markers.orderBy(F.desc("evidence"), "term").toArrow().columns
        )
        posterior = sigmoid(evidence.to_numpy() + _MARKER_LOG_ODDS)
        return cls(
            terms.to_pylist(), posterior, (n_clean.to_numpy() + 0.5) / n_clean_words
        )

    def strengths(
        self, words: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text index, term index and strength, which grows with frequency above the baseline."""
        terms = pa.array(self.terms, pa.string())
        word_rows = row_indices(words.counts)
        keys = []
        for candidates in _extract_terms(words.vocabulary):
            term_indices = (
                pc.index_in(candidates, terms).fill_null(-1).to_numpy()[words.codes]
            )
            keys.append(
                word_rows[term_indices >= 0] << 32 | term_indices[term_indices >= 0]
            )
        keys, term_counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> 32
        term_indices = keys.astype(np.int32)
        baseline = _CHANCE_MARGIN * self.clean_rates[term_indices] * words.counts[rows]
        return (
            rows,
            term_indices,
            self.credence[term_indices]
            * np.log2(np.maximum((1 + term_counts) / (1 + baseline), 1)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the strengths of lexicon terms in deobfuscated text."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, corpus: DataFrame, labelled: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Fit the character model on all of ``corpus`` and the classifier on up to ``max_examples`` labelled rows.

        ``labelled`` has ``doc_id`` and ``toxic``, plus ``text`` unless that comes from ``corpus``. Rows whose label is
        not 0 or 1 are ignored. If either class is missing (as with empty inputs) or no term separates the classes, the
        model predicts the smoothed fraction of toxic examples.
        """
        labelled = labelled.filter(F.col("toxic").isin(0, 1)).withColumn(
            "toxic", F.col("toxic").cast("int")
        )
        char_model, sample = run_concurrently(
            corpus.sparkSession,
            lambda: CharacterModel.fit(corpus),
            lambda: sample_labelled_documents(labelled, corpus, max_examples),
        )
        deduplicated = repartition_for_fanout(
            sample.select("text", "toxic").distinct(), "text"
        )
        examples = materialize(
            char_model.transform(deduplicated).select(
                F.col("restored").alias("text"), "toxic"
            )
        )
        n_examples, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        lexicon = Lexicon([], np.zeros(0), np.zeros(0))
        if 0 < n_toxic < n_examples:
            lexicon = Lexicon.fit(examples, n_toxic / n_examples)
        if not lexicon.terms:
            return cls(
                char_model,
                lexicon,
                np.zeros(0),
                math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1)),
            )

        schema = StructType().add("features", VectorUDT()).add("label", "integer")
        training_data = map_texts(
            examples, partial(_build_feature_rows, lexicon), schema
        )
        training_data = materialize(
            training_data.repartition(math.ceil(n_examples / _EXAMPLES_PER_TASK))
        )
        estimator = LogisticRegression(
            regParam=_PENALTY / n_examples, standardization=False, maxIter=50, tol=1e-5
        )
        model = estimator.fit(training_data)
        return cls(char_model, lexicon, model.coefficients.toArray(), model.intercept)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full, untruncated ``text`` is toxic.

        Null texts and texts without words score 0, and identical texts get the same score. All rows are returned,
        including duplicates, and empty input yields no rows. Other columns pass through; an existing ``score`` is
        replaced.
        """
        score = partial(_score_batch, self.lexicon, self.weights, self.intercept)
        return self.characters.annotate(docs, score, "score double")


def _score_batch(
    lexicon: Lexicon, weights: np.ndarray, intercept: float, restored: pa.Array
) -> Columns:
    words = EncodedWords.of(restored)
    rows, term_indices, strengths = lexicon.strengths(words)
    evidence = np.bincount(rows, weights[term_indices] * strengths, len(restored))
    return {"score": sigmoid(intercept + evidence) * (words.counts > 0)}


def _extract_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word terms, then one array of stems per stem length, with nulls for shorter words."""
    vocabulary = vocabulary.cast(pa.string())
    yield pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(vocabulary).to_numpy()
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            lengths >= length, pc.utf8_slice_codeunits(vocabulary, 0, length), None
        )


def _compute_term_evidence(
    toxic_share: float, usual_words: float, examples: pa.RecordBatch
) -> Columns:
    """Compute each term's ``evidence`` in a batch and its occurrence count ``n`` in the clean examples.

    Texts with several distinct words sharing a stem are upweighted; unusually long clean texts are downweighted.
    """
    words = EncodedWords.of(examples["text"])
    is_toxic = examples["toxic"].to_numpy() == 1
    precision = max(_MARKER_PRECISION, (1 + toxic_share) / 2)
    length_weights = np.minimum(1, usual_words / (words.counts + 1))
    toxic_llr = math.log(precision / toxic_share)
    clean_llr = math.log((1 - precision) / (1 - toxic_share))
    text_llrs = np.where(is_toxic, toxic_llr, clean_llr * length_weights)
    clean_counts = np.bincount(
        words.codes, np.repeat(~is_toxic, words.counts), len(words.vocabulary)
    )

    (distinct_words, _), terms, evidence, n_clean = words.frequencies(), [], [], []
    for encoded in (
        pc.dictionary_encode(candidates, null_encoding="encode")
        for candidates in _extract_terms(words.vocabulary)
    ):
        word_to_term = encoded.indices.to_numpy()
        n_terms = len(encoded.dictionary)
        text_terms, n_words = EncodedWords(
            encoded.dictionary,
            word_to_term[distinct_words.codes],
            distinct_words.counts,
        ).frequencies()
        terms.append(encoded.dictionary)
        evidence.append(
            np.bincount(
                text_terms.codes,
                np.repeat(text_llrs, text_terms.counts) * np.log2(1 + n_words),
                n_terms,
            )
        )
        n_clean.append(np.bincount(word_to_term, clean_counts, n_terms))
    return {
        "term": pa.concat_arrays(terms),
        "evidence": np.concatenate(evidence),
        "n": np.concatenate(n_clean),
    }


def _build_feature_rows(lexicon: Lexicon, examples: pa.RecordBatch) -> Columns:
    rows, term_indices, strengths = lexicon.strengths(EncodedWords.of(examples["text"]))
    counts = np.bincount(rows, minlength=len(examples))
    vector_types = np.full(len(examples), _SPARSE_VECTOR_TYPE)
    sizes = np.full(len(examples), len(lexicon.terms))
    fields = {
        "type": vector_types,
        "size": sizes,
        "indices": as_lists(term_indices, counts),
        "values": as_lists(strengths, counts),
    }
    return {
        "features": pa.record_batch(fields).to_struct_array(),
        "label": examples["toxic"],
    }
