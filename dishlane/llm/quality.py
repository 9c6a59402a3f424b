"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled web text.

Web text is a mixture of good (positive) and bad (negative) documents. Given the class prior, the fraction of
positives, the negative-class risk is the risk on the mixture minus the prior times the risk on trusted documents.
This estimate is unbiased but drops below zero when a model overfits, so training keeps it non-negative (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator").

All unlabelled documents contribute to the prior and the risk. Their signals are materialized once, and each training
iteration aggregates over them across the cluster. Newton's method keeps the number of iterations low.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    from_binary,
    splitmix64,
    row_indices,
    row_sums,
    run_starts,
    sigmoid,
)
from dishlane.llm.documents import (
    Columns,
    annotate,
    sample_labelled_documents,
    map_batches,
    map_texts,
)
from dishlane.llm.known_words import KnownWords
from dishlane.llm.words import EncodedWords, matches_pattern
from dishlane.operators.frames import repartition_for_fanout
from dishlane.runtime import run_concurrently, materialize, materialize_packed

MAX_EXAMPLES = 10_000

# Language-independent word patterns. The fraction of a text's words matching each pattern is a signal.
_WORD_TYPE_PATTERNS = {
    "shouted": r"\p{Lu}\p{Lu}",
    "capitalized": r"^\p{Lu}",
    "without letters": r"^\P{L}+$",
    "with digits": r"\p{Nd}",
    "with symbols": r"[^\p{L}\p{M}\p{Nd}.,;:!?'’\"()-]",
    "with piled-up marks": r"[^\p{L}\p{M}\p{Nd}]{2}",
    "ending a sentence": r"[.!?…。]$",
    "ending a clause": r"[,;:]$",
    "longer than a function word": r"^.{4}",
    "long": r"^.{7}",
    "overlong": r"^.{20}",
}
# The first signals are the fractions of out-of-vocabulary words and of words with unknown character n-grams.
_N_LEXICAL_SIGNALS = 2
_N_SIGNALS = _N_LEXICAL_SIGNALS + len(_WORD_TYPE_PATTERNS) + 6
# Smoothing term added to the word count when computing fractions, which are unreliable for very short texts.
_EXTRA_WORDS = 5
_NEARBY_WORDS = 64

# Spline knots, as quantiles of the trusted documents. Features measure how far a signal exceeds each knot.
_KNOT_QUANTILES = (0.0, 0.5, 0.9, 0.99, 1.0)
# Weights decay towards 0, except those on lexical signals above the trusted maximum, which decay towards this value.
# This penalizes out-of-vocabulary text even if the unlabelled documents contain no examples of it.
_UNFAMILIAR_WEIGHT = -10.0
# Training stops when the next step's predicted decrease in the objective falls below this.
_TOLERANCE = 1e-8
_WEIGHT_DECAY = 3e-4
# Failure probability of the upper confidence bound on the prior.
_BOUND_RISK = 0.001


@dataclass(frozen=True)
class _DistributedRows:
    """A distributed table of ``signals`` and the basis function that expands them into model features."""

    table: DataFrame
    basis: Callable[[np.ndarray], np.ndarray]


_Rows = np.ndarray | _DistributedRows


@dataclass(frozen=True)
class QualityModel:
    """An additive model over :func:`compute_signals`; ``prior`` is the estimated fraction of good web documents."""

    known: KnownWords
    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        prior: float | None = None,
    ) -> QualityModel:
        """Train on the ``text`` of all ``unlabelled`` documents and at most ``max_examples`` trusted ones.

        ``trusted`` needs only a ``doc_id`` if its texts are in ``unlabelled``. The ``prior`` is estimated unless
        provided. Null and blank texts are ignored; if that leaves either table empty, every text with at least one
        word scores 0.5.
        """
        sample = sample_labelled_documents(trusted, unlabelled, max_examples)
        sample = materialize(
            repartition_for_fanout(sample.select("doc_id", "text"), "doc_id")
        )
        known_words = KnownWords.fit(sample)
        trusted_signals, unlabelled_signals = run_concurrently(
            trusted.sparkSession,
            lambda: _build_signal_table(sample, known_words)
            .toArrow()
            .sort_by("signals"),
            lambda: materialize_packed(_build_signal_table(unlabelled, known_words)),
        )
        return cls.from_signals(
            known_words,
            _decode_signals(trusted_signals["signals"].combine_chunks()),
            unlabelled_signals,
            prior,
        )

    @classmethod
    def from_signals(
        cls,
        known_words: KnownWords,
        trusted: np.ndarray,
        unlabelled: DataFrame,
        prior: float | None = None,
    ) -> QualityModel:
        if not len(trusted) or unlabelled.isEmpty():
            knots = np.zeros((len(_KNOT_QUANTILES), _N_SIGNALS))
            return cls(
                known_words, knots, np.ones(_N_SIGNALS), np.zeros(knots.size + 1), 0.5
            )
        knots = np.quantile(trusted, _KNOT_QUANTILES, axis=0)
        scales = 3 * trusted.std(axis=0) + 0.05
        basis = partial(_spline_basis, knots=knots, scales=scales)
        trusted = basis(trusted)
        unlabelled = _DistributedRows(unlabelled, basis)
        if prior is None:
            prior = estimate_prior(trusted, unlabelled)
        decay_target = np.zeros_like(knots)
        decay_target[-1, :_N_LEXICAL_SIGNALS] = _UNFAMILIAR_WEIGHT
        weights = minimize_non_negative_risk(
            trusted, unlabelled, prior, np.append(decay_target, 0)
        )
        return cls(known_words, knots, scales, weights, prior)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full, untruncated ``text`` is of good quality.

        Null, empty and blank texts score 0, and identical texts get the same score. All rows are returned, including
        duplicates, and empty input returns no rows. Other columns pass through; an existing ``score`` is replaced.
        """
        return annotate(docs, self.predict, "score double")

    def predict(self, texts: pa.Array) -> Columns:
        values, has_words = compute_signals(texts, self.known)
        return {
            "score": sigmoid(
                (_spline_basis(values, self.knots, self.scales) * self.weights).sum(
                    axis=1
                )
            )
            * has_words
        }


def compute_signals(
    texts: pa.Array, known_words: KnownWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's vocabulary, word type, repetition and length signals, and a mask of texts that have words."""
    words = EncodedWords.of(texts)
    text_idx = row_indices(words.counts)
    hashes = splitmix64(words.codes)
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    positions = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
    rolling_hashes = (
        np.roll(hashes, 2) * GOLDEN_GAMMA + np.roll(hashes, 1)
    ) * GOLDEN_GAMMA + hashes
    trigrams = np.where(positions < 2, splitmix64(positions), rolling_hashes)

    def count_repeats(keys: np.ndarray) -> np.ndarray:
        packed_keys = np.sort(text_idx << 40 | (keys >> 24).astype(np.int64))
        return words.counts - np.bincount(
            packed_keys[run_starts(packed_keys)] >> 40, minlength=len(texts)
        )

    counts = known_words.strangeness(words)
    counts += [
        words.totals(matches_pattern(words.vocabulary, pattern))
        for pattern in _WORD_TYPE_PATTERNS.values()
    ]
    counts += [
        row_sums(repeats_previous, words.counts),
        count_repeats(hashes ^ splitmix64(splitmix64(positions // _NEARBY_WORDS))),
        count_repeats(trigrams ^ splitmix64(splitmix64(positions // _NEARBY_WORDS))),
        count_repeats(trigrams),
        pc.count_substring(texts, "\n").to_numpy(),
    ]
    fractions = np.column_stack(counts) / (words.counts[:, None] + _EXTRA_WORDS)
    return np.column_stack([fractions, np.log1p(words.counts)]), words.counts > 0


def estimate_prior(trusted: np.ndarray, unlabelled: _Rows) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best-bin estimation (Garg et al., 2021).

    A preliminary classifier separates trusted from unlabelled rows and produces out-of-fold scores over two folds.
    Above a score that no negative row reaches, the fraction of unlabelled rows equals the prior times the fraction
    of trusted rows. The threshold with the lowest upper confidence bound is selected.
    """
    fold_sizes = _sum_over_rows(
        unlabelled, lambda rows: np.bincount(_assign_folds(rows), minlength=2)
    )
    if min(len(trusted), fold_sizes.sum()) < 2:
        return 0.5
    trusted_fold_sizes = np.bincount(_assign_folds(trusted), minlength=2)

    def compute_fold_losses(
        rows: np.ndarray, weights: np.ndarray, label: int, sizes: np.ndarray
    ) -> np.ndarray:
        folds = _assign_folds(rows)
        return np.concatenate(
            [
                _logistic_loss(rows[folds == n], weights[n], label) / max(sizes[n], 1)
                for n in (0, 1)
            ]
        )

    def newton_step(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        losses = _sum_over_rows(
            unlabelled,
            partial(compute_fold_losses, weights=weights, label=-1, sizes=fold_sizes),
        )
        losses = (
            losses + compute_fold_losses(trusted, weights, 1, trusted_fold_sizes)
        ).reshape(2, -1)
        values, gradients, hessians = map(
            np.array, zip(*map(_add_weight_decay, losses, weights))
        )
        step = -np.linalg.solve(hessians, gradients[:, :, None])[:, :, 0]
        return values.sum(), step, -(gradients * step).sum()

    weights = _descend(newton_step, np.zeros((2, trusted.shape[1])))

    def score_out_of_fold(rows: np.ndarray) -> np.ndarray:
        return (rows * weights[1 - _assign_folds(rows)]).sum(axis=1)

    def compute_histogram(rows: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(thresholds, score_out_of_fold(rows), side="right"),
            minlength=len(thresholds) + 1,
        )

    thresholds = np.sort(score_out_of_fold(trusted))
    trusted_above = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_above = (
        1
        - np.cumsum(_sum_over_rows(unlabelled, compute_histogram))[:-1]
        / fold_sizes.sum()
    )
    sampling_error = sum(
        np.sqrt(np.log(4 / _BOUND_RISK) / (2 * n_rows))
        for n_rows in (len(thresholds), fold_sizes.sum())
    )
    best_idx = np.argmin((unlabelled_above + sampling_error) / trusted_above)
    return float(
        np.clip(unlabelled_above[best_idx] / trusted_above[best_idx], 0.01, 0.99)
    )


def minimize_non_negative_risk(
    trusted: np.ndarray,
    unlabelled: _Rows,
    prior: float,
    decay_target: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit logistic regression weights, pushing the negative-class risk back up whenever it drops below zero.

    The objective uses the absolute value of that risk. Each step scales its gradient by the coefficient ``neg_coef``
    that brings it closest to 0. The weights decay towards ``decay_target``.
    """
    (n_unlabelled,), neg_coef = (
        _sum_over_rows(unlabelled, lambda rows: np.array([len(rows)])),
        1.0,
    )

    def newton_step(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        nonlocal neg_coef
        trusted_pos_loss, trusted_neg_loss = (
            prior * _logistic_loss(trusted, weights, label) / len(trusted)
            for label in (1, -1)
        )
        unlabelled_loss = (
            _sum_over_rows(
                unlabelled, partial(_logistic_loss, weights=weights, label=-1)
            )
            / n_unlabelled
        )
        pos_risk, pos_gradient, pos_hessian = _add_weight_decay(
            trusted_pos_loss, weights - decay_target
        )
        neg_risk, neg_gradient, neg_hessian = _unpack_loss(
            unlabelled_loss - trusted_neg_loss, len(weights)
        )

        # A negative coefficient can make the Hessian indefinite, where a plain Newton step may increase the objective.
        eigenvalues, eigenvectors = np.linalg.eigh(pos_hessian + neg_coef * neg_hessian)
        inv_hessian = (
            eigenvectors / np.maximum(np.abs(eigenvalues), _WEIGHT_DECAY)
        ) @ eigenvectors.T
        pos_step, neg_step = -inv_hessian @ pos_gradient, -inv_hessian @ neg_gradient
        neg_residual, max_correction = (
            neg_risk + neg_gradient @ pos_step,
            -neg_gradient @ neg_step,
        )
        neg_coef = (
            np.sign(neg_residual)
            if abs(neg_residual) >= max_correction
            else neg_residual / max_correction
        )
        step, risk = pos_step + neg_coef * neg_step, pos_risk + abs(neg_risk)
        return (
            risk,
            step,
            risk
            - (pos_risk + pos_gradient @ step + abs(neg_risk + neg_gradient @ step)),
        )

    return _descend(newton_step, np.zeros(trusted.shape[1]) + decay_target)


def _sum_over_rows(
    rows: _Rows, agg_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Aggregate local or distributed rows with ``agg_fn``, which must return a vector that is additive over rows."""
    if isinstance(rows, np.ndarray):
        return agg_fn(rows)
    basis = rows.basis

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = sum(
            agg_fn(basis(_decode_signals(batch["signals"])))
            for batch in batches
            if len(batch)
        )
        if np.ndim(values):
            yield {"position": np.arange(len(values)), "value": values}

    partial_sums = map_batches(rows.table, sum_partition, "position int, value double")
    totals = (
        partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("position")["value"].to_numpy()


def _assign_folds(rows: np.ndarray) -> np.ndarray:
    """Assign each row to fold 0 or 1 by content hash, so that duplicates cannot leak across folds."""
    bits = np.ascontiguousarray(rows, np.float32).view(np.uint32)
    return (splitmix64(bits.sum(axis=1, dtype=np.uint64)) & 1).astype(np.int64)


def _logistic_loss(rows: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the summed logistic loss, gradient and Hessian as one flat vector, using ``label`` (1 or -1) for all rows."""
    margins = label * (rows @ weights)
    error_probs = sigmoid(-margins)
    hessian = (rows.T * (error_probs * (1 - error_probs))) @ rows
    return np.concatenate(
        [
            [np.logaddexp(0, -margins).sum()],
            -label * error_probs @ rows,
            hessian.ravel(),
        ]
    )


def _unpack_loss(
    loss: np.ndarray, n_weights: int
) -> tuple[float, np.ndarray, np.ndarray]:
    return (
        loss[0],
        loss[1 : n_weights + 1],
        loss[n_weights + 1 :].reshape(n_weights, n_weights),
    )


def _add_weight_decay(
    loss: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    decay = np.concatenate(
        [[weights @ weights / 2], weights, np.eye(len(weights)).ravel()]
    )
    return _unpack_loss(loss + _WEIGHT_DECAY * decay, len(weights))


def _descend(
    newton_step: Callable[[np.ndarray], tuple[float, np.ndarray, float]],
    weights: np.ndarray,
) -> np.ndarray:
    """Minimize with backtracking line search. ``newton_step`` returns the objective, step and predicted decrease."""
    objective, step, predicted_decrease = newton_step(weights)
    while predicted_decrease > _TOLERANCE:
        trial = newton_step(weights + step)
        if trial[0] <= objective - 1e-4 * predicted_decrease:
            weights, (objective, step, predicted_decrease) = weights + step, trial
        else:
            step = step / 2
            predicted_decrease = predicted_decrease / 2
    return weights + step


def _spline_basis(
    values: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    excess = np.tanh(np.maximum(values[:, None] - knots, 0) / scales)
    return np.column_stack(
        [excess.reshape(len(values), knots.size), np.ones(len(values))]
    )


def _build_signal_table(docs: DataFrame, known_words: KnownWords) -> DataFrame:
    def compute_batch_signals(batch: pa.RecordBatch) -> Columns:
        values, has_words = compute_signals(batch["text"], known_words)
        return {
            "signals": as_binary(
                values[has_words].ravel(), np.full(has_words.sum(), _N_SIGNALS)
            )
        }

    return map_texts(docs.select("text"), compute_batch_signals, "signals binary")


def _decode_signals(encoded: pa.Array) -> np.ndarray:
    return from_binary(encoded, np.float64)[0].reshape(-1, _N_SIGNALS)
