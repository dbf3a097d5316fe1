"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. The
tables are trained by cyclic gradient boosting: each step fits a shallow tree on a single term's
features. A tree over bins is itself a lookup table, so individual trees are never stored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, islice

import numpy as np

_MAIN_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
# L2 regularization added to each leaf's Hessian to shrink updates for leaves with few examples.
_RIDGE = 1.0
# Every n-th example of each class is held out for early stopping. Validation loss must rise by the
# threshold, in standard deviations, so noise from a few examples cannot stop training.
_VALIDATION_STRIDE = 5
_OVERFIT_Z_THRESHOLD = 2


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature. ``edges`` holds the upper bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose size depends on the features, not on the number of training rows."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus each term's contribution."""
        total = np.full(len(values), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(values)]
        return total

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.log_odds(values))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values at the quantiles and the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, bins) * len(values) / bins
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to gradient and Hessian histograms and return each cell's Newton step."""
    total_grad = gradients.sum()
    total_hess = hessians.sum()
    best_gain = total_grad**2 / (total_hess + _RIDGE)
    best_split = None
    for axis in range(gradients.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradients.ndim) if other != axis)
        left_grad, left_hess = (
            np.cumsum(hist.sum(other_axes))[:-1] for hist in (gradients, hessians)
        )
        gains = left_grad**2 / (left_hess + _RIDGE)
        gains += (total_grad - left_grad) ** 2 / (total_hess - left_hess + _RIDGE)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradients.shape, total_grad / (total_hess + _RIDGE))
    children = zip(np.split(gradients, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _fit_interaction_tree(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Return the Newton steps of the best tree with one split on each of two features.

    The splits are searched jointly because neither has any gain alone in a pure interaction.
    """

    def sum_quadrants(hist: np.ndarray) -> np.ndarray:
        corner = hist.cumsum(0).cumsum(1)
        top = corner[:, -1:]
        left = corner[-1:]
        total = corner[-1, -1]
        return np.array(
            [[corner, top - corner], [left - corner, total - top - left + corner]]
        )

    grad_sums = sum_quadrants(gradients)
    steps = grad_sums / (sum_quadrants(hessians) + _RIDGE)
    row, column = np.unravel_index(
        (grad_sums * steps).sum((0, 1)).argmax(), gradients.shape
    )
    rows, columns = np.indices(gradients.shape)
    return steps[(rows > row).astype(int), (columns > column).astype(int), row, column]


def _boosting_step(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a shallow tree on the term's features and return its log-odds update and gain."""
    probabilities = _sigmoid(log_odds)
    gradients, hessians = (
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    )
    if len(term.features) == 1:
        step = _fit_tree(gradients, hessians, _TREE_DEPTH)
    else:
        step = _fit_interaction_tree(gradients, hessians)
    return step, float((step * gradients).sum())


def _iter_boosting_cycles(
    model: AdditiveModel, terms: Sequence[Term], values: np.ndarray, labels: np.ndarray
) -> Iterator[list[Term]]:
    """Boost the terms round-robin on top of the model, yielding them before each cycle."""
    terms, log_odds = list(terms), model.log_odds(values)
    cells = [term.cells(values) for term in terms]
    while True:
        yield list(terms)
        for index, term in enumerate(terms):
            step = (
                _LEARNING_RATE * _boosting_step(term, cells[index], labels, log_odds)[0]
            )
            terms[index] = replace(term, table=term.table + step)
            log_odds += step.ravel()[cells[index]]


def _select_cycle_count(
    model: AdditiveModel,
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    max_cycles: int,
) -> int:
    """Return the cycle count with the best validation loss on early stop, else ``max_cycles``."""
    holdout = (
        np.where(labels, labels.cumsum(), (~labels).cumsum()) % _VALIDATION_STRIDE == 1
    )
    cells = [term.cells(values[holdout]) for term in terms]
    baseline = model.log_odds(values[holdout])
    snapshots = _iter_boosting_cycles(model, terms, values[~holdout], labels[~holdout])
    best_cycle, best_losses = 0, None
    for cycle, fitted_terms in enumerate(islice(snapshots, max_cycles + 1)):
        log_odds = baseline + sum(
            term.table.ravel()[idx] for term, idx in zip(fitted_terms, cells)
        )
        losses = np.logaddexp(0, np.where(labels[holdout], -log_odds, log_odds))
        if best_losses is None or losses.sum() < best_losses.sum():
            best_cycle, best_losses = cycle, losses
        elif (losses - best_losses).sum() > _OVERFIT_Z_THRESHOLD * np.linalg.norm(
            losses - best_losses
        ):
            return best_cycle
    return max_cycles


def _boost(
    model: AdditiveModel,
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    max_cycles: int,
) -> AdditiveModel:
    """Boost ``terms`` on the full training set and add them to the model."""
    cycles = _select_cycle_count(model, terms, values, labels, max_cycles)
    fitted_terms = next(
        islice(_iter_boosting_cycles(model, terms, values, labels), cycles, None)
    )
    return AdditiveModel(model.intercept, (*model.terms, *fitted_terms))


def _init_terms(values: np.ndarray, interaction_order: int, bins: int) -> list[Term]:
    edges = [bin_edges(column, bins) for column in values.T]
    return [
        Term(
            group,
            tuple(edges[f] for f in group),
            np.zeros([len(edges[f]) + 1 for f in group]),
        )
        for group in combinations(range(len(edges)), interaction_order)
    ]


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, pairs: int = 8, max_cycles: int = 60
) -> AdditiveModel:
    """Fit one main effect per feature, then the top ``pairs`` pairwise interactions.

    If either class is missing, the model predicts the smoothed class prior (0.5 for empty input).
    """
    model = AdditiveModel(float(np.log((labels.sum() + 1) / ((~labels).sum() + 1))), ())
    if labels.all() or not labels.any():
        return model
    model = _boost(
        model, _init_terms(values, 1, _MAIN_BINS), values, labels, max_cycles
    )
    log_odds = model.log_odds(values)
    ranked_interactions = sorted(
        _init_terms(values, 2, _PAIR_BINS),
        key=lambda term: -_boosting_step(term, term.cells(values), labels, log_odds)[1],
    )
    return _boost(model, ranked_interactions[:pairs], values, labels, max_cycles)
