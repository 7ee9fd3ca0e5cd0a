"""Newton's method for penalised logistic regression, batched over multiple problems.

Each problem minimises C x (sum of weight x log loss) + a penalty: half the squared coefficients
(L2) or their absolute values (L1). The intercept is the first coefficient and is not penalised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarecast.kernels.batches import (
    change_mask,
    list_array_to_matrix,
    downcast_integers,
    unpack_bits,
)

MAX_PASSES = 100
MAX_SWEEPS = 1000
# Convergence is quadratic, so after a step this small the error is about its square.
STEP_TOLERANCE = 1e-4
# Rows are unpacked in chunks small enough to fit in the CPU cache.
RUN_ROWS = 4096

Block = Mapping[str, np.ndarray]


class Penalty(NamedTuple):
    c: float
    is_l1: bool = False


class TrainingView(NamedTuple):
    """The data subsets (``parts``) a fit trains on, with its feature scaling and class weights."""

    parts: Sequence[int] = ()
    centers: Sequence[float] | float = 0.0
    spreads: Sequence[float] | float = 1.0
    class_weights: Sequence[float] = (1.0, 1.0)


def build_block(table: pa.Table) -> Block:
    columns = zip(table.column_names, table.columns)
    return {
        n: list_array_to_matrix(c) if pa.types.is_list(c.type) else c.to_numpy()
        for n, c in columns
    }


def build_sorted_blocks(table: pa.Table) -> list[Block]:
    """Build compact blocks, sorted so that rows with identical binary features are adjacent.

    The few synthetic rows whose parents differ in those features go in a separate block, since
    only they need the interpolation factor ``gap``.
    """
    block = build_block(table.drop_columns("part"))
    block["label"], block["bits"] = block["label"].astype(np.int8), downcast_integers(
        block["bits"]
    )
    order = np.lexsort(block["bits"].T)
    is_interpolated = (block["bits"] != block.get("neighbor_bits", block["bits"])).any(
        axis=1
    )[order]
    subsets = (order[~is_interpolated], block.keys() - {"gap", "neighbor_bits"}), (
        order[is_interpolated],
        block,
    )
    return [
        {name: block[name][indices] for name in names}
        for indices, names in subsets
        if len(indices)
    ]


def _build_design_matrix(
    chunk: Block, view: TrainingView, n_coefs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled numeric matrix, segment start offsets, and each segment's binary features.

    A segment is a run of rows with identical binary features. The numeric matrix has one row for
    the intercept and one per numeric feature. Missing values are imputed with the feature's centre.
    """
    numeric = np.ones((1 + chunk["measures"].shape[1], len(chunk["label"])))
    numeric[1:] = chunk["measures"].T
    numeric[1:] -= np.reshape(view.centers, (-1, 1))
    numeric[1:] /= np.reshape(view.spreads, (-1, 1))
    if not np.isfinite(numeric).all():
        numeric = np.nan_to_num(numeric)
    is_first = change_mask(chunk["bits"]).any(axis=1)
    if "gap" in chunk:
        is_interpolated = (chunk["bits"] != chunk["neighbor_bits"]).any(axis=1)
        is_first |= is_interpolated | change_mask(is_interpolated)
    starts = np.flatnonzero(is_first)
    bits = unpack_bits(chunk["bits"][starts], n_coefs - len(numeric)).astype(float)
    if "gap" in chunk:
        neighbor_bits = unpack_bits(chunk["neighbor_bits"][starts], bits.shape[1])
        bits += chunk["gap"][starts, None] * (neighbor_bits - bits)
    return numeric, starts, bits


def compute_loss_terms(
    block: Block, view: TrainingView, coefficients: np.ndarray
) -> np.ndarray:
    """Compute a block's weighted loss, gradient and flattened Hessian per row of ``coefficients``.

    Each segment of rows with identical binary features is summed before multiplying by them.
    """
    (n_problems, n_coefs), n_numeric = (
        coefficients.shape,
        1 + block["measures"].shape[1],
    )
    loss = np.zeros(n_problems)
    gradient = np.zeros((n_problems, n_coefs))
    hessians = np.zeros((n_problems, n_coefs, n_coefs))
    for start in range(0, len(block["label"]), RUN_ROWS):
        chunk = {
            name: values[start : start + RUN_ROWS] for name, values in block.items()
        }
        (numeric, starts, bits), label = _build_design_matrix(
            chunk, view, n_coefs
        ), chunk["label"].astype(float)
        weight = chunk.get("weight", 1.0) * np.take(view.class_weights, chunk["label"])
        log_odds = (coefficients[:, n_numeric:] @ bits.T).repeat(
            np.diff(starts, append=len(label)), 1
        )
        log_odds += coefficients[:, :n_numeric] @ numeric
        exp_neg_abs = np.exp(-np.abs(log_odds))
        max_prob = 1 / (1 + exp_neg_abs)
        loss += (
            np.log1p(exp_neg_abs) + (np.maximum(log_odds, 0) - label * log_odds)
        ) @ weight
        residual = weight * (np.maximum(exp_neg_abs, log_odds > 0) * max_prob - label)
        gradient[:, :n_numeric] += residual @ numeric.T
        gradient[:, n_numeric:] += np.add.reduceat(residual, starts, axis=1) @ bits
        for hessian, curvature in zip(hessians, weight * exp_neg_abs * max_prob**2):
            weighted_numeric = numeric * curvature
            segment_sums = np.add.reduceat(weighted_numeric, starts, axis=1)
            hessian[:n_numeric, :n_numeric] += weighted_numeric @ numeric.T
            hessian[:n_numeric, n_numeric:] += segment_sums @ bits
            weighted_bits = bits * np.sqrt(segment_sums[0, :, None])
            hessian[n_numeric:, n_numeric:] += weighted_bits.T @ weighted_bits
    hessians[:, n_numeric:, :n_numeric] = hessians[:, :n_numeric, n_numeric:].swapaxes(
        1, 2
    )
    return np.column_stack([loss, gradient, hessians.reshape(n_problems, -1)])


def compute_keyed_loss_terms(
    readers: Mapping[int, Sequence[tuple]], pair: tuple
) -> Iterator[tuple]:
    """Yield the blocks' summed loss terms for each (fit, view, coefficients) using their part."""
    part, blocks = pair
    for fit_id, view, coefficients in readers.get(part, ()):
        yield fit_id, sum(
            compute_loss_terms(block, view, coefficients) for block in blocks
        )


def _proximal_newton_step(
    coefficients: np.ndarray, terms: np.ndarray, is_l1: bool
) -> np.ndarray:
    """Return the step that minimises the penalty plus the quadratic approximation of the loss."""
    n_coefs = len(coefficients)
    gradient = terms[1 : 1 + n_coefs].copy()
    hessian = terms[1 + n_coefs :].reshape(n_coefs, n_coefs)
    penalised = np.arange(n_coefs) > 0
    if not is_l1:
        return -np.linalg.solve(
            hessian + np.diag(penalised), gradient + coefficients * penalised
        )
    # Coordinate descent with soft thresholding, as in Friedman, Hastie and Tibshirani (2010).
    solution = coefficients.copy()
    curvature = hessian.diagonal()
    for _ in range(MAX_SWEEPS):
        previous = solution.copy()
        for j in np.flatnonzero(curvature):
            rho = curvature[j] * solution[j] - gradient[j]
            updated = np.sign(rho) * max(abs(rho) - penalised[j], 0) / curvature[j]
            gradient += hessian[j] * (updated - solution[j])
            solution[j] = updated
        if np.abs(solution - previous).max() < STEP_TOLERANCE**2:
            break
    return solution - coefficients


def minimise(
    evaluate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    penalties: Sequence[Penalty],
    n_coefs: int,
) -> np.ndarray:
    """Solve one problem per penalty and return the optimal coefficients.

    ``evaluate`` takes the indices of the unconverged problems and their trial coefficients, and
    returns their summed :func:`compute_loss_terms`. A step that increases the objective is halved.
    """
    cs, is_l1 = map(np.array, zip(*penalties))
    accepted, step = np.zeros((2, len(cs), n_coefs))
    best_objective = np.full(len(cs), np.inf)
    unconverged = np.arange(len(cs))
    for _ in range(MAX_PASSES):
        trials = accepted[unconverged] + step[unconverged]
        all_terms = cs[unconverged, None] * evaluate(unconverged, trials)
        for problem, trial, terms in zip(unconverged, trials, all_terms):
            penalty = np.abs(trial[1:]) if is_l1[problem] else trial[1:] ** 2 / 2
            objective = terms[0] + penalty.sum()
            if objective <= best_objective[problem] * (1 + 1e-10):
                accepted[problem], best_objective[problem] = trial, objective
                step[problem] = _proximal_newton_step(trial, terms, is_l1[problem])
            else:
                step[problem] /= 2
        unconverged = np.flatnonzero(~(np.abs(step).max(axis=1) < STEP_TOLERANCE))
        if not len(unconverged):
            return accepted + step
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes"
    )


def fit_group(group: pa.Table, c: float, n_coefs: int) -> pa.Table:
    """Fit one group that is small enough for a single task."""
    block = build_block(group)
    optimum = minimise(
        lambda _, trial: compute_loss_terms(block, TrainingView(), trial),
        [Penalty(c)],
        n_coefs,
    )
    return pa.table({"fit": group["fit"].slice(0, 1), "coefficients": optimum.tolist()})
