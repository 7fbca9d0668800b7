"""Truncated SVD (singular values and right vectors) of a tall matrix X by Golub-Kahan-Lanczos bidiagonalization.

Alternating products Xv and X'u build orthonormal bases U and V with XV = UB, where B is a small upper bidiagonal matrix
(Golub and Kahan, 1965). Each new vector is fully reorthogonalized against its basis. Left vectors have one entry per
row, so they are colocated with those rows on the executors. Each step computes both products in a single pass, which
collects one value per column and one per previous step. X'X is never formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np

from headroom.ml.blocks import Block, Blocks

# Tolerances relative to the matrix norm: the residual for convergence, and the vector norm treated as rounding error.
_RESIDUAL_TOLERANCE = 1e-15
_NOISE_TOLERANCE = 1e-13
# Re-caching the blocks copies all of X, which costs more than recomputing the last few left vectors.
_STEPS_PER_UPDATE = 8

# A right vector, plus the projection coefficients, norm (alpha) and coupling (beta) of the previous left vector, if any.
_Step = tuple[np.ndarray, tuple[np.ndarray, float, float] | None]


def compute_truncated_svd(
    blocks: Blocks, columns: int, count: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` singular values of the blocks' ``rows``, descending, and their right vectors as rows.

    A single Lanczos run finds each distinct value only once, so the iteration restarts orthogonally to the vectors
    already found. It stops when a run adds nothing or the remaining energy is too small to contain a leading value.
    """
    (total_energy,) = blocks.sum(
        lambda block: [np.square(block["rows"]).sum(keepdims=True)]
    )[0].ravel()
    values = np.empty(0)
    vectors = np.empty((0, columns))
    rng = np.random.default_rng(seed)
    tolerance = _NOISE_TOLERANCE * math.sqrt(total_energy)
    while total_energy > 0 and len(values) < columns:
        threshold = _top_k_threshold(values, count) + tolerance
        new_values, new_vectors, captured_energy = _run_lanczos(
            blocks, rng.normal(size=columns), vectors, count, threshold, total_energy
        )
        remaining_energy = total_energy - values @ values - captured_energy
        values = np.concatenate([values, new_values])
        vectors = np.vstack([vectors, new_vectors])
        if (
            not len(new_values)
            or remaining_energy + _NOISE_TOLERANCE * total_energy
            < _top_k_threshold(values, count) ** 2
        ):
            break
    top_indices = np.argsort(-values, kind="stable")[:count]
    return values[top_indices], vectors[top_indices]


def _top_k_threshold(values: np.ndarray, count: int) -> float:
    """Return the threshold a value must exceed to enter the top ``count``."""
    return np.sort(values)[-count] if len(values) >= count else 0.0


def _run_lanczos(
    blocks: Blocks,
    start: np.ndarray,
    converged_vectors: np.ndarray,
    count: int,
    bar: float,
    total_energy: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Deflate ``converged_vectors``; return the top values above ``bar``, their vectors and the squared norm of B."""
    norm = math.sqrt(total_energy)
    remaining_dims = len(start) - len(converged_vectors)
    for bidiagonal, right_basis, beta in _bidiagonalize(
        blocks, start, converged_vectors, _NOISE_TOLERANCE * norm
    ):
        u, values, vt = np.linalg.svd(bidiagonal)
        num_selected = np.count_nonzero(values[:count] > bar)
        residuals = beta * np.abs(u[-1, : max(num_selected, 1)])
        # Once over half of the remaining dimensions are covered, finishing this run is cheaper than restarting.
        if (
            residuals.max() <= _RESIDUAL_TOLERANCE * norm
            and 2 * len(values) <= remaining_dims
        ):
            break
    return values[:num_selected], vt[:num_selected] @ right_basis, values @ values


def _bidiagonalize(
    blocks: Blocks, start: np.ndarray, converged_vectors: np.ndarray, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield B, the rows of V' and the next superdiagonal entry of B after each step."""
    right_basis = xt_u = converged_vectors[:0]
    diagonal, superdiagonal, coefficients, pending_steps = [], [], None, []
    direction = _orthogonalize(start, converged_vectors)
    while True:
        right_basis = np.vstack([right_basis, direction / np.linalg.norm(direction)])
        previous_state = (
            (coefficients, diagonal[-1], superdiagonal[-1]) if diagonal else None
        )
        if len(pending_steps) == _STEPS_PER_UPDATE:
            blocks.update(partial(_apply_steps, pending_steps))
            pending_steps = []
        pending_steps.append((right_basis[-1], previous_state))
        coefficients, (squared_norm,), product = blocks.sum(
            lambda block: _compute_inner_products(_apply_steps(pending_steps, block))
        )
        alpha = math.sqrt(max(squared_norm - coefficients @ coefficients, 0))
        # Orthonormalizing u is a linear step, so X'u can be derived from the product with the raw u.
        xt_u = np.vstack(
            [
                xt_u,
                (
                    (product - coefficients @ xt_u) / alpha
                    if alpha > tolerance
                    else 0 * product
                ),
            ]
        )
        direction = _orthogonalize(
            xt_u[-1] - alpha * right_basis[-1],
            np.vstack([converged_vectors, right_basis]),
        )
        diagonal.append(alpha)
        superdiagonal.append(np.linalg.norm(direction))
        yield np.diag(diagonal) + np.diag(
            superdiagonal[:-1], 1
        ), right_basis, superdiagonal[-1]
        if superdiagonal[-1] <= tolerance or len(converged_vectors) + len(
            right_basis
        ) == len(start):
            return


def _apply_steps(steps: list[_Step], block: Block) -> Block:
    """Apply steps to a block. Each orthonormalizes the last left vector using global sums, then computes the next."""
    rows, raw_left = block["rows"], block.get("draft")
    previous_basis = block["left"] if steps[0][1] else np.empty((0, len(rows)))
    left_basis = np.vstack([previous_basis, np.empty((len(steps), len(rows)))])
    basis_size = len(previous_basis)
    for right_vector, previous_state in steps:
        product = rows @ right_vector
        if previous_state:
            coefficients, alpha, beta = previous_state
            left_basis[basis_size] = (
                raw_left - coefficients @ left_basis[:basis_size]
            ) / alpha
            product -= beta * left_basis[basis_size]
            basis_size += 1
        raw_left = product
    return {"rows": rows, "left": left_basis[:basis_size], "draft": raw_left}


def _compute_inner_products(block: Block) -> list[np.ndarray]:
    raw_left = block["draft"]
    return [
        block["left"] @ raw_left,
        np.array([raw_left @ raw_left]),
        raw_left @ block["rows"],
    ]


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalize ``vector`` against the orthonormal rows of ``basis``. A second pass removes rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
