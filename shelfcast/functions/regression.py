"""Batched linear quantile regression solver that runs inside a Spark task.

Spark groups the rows; this module minimises pinball loss for one bounded group with the
Frisch-Newton interior-point method (Portnoy and Koenker, Statistical Science, 1997). Several
regressions are solved at once, one per row of the target matrix. It imports only NumPy, so it
can be serialized with the task and shipped to executors.
"""

import numpy as np

RANK_TOLERANCE = 1e-10
GAP_TOLERANCE = 1e-10
MAX_STEPS = 200
STEP_MARGIN = 0.9995
CAREFUL_STEP_MARGIN = 0.9
RIDGES = (1e-14, 1e-13, 1e-12, 1e-11)
TIDY_DECIMALS = 6


def total_loss(errors, quantiles):
    """Sum the pinball loss over each row of ``errors`` (actual minus forecast)."""
    return quantiles * errors.sum(axis=1) - np.minimum(errors, 0.0).sum(axis=1)


def fit(inputs, targets, quantiles, weights=None):
    """Fit one quantile regression with intercept per row of ``targets``.

    ``inputs`` has shape (rows, inputs), ``targets`` (fits, rows) and ``quantiles`` (fits,).
    ``weights`` is (fits, rows) or (1, rows); a weight of 0 excludes a row from a fit, but the first
    row must have a nonzero weight. Returns the parameters (fits, 1 + inputs), intercept first, and
    their weighted mean loss. Constant inputs get a coefficient of 0; collinear inputs share theirs.
    """
    if weights is None:
        starts, lengths = find_equal_runs(np.vstack([inputs.T, targets]))
        inputs = inputs[starts]
        targets = targets.take(starts, axis=1)
        weights = lengths[None, :]
    design = np.column_stack([np.ones(len(inputs)), inputs])
    basis, basis_to_params = _orthonormal_basis(design, weights)
    coordinates = _minimise_pinball_loss(
        basis, (targets - targets[:, :1]) * weights, quantiles
    )
    raw_params = _linear_combination(basis_to_params, coordinates)
    raw_params[:, 0] += targets[:, 0]

    # Interior-point methods stop just short of the optimum. A forecast of 1e-12 instead of 0
    # would order a whole unit, so prefer rounded parameters whenever their loss is no worse.
    rounded_params = np.round(raw_params, TIDY_DECIMALS) + 0.0
    raw_loss = total_loss((targets - raw_params @ design.T) * weights, quantiles)
    rounded_loss = total_loss(
        (targets - rounded_params @ design.T) * weights, quantiles
    )
    use_rounded = rounded_loss <= raw_loss * (1 + GAP_TOLERANCE)
    loss = np.where(use_rounded, rounded_loss, raw_loss) / weights.sum(axis=1)
    return np.where(use_rounded[:, None], rounded_params, raw_params), loss


def find_equal_runs(values):
    """Return the start and length of each run of identical rows in a (columns, rows) matrix.

    Weeks without sales produce such runs, and each can be collapsed into one weighted row.
    """
    starts = np.flatnonzero(np.append(True, np.diff(values, axis=1).any(axis=0)))
    return starts, np.diff(starts, append=values.shape[1]).astype(float)


def _orthonormal_basis(design, weights):
    """Return an orthonormal basis for each weighted design matrix and its mapping to parameters.

    Basis vectors beyond a design's rank are all zero. Columns are shifted by their first value,
    which makes a constant column exactly zero, and scaled by their norm before the shift, which
    prevents rounding noise from being treated as signal.
    """
    offset = np.append(0.0, design[0, 1:])
    norms = np.sqrt(weights**2 @ design**2)
    norms[norms == 0] = 1.0
    scaled = (design - offset) * weights[:, :, None] / norms[:, None, :]
    singular_values, components = _robust_svd(np.linalg.qr(scaled, mode="r"))
    rank_mask = singular_values > RANK_TOLERANCE * singular_values[:, :1]
    components = (
        components
        / np.where(rank_mask, singular_values, np.inf)[:, :, None]
        * scaled.any(axis=1)[:, None, :]
    )
    components = components[:, : rank_mask.sum(axis=1).max()]
    basis_to_params = components / norms[:, None, :]
    basis_to_params[:, :, 0] -= basis_to_params @ offset
    return components @ scaled.transpose(0, 2, 1), basis_to_params


def _robust_svd(r_factor):
    """Return singular values and right singular vectors, using the transpose if LAPACK fails."""
    try:
        return np.linalg.svd(r_factor, full_matrices=False)[1:]
    except np.linalg.LinAlgError:
        singular_vectors, singular_values, _ = np.linalg.svd(
            r_factor.transpose(0, 2, 1), full_matrices=False
        )
        return singular_values, singular_vectors.transpose(0, 2, 1)


def _project(basis, values):
    return (basis @ values[:, :, None])[:, :, 0]


def _linear_combination(basis, position):
    return (position[:, None, :] @ basis)[:, 0]


def _rowwise_dot(left, right):
    return np.einsum("ij,ij->i", left, right)[:, None]


def _batched_gram_matrices(basis, weights):
    return (basis * weights[:, None, :]) @ basis.transpose(0, 2, 1)


def _make_shared_gram_fn(basis):
    """Return a function computing all weighted Gram matrices of a shared design in one product."""
    row_idx, col_idx = np.triu_indices(len(basis))
    products = basis[row_idx] * basis[col_idx]
    product_idx = np.empty((len(basis), len(basis)), dtype=int)
    product_idx[row_idx, col_idx] = product_idx[col_idx, row_idx] = np.arange(
        len(row_idx)
    )
    return lambda _, weights: (weights @ products.T).take(product_idx, axis=1)


def _minimise_pinball_loss(basis, targets, quantiles):
    """Return the coordinates in ``basis`` that minimise pinball loss for each row of ``targets``.

    Long steps on the normal equations are fastest. If those stay singular after regularisation, or
    the iterations stall at the boundary, restart with shorter steps and a QR factorisation.
    """
    try:
        with np.errstate(over="raise", divide="raise", invalid="raise"):
            return _solve_interior_point(
                basis, targets, quantiles, _make_normal_equations_solver, STEP_MARGIN
            )
    except (np.linalg.LinAlgError, ArithmeticError):
        return _solve_interior_point(
            basis, targets, quantiles, _orthogonal_directions, CAREFUL_STEP_MARGIN
        )


def _regularise_gram(gram):
    """Add just enough ridge to each Gram matrix's diagonal to make its determinant positive.

    Identical rows all round in the same direction, and on some CPUs the error exceeds the smallest
    ridge. Larger ridges apply only to matrices that need them, so other fits in the batch are
    unaffected.
    """
    diagonal = np.einsum("ijj->ij", gram)
    needs_ridge = slice(None)
    for ridge in RIDGES:
        diagonal[needs_ridge] += ridge * diagonal[needs_ridge] + (
            diagonal[needs_ridge] == 0
        )
        needs_ridge = np.linalg.slogdet(gram)[0] <= 0
        if not needs_ridge.any():
            break
    return gram


def _make_normal_equations_solver(basis, gram_fn, weights):
    """Return a weighted least-squares solver mapping ``rhs`` to its solution and weighted residual."""
    gram = _regularise_gram(gram_fn(basis, weights))

    def solve(rhs):
        delta = np.linalg.solve(gram, _project(basis, weights * rhs)[:, :, None])[
            :, :, 0
        ]
        return delta, weights * (rhs - _linear_combination(basis, delta))

    return solve


def _orthogonal_directions(basis, _, weights):
    """Return a QR-based equivalent of the ``_make_normal_equations_solver`` solver.

    This avoids the Gram matrix, where small weights are lost to rounding next to large ones. One
    tiny ridge row per basis vector keeps the diagonal of R nonzero for any weights.
    """
    sqrt_weights = np.sqrt(weights)
    scaled = basis * sqrt_weights[:, None, :]
    norms = np.linalg.norm(scaled, axis=2, keepdims=True)
    ridge = (1e-14 * norms + (norms == 0)) * np.eye(basis.shape[1])
    q_factor, r_factor = np.linalg.qr(
        np.concatenate([scaled, ridge], axis=2).transpose(0, 2, 1)
    )
    q_factor = q_factor[:, : weights.shape[1]].transpose(0, 2, 1)

    def solve(rhs):
        coordinates = _project(q_factor, sqrt_weights * rhs)
        delta = np.linalg.solve(r_factor, coordinates[:, :, None])[:, :, 0]
        return delta, sqrt_weights * (
            sqrt_weights * rhs - _linear_combination(q_factor, coordinates)
        )

    return solve


def _solve_interior_point(basis, targets, quantiles, make_solver, step_margin):
    """Run Newton iterations, starting from the least-squares solutions, until all fits converge.

    Errors are split into ``over - under``, both positive. The dual variables ``dual`` and
    ``slack`` sum to 1 per row. The duality gap ``dual . under + slack . over`` bounds the distance
    from the minimum loss, and each fit stops independently once its gap is within tolerance.
    """
    num_rows = targets.shape[1]
    target_scale = np.abs(targets).mean(axis=1, keepdims=True)
    solution = np.zeros((len(targets), basis.shape[1]))
    active = np.flatnonzero(target_scale[:, 0] > 0)
    basis = basis if len(basis) == 1 else basis[active]

    scaled_targets = targets[active] / target_scale[active]
    solution[active] = _project(basis, scaled_targets)
    errors = scaled_targets - _linear_combination(basis, solution[active])
    margin = np.abs(errors).mean(axis=1, keepdims=True)
    over = np.maximum(errors, 0) + margin
    under = np.maximum(-errors, 0) + margin
    slack = np.repeat(quantiles[active, None], num_rows, axis=1)
    state = (1 - slack, slack, over, under)
    gram_fn = (
        _make_shared_gram_fn(basis[0]) if len(basis) == 1 else _batched_gram_matrices
    )

    for _ in range(MAX_STEPS):
        dual, slack, over, under = state
        gap = _rowwise_dot(dual, under) + _rowwise_dot(slack, over)
        loss = quantiles[active] * over.sum(axis=1) + (
            1 - quantiles[active]
        ) * under.sum(axis=1)
        unconverged = ~(gap[:, 0] <= GAP_TOLERANCE * (loss + 1))
        if not unconverged.any():
            return solution * target_scale
        if not unconverged.all():
            active = active[unconverged]
            gap = gap[unconverged]
            state = tuple(variable[unconverged] for variable in state)
            basis = basis if len(basis) == 1 else basis[unconverged]
        dual, slack, over, under = state
        solve = make_solver(basis, gram_fn, 1 / (over / slack + under / dual))
        delta, state = _newton_step(solve, step_margin, gap, *state)
        solution[active] += delta
    raise ArithmeticError(
        f"a quantile regression did not converge in {MAX_STEPS} steps"
    )


def _step_length(margin, *relative_changes):
    """Return the largest step length, at most 1, that keeps all variables positive."""
    min_change = np.minimum.reduce([change.min(axis=1) for change in relative_changes])
    return (margin / np.maximum(-min_change, margin))[:, None]


def _newton_step(solve, margin, gap, dual, slack, over, under):
    """Take one predictor-corrector step (Mehrotra, SIAM Journal on Optimization, 1992)."""
    errors = over - under
    _, d_dual = solve(errors)
    dual_rate = d_dual / dual
    slack_rate = -d_dual / slack
    under_rate = -1 - dual_rate
    over_rate = -1 - slack_rate
    d_under = under * under_rate
    d_over = over * over_rate
    dual_update = _step_length(margin, dual_rate, slack_rate) * d_dual
    step_size = _step_length(margin, under_rate, over_rate)
    affine_gap = _rowwise_dot(dual + dual_update, under + step_size * d_under)
    affine_gap += _rowwise_dot(slack - dual_update, over + step_size * d_over)

    barrier = (affine_gap / gap) ** 3 * gap / (2 * dual.shape[1])
    under_correction = barrier / dual - dual_rate * d_under
    over_correction = barrier / slack - slack_rate * d_over
    delta, d_dual = solve(errors + under_correction - over_correction)
    dual_rate = d_dual / dual
    slack_rate = -d_dual / slack
    d_under = under_correction - under * (1 + dual_rate)
    d_over = over_correction - over * (1 + slack_rate)
    dual_update = _step_length(margin, dual_rate, slack_rate) * d_dual
    step_size = _step_length(margin, d_under / under, d_over / over)
    state = (
        dual + dual_update,
        slack - dual_update,
        over + step_size * d_over,
        under + step_size * d_under,
    )
    return step_size * delta, state
