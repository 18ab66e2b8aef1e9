"""Linear least squares from sufficient statistics that Spark computes in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinearFit:
    """The result of a linear regression.

    ``coefficients`` holds the intercept followed by one coefficient per feature. Both it and ``r_squared`` are None if
    the fit is not unique. ``r_squared`` is also None if the target is constant.
    """

    n_rows: int
    coefficients: list[float] | None = None
    r_squared: float | None = None


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, penalty: int = 0
) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept. All of these columns must be non-null 32-bit integers.

    The sums and the solution use exact arithmetic, so the fit is independent of row order and collinear features are
    detected without a tolerance. A ridge ``penalty`` on the features makes the fit unique.
    """
    terms = ["1", *features, target]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    product_sums = df.selectExpr(
        *(
            f"sum(CAST(bigint({terms[i]}) * {terms[j]} AS decimal(28))) AS sum_{i}_{j}"
            for i, j in index_pairs
        )
    ).first()
    moments = [[Fraction(0)] * len(terms) for _ in terms]
    for (i, j), total in zip(index_pairs, product_sums):
        moments[i][j] = moments[j][i] = Fraction(total or 0)
    for i in range(1, len(terms) - 1):
        moments[i][i] += penalty

    *equations, target_sums = moments
    n_rows = int(moments[0][0])
    solution = _solve_normal_equations(equations)
    if solution is None:
        return LinearFit(n_rows)
    ss_tot = target_sums[-1] - target_sums[0] ** 2 / n_rows
    explained = sum(value * total for value, total in zip(solution, target_sums))
    ss_res = (
        target_sums[-1] - explained - penalty * sum(value**2 for value in solution[1:])
    )
    return LinearFit(
        n_rows,
        [float(value) for value in solution],
        float(1 - ss_res / ss_tot) if ss_tot else None,
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve an augmented matrix by Gauss-Jordan elimination. Returns None on a zero pivot, which means collinearity."""
    for i in range(len(equations)):
        if not equations[i][i]:
            return None
        pivot_row = [value / equations[i][i] for value in equations[i]]
        equations = [
            [value - row[i] * pivot for value, pivot in zip(row, pivot_row)]
            for row in equations
        ]
        equations[i] = pivot_row
    return [row[-1] for row in equations]
