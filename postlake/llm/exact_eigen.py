"""Eigendecomposition of a positive semi-definite integer matrix via its exact characteristic polynomial.

No rounding occurs until a root has been isolated, so the rank is exact and tiny, repeated or nearly repeated
eigenvalues lose no accuracy. Matrices are NumPy arrays of Python integers, and polynomials are lists of
coefficients in descending order of degree.
"""

import math
from collections.abc import Iterable
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

# Eigenvalues that agree in this many leading bits are treated as one repeated eigenvalue.
ROOT_BITS = 160
_DECIMAL_PRECISION = 80
_INVERSE_ITERATIONS = 3


def choose_prime_moduli(matrix: np.ndarray) -> list[int]:
    """Return enough primes to reconstruct every coefficient, each small enough that dot products fit in 64 bits.

    By Maclaurin's inequality, the coefficients' absolute values sum to at most (1 + mean eigenvalue) ^ size.
    """
    size = len(matrix)
    remaining_bound = 2 * (2 + matrix.trace() // size) ** size
    primes = []
    candidate = math.isqrt((2**63 - 1) // (size + 1))
    divisors = np.arange(2, math.isqrt(candidate) + 1)
    while remaining_bound:
        candidate -= 1
        if (candidate % divisors).all():
            primes.append(candidate)
            remaining_bound //= candidate
    return primes


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo a prime by recurrence on the Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    subdiag_products = np.ones(size, np.int64)
    block_polys[0, 0] = 1
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        cofactors = hessenberg[: k + 1, k] * subdiag_products[: k + 1] % prime
        block_polys[k + 1] = (
            np.roll(block_polys[k], 1) - cofactors @ block_polys[: k + 1]
        ) % prime
    return block_polys[size, ::-1].tolist()


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to a similar upper Hessenberg matrix by pairing each row operation with its inverse column operation."""
    for column, row in pairwise(range(len(matrix) - 1)):
        pivots = row + np.flatnonzero(matrix[row:, column])
        if not len(pivots):
            continue
        swap = [row, pivots[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        factors = (
            matrix[row + 1 :, column] * pow(int(matrix[row, column]), -1, prime) % prime
        )
        matrix[row + 1 :, column:] = (
            matrix[row + 1 :, column:] - np.outer(factors, matrix[row, column:])
        ) % prime
        matrix[:, row] = (matrix[:, row] + matrix[:, row + 1 :] @ factors) % prime
    return matrix


def chinese_remainder(residues_by_prime: Iterable[tuple[int, list[int]]]) -> list[int]:
    """Reconstruct the polynomial with the smallest absolute coefficients from its residues modulo each prime."""
    solution, modulus = 0, 1
    for prime, residues in residues_by_prime:
        solution = solution + modulus * (
            (np.array(residues, object) - solution) * pow(modulus, -1, prime) % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in solution]


def rank(polynomial: list[int]) -> int:
    """Return the number of nonzero roots."""
    return max(power for power, coefficient in enumerate(polynomial) if coefficient)


def isolate_root(polynomial: list[int], k: int) -> Fraction:
    """Return the ``k``-th largest root, counting multiplicity, to ``ROOT_BITS`` bits, for ``1 <= k <= rank``.

    Bisects by counting the roots above the midpoint. Once the interval holds a single root, a sign test suffices.
    """
    low = Fraction(0)
    high = Fraction(1 << polynomial[1].bit_length())
    roots_above_low = rank(polynomial)
    roots_above_high = 0
    while (high - low) * 2**ROOT_BITS > low:
        mid = (low + high) / 2
        if roots_above_low - roots_above_high > 1:
            roots_above_mid = _count_roots_above(polynomial, mid)
        else:
            value = _synthetic_divide(_scale_roots(polynomial, mid), mid.numerator)[-1]
            roots_above_mid = (
                roots_above_low
                if value * (-1) ** roots_above_low > 0
                else roots_above_high
            )
        if roots_above_mid >= k:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return high


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Apply Descartes' rule of signs to the Taylor expansion at ``point``. This is exact as all roots are real."""
    quotient = _scale_roots(polynomial, point)
    taylor_coefficients = []
    while quotient:
        *quotient, remainder = _synthetic_divide(quotient, point.numerator)
        taylor_coefficients.append(remainder)
    return sum(
        (a > 0) != (b > 0) for a, b in pairwise(filter(None, taylor_coefficients))
    )


def _scale_roots(polynomial: list[int], point: Fraction) -> list[int]:
    """Multiply the polynomial's roots by the denominator of ``point``, which must be a power of two."""
    bits = point.denominator.bit_length() - 1
    return [coefficient << bits * power for power, coefficient in enumerate(polynomial)]


def _synthetic_divide(polynomial: list[int], root: int) -> list[int]:
    """Divide by ``x - root`` and return the quotient's coefficients followed by the remainder."""
    return list(
        accumulate(polynomial, lambda acc, coefficient: acc * root + coefficient)
    )


def compute_eigenvector(
    matrix: np.ndarray, eigenvalue: Fraction, seed: int
) -> np.ndarray:
    """Compute a unit eigenvector for ``eigenvalue`` by inverse iteration in high-precision decimal arithmetic.

    For a repeated eigenvalue, different seeds give linearly independent vectors.
    """
    size = len(matrix)
    guard_digits = len(str(math.ceil(matrix.trace() / eigenvalue)))
    with localcontext(prec=_DECIMAL_PRECISION + guard_digits):
        # The eigenvalue may be exact, so perturb the shift to keep the system from being exactly singular.
        shift = (
            Decimal(eigenvalue.numerator)
            / eigenvalue.denominator
            * (1 + Decimal(2) ** -ROOT_BITS)
        )
        lu, permutation = _lu_factorize(
            matrix * Decimal(1) - shift * np.identity(size, object)
        )
        vector = np.array(
            [*map(Decimal, np.random.default_rng(seed).standard_normal(size))]
        )
        for _ in range(_INVERSE_ITERATIONS):
            vector = _lu_solve(lu, vector[permutation])
            vector /= (vector @ vector).sqrt()
    return vector.astype(float)


def _lu_factorize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L and U factors packed into one array, and the row permutation from partial pivoting."""
    permutation = np.arange(len(matrix))
    for step in range(len(matrix)):
        swap = [step, step + np.argmax(abs(matrix[step:, step]))]
        trailing = slice(step + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[trailing, step] /= matrix[step, step]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, step], matrix[step, trailing]
        )
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector
