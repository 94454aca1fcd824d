"""The chi-square distribution, for tests of independence with any number of levels."""

from __future__ import annotations

import math


def chi_square_cdf(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with that many degrees of freedom is at most ``x``.

    The regularized incomplete gamma function: by its series below the mean, and by its
    continued fraction above it, where each converges quickly.
    """
    if x <= 0:
        return 0.0
    a, y = degrees / 2, x / 2
    front = math.exp(a * math.log(y) - y - math.lgamma(a))
    if y < a + 1:
        term = total = 1 / a
        step = a
        while term > total * 1e-16:
            step += 1
            term *= y / step
            total += term
        return min(front * total, 1.0)
    # Convergents p / q of the upper tail, rescaled so that neither overflows.
    low_p, low_q, p, q, n, value = 0.0, 1.0, 1.0, y + 1 - a, 0, None
    while value is None or abs(p / q - value) > abs(value) * 1e-15:
        value, n = p / q, n + 1
        b, c = y + 2 * n + 1 - a, -n * (n - a)
        low_p, low_q, p, q = p, q, b * p + c * low_p, b * q + c * low_q
        scale = abs(q) or 1.0
        low_p, low_q, p, q = low_p / scale, low_q / scale, p / scale, q / scale
    return 1 - front * value
