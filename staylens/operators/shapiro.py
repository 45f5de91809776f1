"""Shapiro-Wilk W and its p-value by Royston's approximation (AS R94, 1995).

Applied per group to at most a few thousand values, so plain NumPy inside
an ``applyInPandas`` task is the right size of tool.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

# Polynomial coefficients of Royston's approximation (AS R94), lowest order first.
C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
C6 = (-0.4803, -0.082676, 0.0030302)
G = (-2.273, 0.459)

_N01 = NormalDist()


def _poly(c, x: float) -> float:
    return sum(ci * x ** i for i, ci in enumerate(c))


def _upper_normal(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _weights(n: int) -> np.ndarray:
    """Weights of the differences between opposite order statistics, the outermost first.

    They follow the expected normal scores.  The one or two outermost are corrected by polynomials in 1/sqrt(n);
    the others are scaled so that all ``n`` weights together have length one.
    """
    if n == 3:
        return np.array([math.sqrt(0.5)])
    scores = np.array([-_N01.inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n // 2)])
    unit = scores / math.sqrt(2 * (scores @ scores))
    outer = np.array([unit[k] + _poly(c, n**-0.5) for k, c in enumerate((C1, C2)[: 1 if n <= 5 else 2])])
    inner = scores[len(outer) :]
    return np.concatenate((outer, inner * math.sqrt((1 - 2 * (outer @ outer)) / (2 * (inner @ inner)))))


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """Return (W, p) for a sample of at least 3 values that are not all equal."""
    x = np.sort(np.asarray(values, dtype="float64"))
    n = x.size
    if n < 3 or x[0] == x[-1]:
        return None, None
    half = n // 2
    a = _weights(n)
    diffs = x[::-1][:half] - x[:half]
    num = float(np.dot(a, diffs)) ** 2
    ss = float(np.sum((x - x.mean()) ** 2))
    w = min(num / ss, 1.0)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, min(p, 1.0)
    w1 = 1.0 - w
    if w1 <= 0:
        return w, 1.0
    y = math.log(w1)
    if n <= 11:
        gamma = _poly(G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu, sigma = _poly(C3, n), math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        mu, sigma = _poly(C5, ln), math.exp(_poly(C6, ln))
    return w, _upper_normal((y - mu) / sigma)
