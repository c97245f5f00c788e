"""The standard normal quantile as a native expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published coefficients of algorithm AS241 (Wichura 1988), highest power first: numerator and
# denominator for the middle of the distribution, its tails and its far tails.
MIDDLE = (
    (2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
     13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.387132872796366608),
    (5226.495278852854561, 28729.085735721942674, 39307.89580009271061, 21213.794301586595867,
     5394.1960214247511077, 687.1870074920579083, 42.313330701600911252, 1.0),
)
TAIL = (
    (7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177, 1.27045825245236838258,
     3.64784832476320460504, 5.7694972214606914055, 4.6303378461565452959, 1.42343711074968357734),
    (1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966, 0.14810397642748007459,
     0.68976733498510000455, 1.6763848301838038494, 2.05319162663775882187, 1.0),
)
FAR_TAIL = (
    (2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386, 0.026532189526576123093,
     0.29656057182850489123, 1.7848265399172913358, 5.4637849111641143699, 6.6579046435011037772),
    (2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5, 7.868691311456132591e-4,
     0.0148753612908506148525, 0.13692988092273580531, 0.59983220655588793769, 1.0),
)


def _ratio(coefficients: tuple[tuple[float, ...], tuple[float, ...]], r: Column) -> Column:
    above, below = (reduce(lambda total, c: total * r + F.lit(c), side[1:], F.lit(side[0])) for side in coefficients)
    return above / below


def quantile(p: Column) -> Column:
    """The value that a standard normal variable stays below with probability ``p``, for 0 < p < 1; else NULL.

    Correct to about 16 digits.
    """
    from_middle = p - F.lit(0.5)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    tail = F.when(r <= 5, _ratio(TAIL, r - F.lit(1.6))).otherwise(_ratio(FAR_TAIL, r - F.lit(5.0)))
    return F.when((p > 0) & (p < 1), F.when(
        F.abs(from_middle) <= 0.425, from_middle * _ratio(MIDDLE, F.lit(0.180625) - from_middle * from_middle)
    ).otherwise(F.signum(from_middle) * tail))
