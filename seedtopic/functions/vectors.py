"""Column expressions over ``array<float>``/``array<double>`` word vectors.

The arithmetic runs in double precision through higher-order functions
(``zip_with``, ``aggregate``), so it stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    return _col(c).cast("array<double>")


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def dot(a: Column | str, b: Column | str) -> Column:
    prods = F.zip_with(as_double(a), as_double(b), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    return F.sqrt(F.aggregate(as_double(a), F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column | str, b: Column | str, b_norm: Column | None = None) -> Column:
    """Cosine similarity; a zero vector's similarity to anything is 0."""
    na = norm(a)
    nb = norm(b) if b_norm is None else b_norm
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def is_zero(a: Column | str) -> Column:
    return F.forall(as_double(a), lambda x: x == 0)
