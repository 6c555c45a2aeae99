"""Vector algebra on sequences of columns, so that each component stays a primitive double in generated code."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Sequence[Column]


def vector(names: Sequence[str], prefix: str = "") -> Vector:
    """Build a vector from column names. A prefix such as ``"a."`` qualifies them with a join alias or struct name."""
    return [F.col(prefix + name) for name in names]


def alias_components(components: Vector, names: Sequence[str]) -> list[Column]:
    """Alias the components with the given column names."""
    return [
        component.alias(name) for component, name in zip(components, names, strict=True)
    ]


def subtract(a: Vector, b: Vector) -> Vector:
    """Return ``a - b``."""
    return [p - q for p, q in zip(a, b, strict=True)]


def add_scaled(origin: Vector, direction: Vector, scale: Column | float) -> Vector:
    """Return ``origin + direction * scale``."""
    return [p + d * scale for p, d in zip(origin, direction, strict=True)]


def dot(a: Vector, b: Vector) -> Column:
    """Return the dot product."""
    return reduce(operator.add, (p * q for p, q in zip(a, b, strict=True)))


def cross(a: Vector, b: Vector) -> Vector:
    """Return the cross product of two 3D vectors."""
    return [
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    ]


def norm(a: Vector) -> Column:
    """Return the Euclidean norm."""
    return F.sqrt(dot(a, a))


def unit(a: Vector) -> Vector:
    """Normalize ``a`` to unit length. The zero vector yields null components."""
    length = norm(a)
    return [F.try_divide(component, length) for component in a]


def distance(a: Vector, b: Vector) -> Column:
    """Return the Euclidean distance."""
    return norm(subtract(a, b))
