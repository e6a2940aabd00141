"""Vector arithmetic expressions for ML models."""

from __future__ import annotations

import functools
import json
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    lit,
    transform,
    unwrap_udt,
)


def nested_lit(value: object, data_type: str) -> Column:
    """Return a nested literal. Spark passes it to generated code as data, so new values need no recompilation."""
    return from_json(lit(json.dumps(value)), data_type)


def squared_distance(
    a: Sequence[Column] | Column, b: Sequence[Column] | Column, dimensions: int
) -> Column:
    """Return the squared Euclidean distance between two points, each an array column or a sequence of components."""
    diffs = [a[axis] - b[axis] for axis in range(dimensions)]
    return functools.reduce(operator.add, [diff * diff for diff in diffs])


def dot(vector: Column, weights: list[float]) -> Column:
    """Return the dot product of a dense or sparse MLlib vector with fixed weights."""
    fields = unwrap_udt(vector)
    weights_lit = nested_lit(weights, "array<double>")
    products = transform(
        fields["values"],
        lambda value, i: value * weights_lit[coalesce(fields["indices"][i], i)],
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
