"""Let bindings for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row regardless of how often `body` references it.

    A separate column does not guarantee this: the optimizer may inline its expression into a lambda,
    where it is evaluated once per array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
