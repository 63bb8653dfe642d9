"""Geometric mean that is safe for zeros, negatives, NULLs and huge values.

Rules, applied in order to the non-NULL values of a group:

1. no value gives NULL;
2. one value gives that value;
3. any zero gives 0;
4. an odd number of negative values gives NaN;
5. otherwise exp(mean(ln|x|)), the n-th root of the product's absolute value,
   which never overflows or underflows the way a running product would.

:func:`geomean` builds the result from native aggregates only (count, sum,
max), so Spark aggregates it partially on the map side and a huge group
never has to sit in one task. :func:`register_geomean` additionally makes the
rule callable by name in SQL through a vectorized Arrow aggregate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def geomean(col: Column | str) -> Column:
    """Aggregate expression: the geometric mean of a numeric column."""
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    n = F.count(x)
    zeros = F.count_if(x == 0)
    negatives = F.count_if(x < 0)
    log_sum = F.sum(F.when(x != 0, F.ln(F.abs(x))))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(n == 1, F.max(x))
        .when(zeros > 0, F.lit(0.0))
        .when(negatives % 2 == 1, F.lit(float("nan")))
        .otherwise(F.exp(log_sum / n))
    )


def geomean_of_counts(values: np.ndarray, weights: np.ndarray) -> float | None:
    """The same rules over distinct values with their multiplicities."""
    keep = ~np.isnan(values)
    values, weights = values[keep], weights[keep]
    n = weights.sum()
    if n == 0:
        return None
    if n == 1:
        return float(values[weights > 0][0])
    if np.any(values == 0):
        return 0.0
    if int(weights[values < 0].sum()) % 2 == 1:
        return float("nan")
    return float(np.exp(np.dot(weights, np.log(np.abs(values))) / n))


@F.arrow_udf(DoubleType())
def _geomean_udaf(x: pa.Array) -> float:
    v = x.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return geomean_of_counts(v, np.ones(len(v), dtype=np.int64))


@F.arrow_udf(DoubleType())
def _geomean_weighted_udaf(x: pa.Array, w: pa.Array) -> float:
    v = x.cast(pa.float64()).to_numpy(zero_copy_only=False)
    weights = w.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
    return geomean_of_counts(v, weights)


def register_geomean(spark: SparkSession, name: str = "geomean") -> None:
    """Register ``name(x)`` and ``name_weighted(x, count)`` as SQL aggregates.

    Spark runs Python aggregates without a partial step, so a SQL report over
    large groups should first compact rows to (value, count) pairs with a
    native GROUP BY and call the weighted form, as the province report does.
    """
    spark.udf.register(name, _geomean_udaf)
    spark.udf.register(f"{name}_weighted", _geomean_weighted_udaf)
