"""Aggregate functions composed from built-ins, so they keep Spark's partial aggregation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def geometric_mean(x: "Column | str") -> Column:
    """The n-th root of the product of the non-null values, as exp(mean(ln|x|)).

    The log form never overflows (the product of 1..199 does). Rules: no values gives
    null; one value gives that value; any zero gives 0; an odd number of negative values
    gives NaN; otherwise the root of the product of absolute values. Every part is a
    mergeable built-in aggregate (counts and a mean), so partial aggregation applies.
    """
    x = F.col(x) if isinstance(x, str) else x
    n = F.count(x)
    zeros = F.count(F.when(x == 0, 1))
    negatives = F.count(F.when(x < 0, 1))
    log_mean = F.avg(F.when(x != 0, F.ln(F.abs(x))))
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(n == 1, F.max(x).cast("double"))
            .when(zeros > 0, F.lit(0.0))
            .when(negatives % 2 == 1, F.lit(float("nan")))
            .otherwise(F.exp(log_mean)))


def register_geometric_mean(spark: SparkSession, name: str = "geo_mean") -> None:
    """Make ``name(x)`` callable from SQL with the same rules as :func:`geometric_mean`.

    SQL functions cannot hold aggregates, so the SQL name is a grouped-aggregate Arrow
    function: it receives each group's values as one array. It has no partial stage, so
    DataFrame code should prefer :func:`geometric_mean`.
    """
    def geo_mean(values: pa.Array) -> float:
        v = values.drop_null().to_numpy(zero_copy_only=False).astype("float64")
        if v.size == 0:
            return None
        if v.size == 1:
            return float(v[0])
        if (v == 0).any():
            return 0.0
        if int((v < 0).sum()) % 2 == 1:
            return float("nan")
        return float(np.exp(np.log(np.abs(v)).mean()))

    spark.udf.register(name, F.arrow_udf(geo_mean, DoubleType()))
