"""Error metrics and histogram quantile estimation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, sqrt, try_divide


def mae(error: Column) -> Column:
    """Build an aggregate expression for the mean absolute error."""
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Build an aggregate expression for the root mean squared error."""
    return sqrt(avg(error * error))


def improvement_pct(baseline_mae: Column, model_mae: Column) -> Column:
    """Return the percentage reduction in MAE from the baseline; null if the baseline MAE is 0."""
    return try_divide(100 * (baseline_mae - model_mae), baseline_mae)


def bucket_quantile(buckets: str, count: str, share: float) -> Column:
    """Estimate the ``share`` quantile of ``count`` values from a cumulative histogram.

    The ``buckets`` column is an array of ``(bound, total)`` in ascending order, with the first
    bucket starting at 0. The estimate is linearly interpolated within the bucket containing the
    target rank and is capped at the highest finite bound.
    """
    rank = f"{share}D * {count}"
    lower = "coalesce(reached.bound, 0)"
    fraction = f"({rank} - reached.total) / (bucket.total - reached.total)"
    return expr(
        f"""aggregate({buckets}, struct(double(NULL) AS bound, 0D AS total), (reached, bucket) ->
            CASE WHEN reached.total >= {rank} OR bucket.bound = double('Infinity') THEN reached
                 WHEN bucket.total < {rank}
                 THEN struct(bucket.bound AS bound, double(bucket.total) AS total)
                 ELSE struct({lower} + (bucket.bound - {lower}) * ({fraction}) AS bound, {rank} AS total)
            END).bound"""
    )
