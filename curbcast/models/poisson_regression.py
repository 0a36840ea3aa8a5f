"""Log-linear Poisson regression on the history features, a fast alternative to boosted trees."""

from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, exp, greatest, lit, log1p

from curbcast.models.inputs import validate_and_count_targets
from curbcast.operators.features import HISTORY_FEATURES, TARGET
from curbcast.session import materialize
from curbcast.sources.files import Location
from curbcast.sources.journal import read_json, to_json


def _log1p_feature(col_name: str) -> Column:
    return log1p(greatest(col_name, lit(0.0)))


@dataclass(frozen=True)
class PoissonRegression:
    """Fitted model where log expected demand is ``intercept + sum(weight * ln(1 + feature))``."""

    intercept: float
    weights: dict[str, float]

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the predicted demand as the ``output`` column."""
        terms = (_log1p_feature(name) * weight for name, weight in self.weights.items())
        return rows.withColumn(output, exp(sum(terms, lit(self.intercept))))

    def save(self, file: Location) -> None:
        """Write the intercept and weights to a new JSON file."""
        file.write_text(to_json(asdict(self)))

    @classmethod
    def load(cls, file: Location) -> "PoissonRegression":
        """Load a saved model from a JSON file."""
        return cls(**read_json(file))


def fit(rows: DataFrame) -> PoissonRegression:
    """Fit the model to convergence on stored feature rows by unpenalised maximum likelihood.

    Rows with identical history features are first aggregated into one weighted row. This leaves the
    optimum unchanged and speeds up each iteration, since low-volume zones have many identical rows.
    """
    validate_and_count_targets(rows)
    weighted_df = rows.groupBy(*HISTORY_FEATURES).agg(
        avg(TARGET).alias("label"), count("*").cast("double").alias("weight")
    )
    log_df = weighted_df.withColumns(
        {name: _log1p_feature(name) for name in HISTORY_FEATURES}
    )
    assembled_df = VectorAssembler(
        inputCols=[*HISTORY_FEATURES], outputCol="features"
    ).transform(log_df)
    model = GeneralizedLinearRegression(
        family="poisson",
        link="log",
        weightCol="weight",
        regParam=0.0,
        tol=1e-8,
        maxIter=100,
    ).fit(materialize(assembled_df.select("features", "label", "weight")))
    weights = dict(zip(HISTORY_FEATURES, model.coefficients.toArray().tolist()))
    return PoissonRegression(model.intercept, weights)
