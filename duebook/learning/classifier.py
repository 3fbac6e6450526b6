"""Shared classifier for the scoring jobs: logistic regression on named features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from duebook.session import checkpoint
from duebook.sinks import Warehouse

NUM_HASH_FEATURES = 1 << 13
MAX_ITERATIONS = 30
TOLERANCE = 1e-4
REGULARISATION = 0.005


def bucketize(value: str, *edges: float) -> str:
    """Bucket a SQL expression by `edges` into a categorical feature, with a separate bucket for nulls."""
    when_clauses = " ".join(
        f"WHEN ({value}) < {edge} THEN 'below {edge}'" for edge in edges
    )
    return f"CASE WHEN ({value}) IS NULL THEN 'unknown' {when_clauses} ELSE 'more' END"


def log_scale(value: str) -> str:
    """Log-transform a non-negative SQL expression into a feature, quantized in steps of about 10%."""
    return f"rint(10 * log1p({value}))"


@dataclass(frozen=True)
class Classifier:
    """Binary classifier that outputs the probability that the `label` column is 1 as `p_<label>`.

    `features` maps names to SQL expressions. Numeric features get one weight, while string and boolean
    features get one per value. Nulls and values not seen in training do not contribute.
    """

    name: str
    label: str
    features: Mapping[str, str]

    def train(self, examples: DataFrame, warehouse: Warehouse) -> PipelineModel:
        """Fit a model to `examples` and save it, overwriting the previous one.

        Identical examples are aggregated into weighted rows first, so training iterates over distinct
        feature combinations rather than the full dataset. Features should therefore have low cardinality.
        """
        # One featureless example per class keeps the fit finite when there are few labels or none.
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            f"int(id) AS {self.label}"
        )
        training = (
            self._with_features(examples)
            .select(self.label, *self._columns)
            .unionByName(prior, True)
        )
        weighted = checkpoint(
            training.groupBy(training.columns)
            .count()
            .sortWithinPartitions(training.columns)
        )
        hasher = FeatureHasher(
            inputCols=self._columns, outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        regression = LogisticRegression(
            labelCol=self.label,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            regParam=REGULARISATION,
            tol=TOLERANCE,
        )
        model = Pipeline(stages=[hasher, regression]).fit(weighted)
        warehouse.store_model(self.name, model)
        return model

    def load(self, warehouse: Warehouse) -> PipelineModel:
        """Load the most recently trained model."""
        return PipelineModel.load(warehouse.model_folder(self.name))

    def score(self, df: DataFrame, model: PipelineModel) -> DataFrame:
        probability = vector_to_array("probability")[1].alias(f"p_{self.label}")
        return model.transform(self._with_features(df)).select(*df.columns, probability)

    @property
    def _columns(self) -> list[str]:
        return [f"feature_{name}" for name in self.features]

    def _with_features(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{expr} AS feature_{name}" for name, expr in self.features.items())
        )
