"""Generalised linear models over categorical features, trained on pre-aggregated rows.

Rows with identical features are aggregated into one weighted row before training, which yields the same model from a
table that barely grows with the data. Each feature value is encoded as a ``name=value`` token and mapped to a
coefficient by feature hashing, so the model has a fixed size and drops no values, regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import normalize_text
from wardhouse.operators.frames import create_literal_df
from wardhouse.sources.lake import MODELS, Lake
from wardhouse.sources.scratch import Snapshot

_MAX_ITERATIONS = 1000


def new_version_path(lake: Lake, name: str) -> str:
    """Return a timestamped path for a new model version. Earlier versions are retained so past scores can be explained."""
    return lake.path(MODELS, f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


@dataclass(frozen=True)
class ModelFamily:
    """Training settings for a label distribution.

    Attributes:
        regression: The estimator class.
        penalty: Ridge penalty multiplied by the row count. It shrinks the coefficients of rare values towards zero.
        neutral: Two labels whose mean is the default prediction when there is no training data.
    """

    regression: type[LogisticRegression | LinearRegression]
    penalty: float
    neutral: tuple[float, float]


BINOMIAL = ModelFamily(LogisticRegression, penalty=8.0, neutral=(0.0, 1.0))
GAUSSIAN = ModelFamily(LinearRegression, penalty=1.0, neutral=(-1.0, 1.0))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A model specification with named feature expressions and their interaction terms.

    ``coefficients`` is the number of hash buckets. Tokens that collide share a coefficient.
    """

    family: ModelFamily
    features: Mapping[str, Column]
    interactions: Sequence[Sequence[str]] = ()
    coefficients: int = 2**16

    def train(self, df: DataFrame, label: Column, path: str) -> None:
        """Fit the model and save it at ``path``, which must not exist yet."""
        labelled_df = self._with_features(df).withColumn("_label", label.cast("double"))
        # Logistic regression needs a weight per outcome, while linear regression only needs the mean label.
        grouped = labelled_df.groupBy(
            "_features", *(["_label"] if self.family is BINOMIAL else [])
        )
        grouped = grouped.agg(
            F.avg("_label").alias("label"), F.count("*").alias("weight")
        )
        # Two low-weight pseudo-observations keep the fit well-defined when the input is empty or all labels are equal.
        pseudo_rows = [
            (["neutral"], neutral_label, 0.01) for neutral_label in self.family.neutral
        ]
        training_df = create_literal_df(
            df.sparkSession,
            pseudo_rows,
            "tokens array<string>, label double, weight double",
        )
        training_df = training_df.union(
            grouped.select(self._tokens(), "label", "weight")
        )
        snapshot = Snapshot(
            training_df.hint("rebalance").sortWithinPartitions("tokens", "label"),
            rows=F.sum("weight"),
        )
        estimator = self.family.regression(
            weightCol="weight",
            regParam=self.family.penalty / snapshot.metrics["rows"],
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-5,
        )
        encoder = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=self.coefficients
        )
        model = Pipeline(stages=[encoder, estimator]).fit(snapshot.rows)
        if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"the model did not converge in {_MAX_ITERATIONS} iterations"
            )
        model.save(path)
        snapshot.release()

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved at ``path``."""
        scored_df = PipelineModel.load(path).transform(
            self._with_features(df).withColumn("tokens", self._tokens())
        )
        prediction = (
            vector_to_array("probability")[1]
            if self.family is BINOMIAL
            else F.col("prediction")
        )
        return scored_df.select(*df.columns, prediction.alias("prediction"))

    def _with_features(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_features",
            F.struct(*[expr.alias(name) for name, expr in self.features.items()]),
        )

    def _tokens(self) -> Column:
        """Build feature and interaction tokens, ignoring case and padding. Missing values form their own category."""
        tokens = {
            name: F.concat_ws(
                "=",
                F.lit(name),
                normalize_text(F.col(f"_features.{name}").cast("string")),
            )
            for name in self.features
        }
        interaction_tokens = [
            F.concat_ws("&", *[tokens[name] for name in names])
            for names in self.interactions
        ]
        return F.array(*tokens.values(), *interaction_tokens)
