"""Additive linear model shared by the duration and tip models, with one coefficient per zone, hour, etc."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import materialize
from farehouse.sources.store import TableStore

# Feature hashing bounds the model size regardless of ID cardinality. The few IDs that collide share a coefficient.
FEATURE_SLOTS = 2**14

# Training should stop at the convergence tolerance. Reaching the iteration limit is an error.
SAFETY_STEPS = 2_000
TOLERANCE = 1e-5


class NotConverged(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


def fit_additive(
    trips: DataFrame,
    categorical: Mapping[str, Column],
    numeric: Mapping[str, Column],
    label: Column,
    estimator: LinearRegression | LogisticRegression,
    shrinkage: float,
    outcome: Column,
) -> PipelineModel | None:
    """Fit `estimator` on aggregated trips, or return None if there are no trips.

    Trips are grouped by the `categorical` features and `outcome`, the label's class or bucket. Each group becomes one
    weighted row with its mean `numeric` features and label. `shrinkage` is a ridge penalty in units of trips, so it
    shrinks the coefficients of rare categories and weakens as the trip count grows.
    """
    training_df = materialize(
        trips.groupBy(
            *(expr.alias(name) for name, expr in categorical.items()),
            outcome.alias("_outcome"),
        ).agg(
            *(F.avg(expr).alias(name) for name, expr in numeric.items()),
            F.avg(label).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    trip_count = training_df.agg(F.sum("weight")).first()[0]
    if trip_count is None:
        return None
    hasher = FeatureHasher(
        inputCols=[*categorical, *numeric],
        categoricalCols=list(categorical),
        outputCol="slots",
        numFeatures=FEATURE_SLOTS,
    )
    # Iteration cost grows with the feature count, so pass only the populated hash slots to the optimiser.
    nonzero_counts = (
        hasher.transform(training_df)
        .select(Summarizer.numNonZeros(F.col("slots")))
        .first()[0]
        .toArray()
    )
    slicer = VectorSlicer(
        inputCol="slots",
        outputCol="features",
        indices=nonzero_counts.nonzero()[0].tolist(),
    )
    estimator.setParams(
        weightCol="weight", regParam=shrinkage / trip_count, standardization=False
    )
    model = Pipeline(
        stages=[
            hasher,
            slicer,
            estimator.setParams(maxIter=SAFETY_STEPS, tol=TOLERANCE),
        ]
    ).fit(training_df)
    if model.stages[-1].summary.totalIterations >= SAFETY_STEPS:
        raise NotConverged(f"The fit has not converged after {SAFETY_STEPS} steps")
    return model


def save_model(store: TableStore, name: str, model: PipelineModel | None) -> None:
    """Publish `model` as the current version of `name`, or unset it if None. Earlier versions remain in storage."""
    with store.publishing() as draft:
        draft.notes.pop(f"model:{name}", None)
        if model is not None:
            model_dir = (store.root / "models").new_folder(f"{name}-")
            model.save(str(model_dir))
            draft.notes[f"model:{name}"] = model_dir.name


def load_model(store: TableStore, name: str) -> PipelineModel | None:
    """Load the current version of model `name` for scoring new trips, or return None if there is none."""
    model_dir = store.current().notes.get(f"model:{name}")
    return (
        PipelineModel.load(str(store.root / f"models/{model_dir}"))
        if model_dir
        else None
    )
