"""Binary classifiers on sparse design matrices.

The four models of the mortality study: L2 logistic regression and a linear
support vector classifier on unstandardised features with inverse penalty
strength ``C`` (``regParam = 1 / (C * n)`` turns MLlib's mean loss into the
summed-loss objective ``1/2 |w|^2 + C * sum(loss)``), a depth-5 Gini tree and
50 gradient-boosted trees of depth 6 at rate 0.17. Every fit is a distributed
optimisation: executors compute gradients or split statistics over their
partitions and the driver only combines fixed-size summaries. The first three
are MLlib's; boosting passes over the rows 300 times, which its dense histograms
make slow for sparse rows, so :mod:`~cohortlearn.operators.boosting` does it.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.operators.boosting import GradientBoosting

SEED = 1
# Linear fits end when they have converged; this many iterations mean that they do not.
MAX_ITERATIONS = 2_000
MODEL_NAMES = ("Logistic Regression", "SVM", "Decision Tree", "Gradient Boosting")


def logistic_regression(n_train: int, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression with intercept, features not standardised."""
    return LogisticRegression(regParam=1.0 / (c * n_train), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=MAX_ITERATIONS,
                              tol=1e-6, threshold=0.5)


def linear_svc(n_train: int, c: float = 1.0) -> LinearSVC:
    """Linear SVC (hinge loss) with intercept, L2 penalty, features not standardised."""
    return LinearSVC(regParam=1.0 / (c * n_train), standardization=False,
                     fitIntercept=True, maxIter=MAX_ITERATIONS, tol=1e-6)


def decision_tree(max_depth: int = 5, max_bins: int = 32) -> DecisionTreeClassifier:
    """Gini classification tree of depth at most ``max_depth``."""
    return DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", maxBins=max_bins,
                                  seed=SEED)


def gradient_boosting(n_trees: int = 50, rate: float = 0.17, max_depth: int = 6,
                      max_bins: int = 32) -> GradientBoosting:
    """Gradient-boosted regression trees on the logistic loss."""
    return GradientBoosting(n_trees, rate, max_depth, max_bins, SEED)


def estimator(name: str, n_train: int):
    """The estimator of model ``name`` (one of :data:`MODEL_NAMES`)."""
    if name == "Logistic Regression":
        return logistic_regression(n_train)
    if name == "SVM":
        return linear_svc(n_train)
    if name == "Decision Tree":
        return decision_tree()
    if name == "Gradient Boosting":
        return gradient_boosting()
    raise ValueError(f"unknown model {name!r}")


class NotConverged(RuntimeError):
    """A linear model was still improving after its last iteration."""


def fit(name: str, train: DataFrame, n_train: int):
    """Model ``name`` fitted on ``train`` (label, features); a linear fit that has not converged is refused."""
    wanted = estimator(name, n_train)
    model = wanted.fit(train)
    if name in ("Logistic Regression", "SVM"):
        summary = model.summary if name == "Logistic Regression" else model.summary()
        if summary.totalIterations >= wanted.getMaxIter():
            raise NotConverged(f"{name} has not converged after {summary.totalIterations} iterations")
    return model


def predict(model, rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``label`` and a hard ``prediction`` of 0.0 or 1.0 for every row."""
    return model.transform(rows).select(key, "label", F.col("prediction").cast("double").alias("prediction"))
