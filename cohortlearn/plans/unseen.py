"""Patients a model was not trained on: their feature rows and their predicted mortality.

What is learned from the training patients is stored below one folder: each
feature's maximum, by which new patients' features are scaled as well, and the
fitted classifier. Raw events of any other patients then go through the same
featurisation, in this job or a later one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.operators import classify
from cohortlearn.operators import features as fx
from cohortlearn.plans.export import csv_cohort
from cohortlearn.plans.featurisation import Cohort
from cohortlearn.plans.modelling import laid_out
from cohortlearn.session import job_dir
from cohortlearn.sources.text_file import write_text_file

HOLDOUT_FILE = "features_svmlight.validate"


def store_maxima(cohort: Cohort, path: str) -> DataFrame:
    """Write the largest value of every feature of ``cohort`` to ``path`` and read it back."""
    fx.feature_maxima(cohort.encoded_once).write.mode("overwrite").parquet(path)
    return cohort.spark.read.parquet(path)


class MortalityModel:
    """A logistic regression together with the feature maxima of its training patients."""

    def __init__(self, classifier: LogisticRegressionModel, maxima: DataFrame):
        self.classifier = classifier
        self.maxima = maxima

    @classmethod
    def fit(cls, cohort: Cohort, path: str) -> "MortalityModel":
        """Train on all patients of ``cohort`` and store the model below ``path``, replacing an earlier one."""
        cohort.maxima = store_maxima(cohort, f"{path}/feature_maxima")
        with laid_out(cohort.design.select("label", "features")) as (train, n_train):
            classifier = classify.fit("Logistic Regression", train, n_train)
        classifier.write().overwrite().save(f"{path}/classifier")
        return cls(classifier, cohort.maxima)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MortalityModel":
        return cls(LogisticRegressionModel.load(f"{path}/classifier"), spark.read.parquet(f"{path}/feature_maxima"))

    def predict(self, patients: Cohort) -> DataFrame:
        """``patient_id, index_date, probability, prediction`` of patients scaled by :attr:`maxima`.

        A patient without any feature the model knows has no row.
        """
        scored = self.classifier.transform(patients.design)
        probability = F.get(vector_to_array("probability"), F.lit(1))
        return scored.join(patients.index_dates, "patient_id").select(
            "patient_id", "index_date", probability.alias("probability"),
            (probability > 0.5).cast("double").alias("prediction"))


def holdout_features_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Feature rows of the patients in the CSV exports, scaled by the training patients' maxima.

    Writes the table ``feature_maxima`` and the SVMLight file ``HOLDOUT_FILE``
    in patient order below ``out_dir``, and returns ``patient_id, label, line``.
    """
    out_dir = out_dir or job_dir(spark, "holdout-export")
    known = Cohort(spark, root)
    unseen = csv_cohort(spark, root, known.feature_map,
                        known_maxima=store_maxima(known, f"{out_dir}/feature_maxima"))
    unseen.rows.select("patient_id", "label", fx.svmlight_line(F.col("label"), F.col("features")).alias("line")) \
        .write.mode("overwrite").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    write_text_file(lines, f"{out_dir}/{HOLDOUT_FILE}", "patient_id")
    return lines


def unseen_patient_mortality(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train on the known patients, then predict for those of the CSV exports from their raw events.

    The model is stored below ``model_dir`` and loaded from there, as a later
    scoring job would do.
    """
    model_dir = model_dir or job_dir(spark, "mortality-model")
    known = Cohort(spark, root)
    MortalityModel.fit(known, model_dir)
    model = MortalityModel.load(spark, model_dir)
    return model.predict(csv_cohort(spark, root, known.feature_map, known_maxima=model.maxima))
