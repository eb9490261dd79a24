"""Predict a trip's provider from where and when it happened, to flag doubtful labels.

Features are hashed (region, origin cell, destination cell, hour, weekday,
month), so no category dictionary is ever gathered on the Spark driver, and
the model is multinomial naive Bayes: training is a single distributed
aggregation over the labelled trips. A line whose own provider label gets a
low probability under the model is marked ``suspicious``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.grid import cell
from wayline.operators.aggregates import canonical_region

FEATURES = ["f_region", "f_origin", "f_destination", "f_hour", "f_weekday", "f_month"]


def provider_features(trips: DataFrame) -> DataFrame:
    """Clean trips with a normalised provider label and categorical feature columns."""

    def cell_text(lat, lon):
        return F.concat_ws(",", cell(F.col(lat)).cast("string"), cell(F.col(lon)).cast("string"))

    return trips.select(
        "file_name",
        "line_no",
        "datasource",
        F.lower(F.trim(F.col("datasource"))).alias("provider"),
        F.coalesce(canonical_region(F.col("region")), F.lit("?")).alias("f_region"),
        cell_text("origin_lat", "origin_lon").alias("f_origin"),
        cell_text("destination_lat", "destination_lon").alias("f_destination"),
        F.coalesce(F.hour("datetime").cast("string"), F.lit("?")).alias("f_hour"),
        F.coalesce(F.date_format("datetime", "EEEE"), F.lit("?")).alias("f_weekday"),
        F.coalesce(F.date_format("datetime", "MMMM"), F.lit("?")).alias("f_month"),
    )


def train_provider_model(labelled: DataFrame, num_features: int = 1 << 16, smoothing: float = 1.0):
    """Fit the hashing + naive Bayes pipeline on rows with a ``provider`` label."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="provider", outputCol="label", handleInvalid="skip"),
            FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=num_features,
                          categoricalCols=FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                       modelType="multinomial"),
        ]
    )
    return pipeline.fit(labelled)


def known_providers(landed_files: DataFrame) -> DataFrame:
    return landed_files.select(F.lower(F.trim("datasource")).alias("provider")).distinct()


def datasource_from_trip_features(
    trips: DataFrame, landed_files: DataFrame, suspicious_below: float = 0.02
) -> DataFrame:
    """Score every clean trip: predicted provider, probability of its own label, and a flag.

    The model trains on trips whose normalised label is a provider of the
    landing log; every trip is then scored, including those with an unknown
    or missing label (their label probability is NULL).
    """
    featured = provider_features(trips)
    providers = known_providers(landed_files)
    labelled = featured.join(providers, "provider", "left_semi")
    model = train_provider_model(labelled)
    indexer = model.stages[0]
    labels = indexer.labels
    hasher, bayes = model.stages[1], model.stages[2]
    scored = bayes.transform(hasher.transform(featured))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_datasource", labels=labels)
    named = to_name.transform(scored)
    label_pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("provider")).cast("int")
    probs = vector_to_array("probability")
    label_prob = F.when(label_pos > 0, F.try_element_at(probs, label_pos))
    return named.select(
        "file_name",
        "line_no",
        "datasource",
        "predicted_datasource",
        label_prob.alias("label_probability"),
        F.coalesce(label_prob < suspicious_below, F.lit(False)).alias("suspicious"),
    )
