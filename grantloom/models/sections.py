"""Predict a patent's technology section from its title and abstract."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    right,
    try_divide,
)

from grantloom.functions.codes import SECTIONS
from grantloom.models.words import ensure_min_partitions, tokenize_patents
from grantloom.sources.scratch import materialize

NUM_FEATURES = 1 << 17
SMOOTHING = 0.01
HOLDOUT_ID_SUFFIXES = ("0", "5")


def predict_sections(patents: DataFrame, categories: DataFrame) -> DataFrame:
    """Return ``actual_section`` and ``predicted_section`` for each holdout or unlabelled patent.

    A multinomial naive Bayes model over hashed words is trained on the labelled patents whose id
    does not end in 0 or 5. Training takes one pass, and the number of hash buckets fixes the model
    size, so each task holds the full model and individual words are never shuffled.
    """
    valid_labels = categories.filter(col("section").isin(*SECTIONS)).select(
        "patent_id", col("section").alias("actual_section")
    )
    labels = materialize(
        patents.select("patent_id").join(valid_labels, "patent_id", "left")
    )
    is_holdout = right("patent_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    is_training = col("actual_section").isNotNull() & ~is_holdout
    train_df = labels.filter(is_training)
    inference_df = labels.filter(~is_training)
    sections = sorted(
        row[0] for row in train_df.select("actual_section").distinct().collect()
    )
    if len(sections) < 2:
        constant_prediction = lit(sections[0] if sections else None).cast("string")
        return inference_df.withColumn("predicted_section", constant_prediction)

    def with_features(df: DataFrame) -> DataFrame:
        texts = ensure_min_partitions(patents.select("patent_id", "title", "abstract"))
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_FEATURES
        )
        return hashing_tf.transform(tokenize_patents(texts.join(df, "patent_id")))

    # Declare the number of classes in the metadata so the estimator skips a pass to infer it.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(sections)}}
    label = (array_position(lit(sections), col("actual_section")) - 1).cast("double")
    examples = with_features(train_df).select(
        "features", label.alias("label", metadata=metadata)
    )
    model = NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="", probabilityCol="").fit(
        examples
    )
    predicted = get(lit(sections), col("prediction").cast("int"))
    return model.transform(with_features(inference_df)).select(
        "patent_id", "actual_section", predicted.alias("predicted_section")
    )


def section_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``held_out`` and ``correct`` patent counts and the ``accuracy``."""
    correct_count = count_if(col("actual_section") == col("predicted_section"))
    return predictions.agg(
        count("actual_section").alias("held_out"),
        correct_count.alias("correct"),
        try_divide(correct_count, count("actual_section")).alias("accuracy"),
    )
