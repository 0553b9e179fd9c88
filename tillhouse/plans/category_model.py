"""Predict categories for new and uncategorised products using only their names."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import title_case
from tillhouse.sources.scratch import materialize_with_metrics

# Feature hashing fixes the number of weights per category, regardless of training set size.
NUM_FEATURES = 1 << 15

# Drugs in the same class share name suffixes. Every word suffix of three to six letters is a
# feature; the lookahead allows overlapping matches.
_SUFFIX_PATTERN = r"(?=(\p{L}{3,6})(?!\p{L}))"


def build_name_examples(lines: DataFrame) -> DataFrame:
    """Return each upper-cased product name with its most frequent category and first delivery date."""
    return (
        lines.filter("product_name IS NOT NULL")
        .groupBy("product_name", "category_name")
        .agg(
            F.expr("count(*) AS lines"), F.expr("min(delivered_on) AS first_delivered")
        )
        .groupBy(
            F.expr("upper(product_name) AS product_name"),
            title_case("category_name").alias("category"),
        )
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("min(first_delivered) AS first_delivered"),
        )
        .groupBy("product_name")
        .agg(
            F.expr(
                "min(if(category IS NULL, NULL, struct(-lines, category))).category AS known_category"
            ),
            F.expr("min(first_delivered) AS first_delivered"),
        )
    )


def propose_categories(examples: DataFrame, training_cutoff: date) -> DataFrame:
    """Train on labelled names first delivered before `training_cutoff` and predict a category for the rest.

    Naive Bayes trains in a single aggregation of integer counts, so results are deterministic, and it
    scores without a shuffle. `confidence` is the model's probability for the predicted category.
    """
    dataset = examples.withColumns(
        {
            "training": F.expr(
                f"known_category IS NOT NULL AND first_delivered < DATE '{training_cutoff}'"
            ),
            "endings": F.regexp_extract_all("product_name", F.lit(_SUFFIX_PATTERN), 1),
        }
    )
    dataset, metrics = materialize_with_metrics(
        dataset, training=F.count_if("training")
    )
    scoring_set = dataset.filter("NOT training").selectExpr(
        "product_name", "known_category AS held_out", "endings"
    )
    if not metrics["training"]:
        return scoring_set.selectExpr(
            "product_name",
            "held_out AS known_category",
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        )

    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="endings",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
    ]
    label_indexer, hashing_tf, model = (
        Pipeline(stages=stages).fit(dataset.filter("training")).stages
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labelsArray[0],
    )
    return label_converter.transform(
        model.transform(hashing_tf.transform(scoring_set))
    ).select(
        "product_name",
        F.expr("held_out AS known_category"),
        "predicted_category",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
