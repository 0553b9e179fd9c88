"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Empty input produces empty output, and every stage treats null text as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import fit_quality_model
from tillhouse.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    stored_size,
    training_labels,
)
from tillhouse.llm.sharding import shard_records
from tillhouse.llm.storage import with_position_hash
from tillhouse.sources.parquet import read_table
from tillhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the `labels` table. Keep all rows if there are no labels."""
    return fit_quality_model(docs, training_labels(spark, sf_dir)).accepted(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first row of each group in sort order. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that each source reaches its target share of the word count.

    Documents with no words are never sampled.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards of roughly equal byte size, adding or overwriting the `shard` and `slot` columns.

    Copies of a document are distinguished by storage position. This gives each copy its own key, so
    copies are not consecutive during training and the text is shuffled only once.
    """
    docs, position_hash = with_position_hash(docs)
    return shard_records(
        docs,
        NUM_SHARDS,
        key=F.xxhash64("doc_id", position_hash),
        size=stored_size(),
        record_id=F.col("text"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
