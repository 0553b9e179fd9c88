"""Predefined corpus jobs with the signature `job(spark, data_dir) -> DataFrame`.

`data_dir` holds the Parquet tables `documents`, `labels`, `benchmark`, `conversations` and `embeddings`, and is
treated as read-only.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat_format import format_branches, extract_loss_texts, parse_turns
from tillhouse.llm.decontamination import contamination_report
from tillhouse.llm.fingerprints import fingerprint_documents
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.licenses import license_report
from tillhouse.llm.manifest import build_manifest, proof_digest
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tillhouse.llm.near_duplicates import cluster_near_duplicates
from tillhouse.llm.neighbours import build_index
from tillhouse.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from tillhouse.llm.reply_trees import select_top_branches, turns_to_reply_trees
from tillhouse.llm.sharding import shard_records, write_shards
from tillhouse.llm.spelling import count_words, group_variants, extract_word_occurrences
from tillhouse.llm.words import text_or_empty
from tillhouse.sources.parquet import read_table
from tillhouse.sources.scratch import new_scratch_path

NUM_SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)

# Documents are hashed into five folds by id. Each model holds one fold out for evaluation.
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def in_fold(fold: int) -> Column:
    """Return whether a row's `doc_id` belongs to `fold`."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus eight for its id."""
    return F.octet_length(text_or_empty()).cast("bigint") + 8


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the test fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(QUALITY_TEST_FOLD))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, even with some words replaced."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def conversation_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format and re-parse every conversation, including `extra_turns`, and return digests of its turns and loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    messages = turns_to_reply_trees(
        turns
        if extra_turns is None
        else turns.unionByName(extra_turns, allowMissingColumns=True)
    )
    parsed = format_branches(select_top_branches(messages), messages).select(
        "tree_id",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "trained"
        ),
        F.length("text").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "tree_id AS conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(formatted_chars) AS formatted_chars",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by byte size, co-locating identical texts, and list the files' contents."""
    documents = read_table(spark, data_dir, "documents")
    key = F.xxhash64(text_or_empty())
    sharded = shard_records(
        documents, NUM_SHARDS, key=key, size=stored_size(), record_id=F.col("doc_id")
    )
    return write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated quality score and whether it meets the quality threshold."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, training_labels(spark, data_dir))
    return documents.select(
        "doc_id",
        in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, with the findings serialised as JSON."""
    return license_report(read_table(spark, data_dir, "documents")).withColumn(
        "findings", F.to_json("findings")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and the number of words it contributes to the mixture."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for each vector whose id is divisible by 100, with the measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    return index.search(embeddings.filter("vec_id % 100 = 0")).withColumn(
        "index_recall", F.lit(index.recall)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted on the training folds.

    Use `others_score_per_token` for filtering: it is a leave-one-out score that excludes the document's own counts.
    """
    scores = score_documents(
        read_table(spark, data_dir, "documents"), ~in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "others_score / n_tokens AS others_score_per_token",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each long word that occurs at least twice, with the common form it may be a misspelling of."""
    return group_variants(
        count_words(extract_word_occurrences(read_table(spark, data_dir, "documents")))
    )


def manifest_check(
    spark: SparkSession, data_dir: str, copy: DataFrame | None = None
) -> DataFrame:
    """Write the document manifest and verify each row of `copy` (default: the documents) by its Merkle proof."""
    documents = read_table(spark, data_dir, "documents")
    results = build_manifest(documents, new_scratch_path(spark, "manifest")).verify(
        documents if copy is None else copy
    )
    proof = proof_digest(F.col("proof")).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )
