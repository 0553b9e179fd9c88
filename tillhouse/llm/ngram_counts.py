"""Distributed lookup of corpus-wide counts for the n-grams in each chunk of a corpus.

The n-grams of a large corpus do not fit on one machine, so they are partitioned rather than broadcast or pruned.
Each chunk's distinct n-grams and local training counts are shuffled into hash buckets. Each
bucket sums the counts and returns the totals to every chunk in request order (after Brants et al., "Large
language models in machine translation", 2007). A frequent n-gram is thus shuffled once per chunk, and
buckets stay balanced regardless of word skew. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import iter_texts, extend_hashes, hash_words

# Sentinel tokens for end of text and start padding. Words are never empty and contain no spaces, so these cannot collide.
END, START = b"", b" "

_CHUNKS_SCHEMA = "doc_ids array<bigint>, training array<boolean>, sizes array<bigint>, vocabulary array<bigint>, tokens binary"


@dataclass(frozen=True)
class Chunk:
    """Whole documents concatenated into one array of `tokens`, which index the sorted word hashes in `vocabulary`."""

    doc_ids: pa.Array
    training: np.ndarray
    sizes: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, documents: list[tuple[int | None, bool, np.ndarray]]) -> "Chunk":
        doc_ids, training, hashed_texts = zip(*documents)
        vocabulary, tokens = np.unique(
            np.concatenate(hashed_texts), return_inverse=True
        )
        sizes = np.array([len(hashes) for hashes in hashed_texts])
        return cls(
            pa.array(doc_ids, pa.int64()),
            np.array(training),
            sizes,
            vocabulary,
            tokens.astype(np.int32),
        )

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, row: int) -> "Chunk":
        training, sizes, hashes = (
            np.asarray(rows[name][row].values)
            for name in ("training", "sizes", "vocabulary")
        )
        byte_planes = np.frombuffer(
            zstandard.decompress(rows["tokens"][row].as_py()), np.uint8
        ).reshape(4, -1)
        tokens = byte_planes.T.copy().view(np.int32).ravel()
        return cls(
            rows["doc_ids"][row].values, training, sizes, hashes.view(np.uint64), tokens
        )

    def to_row(self) -> pa.RecordBatch:
        arrays = [
            self.doc_ids,
            self.training,
            self.sizes,
            self.vocabulary.view(np.int64),
        ]
        # Byte-shuffle the tokens for better compression, since the high bytes are nearly all zero.
        compressed_tokens = zstandard.compress(
            self.tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        )
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
        ]
        return pa.record_batch(
            [*columns, [compressed_tokens]],
            ["doc_ids", "training", "sizes", "vocabulary", "tokens"],
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each document in `tokens`."""
        return np.cumsum(self.sizes) - self.sizes

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if length == 1:
            return self.vocabulary, self.tokens
        hashes = word_hashes = self.vocabulary[self.tokens]
        for _ in range(length - 1):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[self.starts] = hash_words([START])
            hashes = extend_hashes(prefix_hashes, word_hashes)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return unique_hashes, inverse.astype(np.int32)

    def slabs(self, size: int) -> Iterator[tuple["Chunk", slice]]:
        """Yield sub-chunks of about `size` tokens, split at document boundaries, each with its slice of `tokens`."""
        offsets = np.append(self.starts, len(self.tokens))
        for start, stop in pairwise(
            np.flatnonzero(
                np.diff(offsets[:-1] // size, prepend=-1, append=-1)
            ).tolist()
        ):
            doc_slice = slice(start, stop)
            token_slice = slice(offsets[start], offsets[stop])
            subchunk = Chunk(
                self.doc_ids[doc_slice],
                self.training[doc_slice],
                self.sizes[doc_slice],
                self.vocabulary,
                self.tokens[token_slice],
            )
            yield subchunk, token_slice

    def own_counts(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return, per token, its document's contribution to the training count of the n-gram ending there."""
        keys = np.repeat(np.arange(len(self.sizes)) << 32, self.sizes) | ngram_ids
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse] * np.repeat(self.training, self.sizes)


def chunk_documents(documents: DataFrame, chunk_tokens: int) -> DataFrame:
    """Pack rows of `doc_id`, `training` and `text` into chunks of about `chunk_tokens`. Materialize the result before use.

    Tokens are the ASCII-lowercased words followed by END. A chunk is identified by its partition id
    (`task`) and its index within that partition (`place`).
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, num_tokens = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            training = batch["training"].to_pylist()
            texts = iter_texts(batch["text"])
            for doc_id, is_training, text in zip(ids, training, texts):
                tokens = hash_words([*text.encode().lower().split(), END])
                pending.append((doc_id, is_training, tokens))
                num_tokens += len(tokens)
                if num_tokens >= chunk_tokens:
                    yield Chunk.of(pending).to_row()
                    pending, num_tokens = [], 0
        if pending:
            yield Chunk.of(pending).to_row()

    index_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return documents.mapInArrow(pack_partition, _CHUNKS_SCHEMA).selectExpr(
        "*", "spark_partition_id() AS task", f"int({index_expr}) AS place"
    )


def count_corpus_ngrams(chunks: DataFrame, length: int, buckets: int) -> DataFrame:
    """Return, per `chunk` and `bucket`, the corpus-wide training `counts` of the chunk's n-grams of the given `length`.

    Concatenated in bucket order, the counts align with `Chunk.ngrams`. The `types` column sums to
    the number of distinct n-grams in the training text.
    """

    def emit_local_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = Chunk.from_row(batch, row)
                hashes, ngram_ids = chunk.ngrams(length)
                local_counts = np.bincount(
                    ngram_ids[np.repeat(chunk.training, chunk.sizes)],
                    minlength=len(hashes),
                )
                bucket_ids = (
                    (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                ).astype(np.int32)
                offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
                columns = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (hashes.view(np.int64), local_counts.astype(np.int32))
                ]
                chunk_ids = pa.repeat(batch["chunk"][row], len(offsets) - 1)
                yield pa.record_batch(
                    [chunk_ids, bucket_ids[offsets[:-1]], *columns],
                    ["chunk", "bucket", "hashes", "own"],
                )

    def sum_bucket_counts(requests: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            pc.list_flatten(requests["hashes"]).to_numpy(), return_inverse=True
        )
        totals = np.bincount(
            inverse, pc.list_flatten(requests["own"]).to_numpy()
        ).astype(np.int64)
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(requests["own"]).to_numpy())
        )
        types = np.where(np.arange(len(requests)) == 0, np.count_nonzero(totals), 0)
        counts = pa.ListArray.from_arrays(offsets, totals[inverse])
        return pa.table(
            {
                "chunk": requests["chunk"],
                "bucket": requests["bucket"],
                "counts": counts,
                "types": types,
            }
        )

    return (
        chunks.mapInArrow(
            emit_local_counts,
            "chunk int, bucket int, hashes array<bigint>, own array<int>",
        )
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            sum_bucket_counts,
            "chunk int, bucket int, counts array<bigint>, types bigint",
        )
        .withColumn("length", F.lit(length))
    )
