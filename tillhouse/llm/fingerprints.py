"""Document fingerprints: bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007).

A sketch holds the k smallest hashes of a text's distinct shingles, in ascending order. This is a uniform
sample that is consistent across texts. Sketches are mergeable, so a long text is sketched chunk by chunk,
and a source by merging the sketches of its documents. All estimates are exact as long as the union has
fewer than k shingles.

Words are lowercased. Null texts and texts without words have an empty sketch, and a text shorter than
the shingle size is a single shingle. Rows are sketched independently, map-side, so duplicate rows, IDs
and extra columns have no effect, and an empty table yields an empty result.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.llm.words import iter_texts, extend_hashes, hash_words

# Hashes use 63 bits so that they sort the same way as Spark's signed integers and in NumPy.
_HASH_RANGE = float(1 << 63)

_SPACE = re.compile(r"[\x20\x09-\x0D]")


def _split_into_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Split the text at whitespace into chunks of about `chunk_size` characters."""
    start = 0
    while start < len(text):
        separator = _SPACE.search(text, start + chunk_size)
        end = separator.end() if separator else len(text)
        yield text[start:end]
        start = end


def _shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    shingles = word_hashes[: max(len(word_hashes) - shingle_size + 1, 0)]
    for offset in range(1, shingle_size):
        shingles = extend_hashes(shingles, word_hashes[offset : offset + len(shingles)])
    return (shingles >> np.uint64(1)).view(np.int64)


def _sketch_in_chunks(
    text: str, k: int, shingle_words: int, part_chars: int
) -> np.ndarray:
    sketch = np.empty(0, np.int64)
    word_hashes = np.empty(0, np.uint64)
    for chunk in _split_into_chunks(text, part_chars):
        overlap = word_hashes[max(len(word_hashes) - shingle_words + 1, 0) :]
        word_hashes = np.concatenate(
            [overlap, hash_words(chunk.lower().encode().split())]
        )
        hashes = np.sort(
            np.concatenate([sketch, _shingle_hashes(word_hashes, shingle_words)])
        )
        sketch = hashes[np.diff(hashes, prepend=-1) != 0][:k].copy()
    return sketch if len(sketch) else _shingle_hashes(word_hashes, len(word_hashes))


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of `k` hashes over shingles of `shingle_words` words, and computes estimates from them.

    Proportions have a standard error of at most 0.5 / sqrt(k), and counts have a relative standard error of
    1 / sqrt(k). A task hashes `part_chars` characters at a time, regardless of text length.
    """

    k: int = 128
    shingle_words: int = 5
    part_chars: int = 1 << 16

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the bottom-k sketch of the full text."""
        compute_sketch = partial(
            _sketch_in_chunks,
            k=self.k,
            shingle_words=self.shingle_words,
            part_chars=self.part_chars,
        )

        @F.arrow_udf("array<bigint>")
        def bottom_k(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_sketch(text) for text in iter_texts(texts)],
                pa.list_(pa.int64()),
            )

        return bottom_k(text)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a single sketch of the union of their shingles."""
        return F.slice(F.sort_array(F.array_distinct(F.concat(*sketches))), 1, self.k)

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch: Column
    ) -> DataFrame:
        """Group by `keys`, including null keys, and return the merged `sketch` of each group.

        Each task deduplicates hashes before the first shuffle and keeps only the k smallest per group before
        the second, so a full group is never collected in one place.
        """
        group = F.struct(*map(quoted, keys)).alias("group")
        hashes = df.select(group, F.explode_outer(sketch).alias("hash")).distinct()
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        )
        smallest_hashes = hashes.withColumn("rank", rank).filter(
            F.col("rank") <= self.k
        )
        merged = smallest_hashes.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return merged.select("group.*", "sketch")

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        normalized_kth_hash = F.get(sketch, self.k - 1) / _HASH_RANGE
        return F.coalesce(
            (self.k - 1) / normalized_kth_hash, F.size(sketch).cast("double")
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Two empty sets have a similarity of 1."""
        union = self.merge(left, right)
        intersection = F.array_intersect(union, F.array_intersect(left, right))
        return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in `query` that also occur in `reference`, or 1 if `query` is empty.

        When the `reference` sketch is full, only hashes up to its maximum are comparable. The estimate is therefore
        less accurate for a smaller query, and null if none of its hashes fall in that range.
        """
        comparable = F.filter(
            query,
            lambda value: value <= F.coalesce(F.get(reference, self.k - 1), value),
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)), F.size(comparable)
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)


def encode_sketch(sketch: Column) -> Column:
    """Encode a sketch as a fingerprint string for storage or display, with 16 hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def decode_sketch(fingerprint: Column) -> Column:
    """Decode a fingerprint produced by `encode_sketch` back into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def fingerprint_documents(
    documents: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and estimated `n_shingles` of each row."""
    sketched_df = documents.select(
        "doc_id", sketcher.sketch(F.col("text")).alias("sketch")
    )
    sketch = F.col("sketch")
    n_shingles = sketcher.distinct_shingles(sketch).alias("n_shingles")
    return sketched_df.select(
        "doc_id", encode_sketch(sketch).alias("fingerprint"), n_shingles
    )


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    sketcher: BottomKSketcher = BottomKSketcher(),
) -> DataFrame:
    """Compare each row's `text` with the texts in `other_columns`, such as earlier revisions.

    Adds `fingerprint` and `n_shingles` for `text`. For each other column, adds `<other>_fingerprint`, the Jaccard
    similarity `near_<other>`, and the containment of `text` in it, `within_<other>`. Existing columns with these
    names are replaced.
    """
    sketches = [
        sketcher.sketch(F.col(quoted(name))).alias(f"_{index}")
        for index, name in enumerate(["text", *other_columns])
    ]
    text_sketch = F.col("_0")
    new_columns = {
        "fingerprint": encode_sketch(text_sketch),
        "n_shingles": sketcher.distinct_shingles(text_sketch),
    }
    for index, name in enumerate(other_columns, 1):
        other_sketch = F.col(f"_{index}")
        new_columns[f"{name}_fingerprint"] = encode_sketch(other_sketch)
        new_columns[f"near_{name}"] = sketcher.resemblance(text_sketch, other_sketch)
        new_columns[f"within_{name}"] = sketcher.containment(text_sketch, other_sketch)
    passthrough_columns = [
        f"given.{quoted(name)}" for name in df.drop(*new_columns).columns
    ]
    sketched_df = df.select(F.struct("*").alias("given"), *sketches)
    return sketched_df.select(
        *passthrough_columns,
        *[value.alias(name) for name, value in new_columns.items()],
    )
