"""Word tokenization helpers and 64-bit hashing of words and word sequences."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Iterate lazily over the texts of an Arrow batch to avoid holding a second copy in memory."""
    return (text.as_py() or "" for text in texts)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the next word."""
    mixed = sequence_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))
