"""General-purpose string expressions."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.conventions import UNKNOWN_TEXT


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL argument list."""
    return ", ".join(map(quoted, names))


def title_case(text: Column | str) -> Column:
    """Start each run of letters and digits upper-case and go on lower-case: O'Mel-Élo 4life.

    `initcap` only starts a word after a space, so every separator borrows one for the call.
    """
    spaced = F.regexp_replace(text, r"([^\p{L}\p{Nd}])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"([^\p{L}\p{Nd}]) ", "$1")


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def strip(text: Column | str, characters: str) -> Column:
    """Remove any of `characters` from both ends."""
    return F.btrim(text, F.lit(characters))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with 'n.a.'."""
    return F.coalesce(text, F.lit(UNKNOWN_TEXT))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 5) from (5, null).
    hash_args = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in columns)
    return F.expr(f"xxhash64(bigint({int(seed)}), {hash_args})")


def fingerprint(columns: Collection[str]) -> Column:
    """Compute a 16-byte hash to shuffle and store as state in place of a wide row.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    hex_hashes = [F.lpad(F.hex(row_hash(columns, seed)), 16, "0") for seed in (1, 2)]
    return F.unhex(F.concat(*hex_hashes))
