"""Company key (`cik`) expressions. Keys are always strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    substring_index,
)

from footfall.functions.columns import as_column, empty_to_null, trim_to_null

KEY_LENGTH = 10


def accession_key(accession: Column | str) -> Column:
    """Extract the filer's key: the accession number up to the first dash, without normalization."""
    return substring_index(accession, "-", 1)


def subject_key(logged_cik: Column | str) -> Column:
    """Parse the key of a document's subject company, or return null if it is not numeric.

    The log formats it as a float (`7300417.0`), sometimes followed by a dash and a suffix.
    """
    digits = regexp_extract(logged_cik, r"^([0-9]+)(?:\.0)?(?:-|\z)", 1)
    return _zero_pad(empty_to_null(digits))


def list_key(listed_cik: Column | str) -> Column:
    """Normalize a company list key to the format used in accession numbers; null if blank."""
    return _zero_pad(trim_to_null(listed_cik))


def is_registrant_key(key: Column | str) -> Column:
    """Check whether a key has the standard format of exactly ten digits."""
    return as_column(key).rlike(rf"^[0-9]{{{KEY_LENGTH}}}\z")


def _zero_pad(key: Column) -> Column:
    # With a fixed length, lpad would truncate longer keys.
    return lpad(key, greatest(length(key), lit(KEY_LENGTH)), "0")
