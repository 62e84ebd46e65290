"""Column expressions for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    when,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text takes a fast path through `lower`."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def sha256(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a binary or UTF-8 string column."""
    return sha2(value, 256)
