"""Hash-based masking that keeps raw identifiers out of reports."""

from pyspark.sql import Column
from pyspark.sql.functions import array, md5, sha2, substring, to_json, unhex

MASK_LENGTH = 8


def mask(identifier: Column, length: int = MASK_LENGTH) -> Column:
    """Return the first ``length`` hex digits of an identifier's MD5 hash, preserving nulls.

    This obfuscates IDs but does not anonymise them: the hash is unsalted. At the default length,
    collisions become likely at about 77,000 IDs, so never use the result as a join or grouping key.
    """
    return substring(md5(identifier.cast("string")), 1, length)


def fingerprint(*columns: Column) -> Column:
    """Hash string columns, including nulls, into a 32-byte SHA-256 join or grouping key."""
    return unhex(sha2(to_json(array(*columns)), 256))
