"""Stable batch ids: the name-based (version 3) UUID of a file path.

The id is the MD5 of the URL namespace bytes followed by the UTF-8 path, with the
RFC 4122 version and variant bits set, written lower-case as 8-4-4-4-12. It is a
pure column expression, so Spark computes it in generated code on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RFC 4122 namespace UUID for URLs (6ba7b811-9dad-11d1-80b4-00c04fd430c8), as hex.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def batch_id(path: Column | str) -> Column:
    """Version-3 URL-namespace UUID of ``path``; NULL for a NULL path."""
    path = F.col(path) if isinstance(path, str) else path
    digest = F.md5(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(path, "UTF-8")))
    # Variant: the 17th hex digit d becomes 8 + d % 4 (binary 10xx).
    variant = F.lower(F.hex(F.lit(8) + F.pmod(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int"), F.lit(4))))
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-3"),  # version 3 replaces the 13th hex digit
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )
