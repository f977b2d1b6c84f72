"""Repeatable scores and ids hashed from an event id.

These replace ``rand()`` and ``uuid()`` when alerts must be replayable: the
same event id always gets the same score and alert id, on any partitioning or
micro-batch split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^52: the 13 leading hex digits of an MD5 (52 bits) scaled into [0, 1).
SCORE_SCALE = 4503599627370496.0


def repeatable_score(event_id: Column, seed: int = 42) -> Column:
    """Uniform score in [0, 1) from the MD5 of ``'<seed>:' || event_id``; null for a null id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), event_id))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(SCORE_SCALE)


def hashed_uuid(event_id: Column, prefix: str = "alert:") -> Column:
    """MD5 hex of ``prefix || event_id`` split 8-4-4-4-12 with hyphens (UUID-shaped, no version bits)."""
    digest = F.md5(F.concat(F.lit(prefix), event_id))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
