"""Pseudonymous keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonymize(c: Column | str, salt: str, domain: str, n: int = 15) -> Column:
    """First ``n`` hex characters of SHA-256 over salt || domain || key.

    Equal keys give equal codes; the domain (the column name) keeps a trip
    and a user with the same text apart.  Null keys stay null.
    """
    col = F.col(c) if isinstance(c, str) else c
    digest = F.sha2(F.concat(F.lit(salt), F.lit(domain), col), 256)
    return F.when(col.isNotNull(), F.substring(digest, 1, n))
