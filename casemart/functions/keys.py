"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*key_columns: Column) -> Column:
    """Hash string natural key columns into a surrogate key, stable across runs and environments.

    Each value is length-prefixed and null is encoded as ``~``, so different natural keys never
    share an encoding. For example, Egypt with a null province is encoded as ``5:Egypt|~``.
    """
    encoded = [
        F.coalesce(
            F.concat(F.length(column).cast("string"), F.lit(":"), column), F.lit("~")
        )
        for column in key_columns
    ]
    return F.sha2(F.concat_ws("|", *encoded), 256)
