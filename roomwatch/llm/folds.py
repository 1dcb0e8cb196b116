"""Stable held-out folds by document id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """True for ids whose crc32, taken of the id as text, falls in the fold.

    A null id is in no fold.
    """
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % folds == fold, F.lit(False))
