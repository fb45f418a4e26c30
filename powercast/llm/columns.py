"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are parted by ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_in(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    counted = F.when(inner == "", 0).otherwise(F.size(F.split(inner, SPACES)))
    return F.when(text.isNull(), 0).otherwise(counted).cast("long")


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept back from learning, by a checksum of its id.

    A null id is not held out, and :func:`may_learn` keeps it out of learning too.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def may_learn(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds != fold, F.lit(False))
