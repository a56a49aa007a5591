"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from diamondlake.session import checkpoint_root

#: Characters that separate words, as a regular-expression class body.
BLANKS = r"\x20\x09-\x0D"


def cut(df: DataFrame) -> DataFrame:
    """Compute a narrow table once and keep it in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Compute a wide table once, as compressed Parquet in the shared checkpoint folder."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole(text: str) -> Column:
    """The text of a column, null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Number of words; a null text has none."""
    return F.regexp_count(whole(text), F.lit(f"[^{BLANKS}]+")).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
