"""Words of a text, and tables written once and read many times.

A word is a run of bytes other than the six ASCII white-space characters, so Unicode
spaces belong to words.  Texts are handled as UTF-8 bytes: ``bytes.split`` and
``bytes.lower`` follow exactly that definition and touch only A-Z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_words(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; none for a missing text."""
    return text.lower().split() if text else []


class WordNumbers(dict):
    """Numbers for words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def utf8(column: str | Column) -> Column:
    """A text column as bytes, a missing text as no bytes."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def word_count(column: str | Column) -> Column:
    """Number of words of a text column; 0 for a missing text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def carried(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one named ``doc``, where working names can't meet theirs."""
    others = [F.col(f"`{column}`") for column in docs.columns if column not in used]
    return docs.select(F.struct(F.lit(0).alias("_carried"), *others).alias("doc"), *used)


def delivered(df: DataFrame, columns: list[str], *results: str) -> DataFrame:
    """The caller's columns as they were, then results, with "_" added to names that are taken."""
    inside = df.schema["doc"].dataType.names
    named, taken = [], {column.lower() for column in columns}
    for result in results:
        name = result
        while name.lower() in taken:
            name += "_"
        named.append(F.col(result).alias(name))
    return df.select(*(F.col("doc")[column].alias(column) if column in inside else column for column in columns), *named)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from stored rows: nothing before is computed again, and a
    lost executor costs only its own tasks.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
