"""Genre tagging of titles by keyword substrings.

A taxonomy is a small ordered table ``(genre_rank, genre, keyword)`` (one taxonomy of the
``genre_keywords`` table). A genre matches a title when any of its keywords occurs in the
lower-cased title, also inside words ("ark" matches "dark").

The taxonomy is a lookup parameter of a few dozen keywords written by people. It is compiled
into one column expression, evaluated row by row inside generated code with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def taxonomy(genre_keywords: DataFrame, name: str) -> DataFrame:
    """Rows of one taxonomy: ``genre_rank, genre, keyword``."""
    return genre_keywords.filter(F.col("taxonomy") == name).select("genre_rank", "genre", "keyword")


def _keywords(tax: DataFrame) -> list[tuple[str, list[str]]]:
    """Each genre with its keywords, in taxonomy order."""
    grouped: dict[tuple[int, str], set[str]] = {}
    for r in tax.distinct().collect():
        grouped.setdefault((r["genre_rank"], r["genre"]), set()).add(r["keyword"])
    return [(genre, sorted(found)) for (_, genre), found in sorted(grouped.items())]


def _matches(lowered: Column, keywords: list[str]) -> Column:
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | lowered.contains(kw)
    return cond


def with_genres(df: DataFrame, title: str, tax: DataFrame, out: str = "genres") -> DataFrame:
    """Add ``out``: every matching genre once, in taxonomy order; empty when none."""
    staged = df.withColumn("__lt", F.lower(F.col(title)))
    found = [F.when(_matches(F.col("__lt"), words), F.lit(genre)) for genre, words in _keywords(tax)]
    genres = F.array_compact(F.array(*found).cast("array<string>"))
    return staged.withColumn(out, genres).drop("__lt")


def with_primary_genre(df: DataFrame, title: str, tax: DataFrame, out: str = "genre",
                       fallback: str = "Other") -> DataFrame:
    """Add ``out``: the matching genre of smallest rank, else ``fallback``."""
    staged = df.withColumn("__lt", F.lower(F.col(title)))
    found = [F.when(_matches(F.col("__lt"), words), F.lit(genre)) for genre, words in _keywords(tax)]
    return staged.withColumn(out, F.coalesce(*found, F.lit(fallback))).drop("__lt")
