"""Word counts over text lines.

Lines split on the space character only (U+0020); case, punctuation, tabs and
Unicode forms are kept. The count is a plain ``groupBy`` whose partial
aggregation collapses frequent words inside each task before the shuffle, so
skewed word frequencies do not concentrate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.operators.dwell import rank_top


def tokens(lines: DataFrame, col: str = "value", keep_empty: bool = False) -> DataFrame:
    """One row per token (``word``).

    ``keep_empty=False`` drops empty tokens. ``keep_empty=True`` follows the
    legacy tokenizer: a non-empty line of spaces gives nothing; other lines lose
    trailing spaces and keep leading and inner empty tokens, and an empty line
    gives one empty token.
    """
    text = F.col(col)
    if not keep_empty:
        return (lines.select(F.explode(F.split(text, " ", -1)).alias("word"))
                .filter(F.col("word") != ""))
    trimmed = F.rtrim(text)  # spaces only
    kept = lines.filter((text == "") | (trimmed != ""))
    return kept.select(F.explode(F.split(trimmed, " ", -1)).alias("word"))


def word_count(lines: DataFrame, col: str = "value", keep_empty: bool = False) -> DataFrame:
    """word, n: occurrences of each distinct token."""
    return tokens(lines, col, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """rank, word, n of the ``k`` most frequent words, ties by word (code point order)."""
    return rank_top(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")
