"""Pairs of texts that are few edits apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_less(text: Column) -> Column:
    """All texts that remain when one character is left out."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def _shortened(text: Column, edits: int) -> Column:
    """The text and all that remains of it when up to ``edits`` characters are left out."""
    found = level = F.array(text)
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, _one_less)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def within_edits(left: DataFrame, right: DataFrame, left_text: str, right_text: str, edits: int) -> DataFrame:
    """Distinct pairs of texts at most ``edits`` characters to insert, delete or replace apart, with their distance.

    Two such texts have a common rest after leaving out at most ``edits`` characters of each, so pairs meet on the hashes
    of these rests and are then measured. Rests are long, so even texts that share a common beginning rarely meet by
    chance. A text of n characters has about n^edits of them: meant for names, not for documents.
    """
    def rests(df: DataFrame, text: str) -> DataFrame:
        # A given number of tasks stays as it is; Spark would put so few bytes into one task, which then makes all rests.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        texts = df.select(text).where(F.col(text).isNotNull()).repartition(tasks, text).distinct()
        return texts.select(text, F.explode(F.transform(_shortened(F.col(text), edits), lambda rest: F.xxhash64(rest))).alias("rest"))

    distance = F.levenshtein(left_text, right_text)
    # The rests take some hundred times the room of their texts, which size estimates miss: never broadcast them.
    return (rests(left, left_text).join(rests(right, right_text).hint("merge"), "rest")
            .select(left_text, right_text, distance.alias("distance")).where(F.col("distance") <= edits).distinct())
