"""Compute top matches once per group of duplicates, avoiding pairwise comparisons within a group of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.operators.keyed import top_n_per_key
from reelsync.scratch import stage


class DuplicateGroups:
    """``(id, fingerprint)`` rows grouped by fingerprint. Each group is represented by its minimum id, the leader.

    Duplicates always tie, so only the first ``count`` ids of a group can appear in any row's top ``count`` matches.
    """

    def __init__(self, df: DataFrame, count: int):
        self._rows = df.select("id", "fingerprint")
        self._count = count
        top_members = top_n_per_key(self._rows, ["fingerprint"], ["id"], count).groupBy(
            "fingerprint"
        )
        self._groups = stage(
            top_members.agg(
                F.min("id").alias("leader"), F.collect_list("id").alias("front")
            )
        )

    @property
    def leaders(self) -> DataFrame:
        return self._groups.select(F.col("leader").alias("id"))

    def best_matches(self, scores: DataFrame) -> DataFrame:
        """Expand ``(a, b, score)`` between leaders into each row's top ``(id, other, score)``, ranked by score then id.

        A leader's score against itself applies to all pairs in its group, so each row can also match itself.
        """
        candidates = scores.join(
            self._groups.selectExpr("leader AS b", "explode(front) AS other"), "b"
        )
        top_matches = top_n_per_key(candidates, ["a"], _match_sort_order(), self._count)
        top_matches = top_matches.join(
            self._groups.selectExpr("leader AS a", "fingerprint"), "a"
        )
        return self._rows.join(stage(top_matches), "fingerprint").select(
            "id", "other", "score"
        )


def top_matches_excluding_self(matches: DataFrame, count: int) -> DataFrame:
    """Return each id's top ``count`` matches as ``(id, other, score, rank)``, excluding self-matches."""
    return top_n_per_key(
        matches.filter("id != other"), ["id"], _match_sort_order(), count
    )


def _match_sort_order() -> list[Column]:
    return [F.desc("score"), F.asc("other")]
