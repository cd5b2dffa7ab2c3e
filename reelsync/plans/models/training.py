"""Shared training utilities: the train/holdout split and deterministic sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, HOLDOUT = "train", "holdout"

# Ids are random hexadecimal strings, so these suffixes hold out about 3/16 of the films.
HOLDOUT_ID_ENDINGS = ("0", "1", "2")

_FIXED_POINT_SCALE = 1e6


def assign_split(id_col: str, is_labeled: Column, unlabeled_split: str) -> Column:
    """Assign labeled films to ``train`` or ``holdout``, and unlabeled films to ``unlabeled_split``."""
    is_holdout = F.substring(id_col, -1, 1).isin(*HOLDOUT_ID_ENDINGS)
    return (
        F.when(~is_labeled, unlabeled_split).when(is_holdout, HOLDOUT).otherwise(TRAIN)
    )


def deterministic_sum(value: Column) -> Column:
    """Compute a fixed-point sum (six decimal places) that, unlike a floating-point sum, is independent of row order."""
    return F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE
