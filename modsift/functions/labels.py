"""Label naming, score vectors and id sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class index to name: 0 clean, 1 offensive, 2 hate.
SENTIMENTS = ["CLEAN", "OFFENSIVE", "HATE"]


def sentiment_name(label: Column) -> Column:
    """CLEAN, OFFENSIVE or HATE for labels 0, 1, 2; null for anything else."""
    return (
        F.when(label == 0, F.lit(SENTIMENTS[0]))
        .when(label == 1, F.lit(SENTIMENTS[1]))
        .when(label == 2, F.lit(SENTIMENTS[2]))
    )


def argmax(scores: Column) -> Column:
    """0-based index of the largest score, the lowest index on ties.

    Null elements are ignored; an empty or all-null array gives null.
    """
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_softmax_loss(scores: Column, label: Column) -> Column:
    """Negative log-softmax of the true class, shifted by the max score so
    large scores do not overflow."""
    top = F.array_max(scores)
    sum_exp = F.aggregate(
        scores, F.lit(0.0).cast("double"),
        lambda acc, s: acc + F.exp(s.cast("double") - top),
    )
    true_score = F.element_at(scores, label + 1).cast("double")
    return F.log(sum_exp) + top - true_score


def pad_ids(ids: Column, length: int = 80) -> Column:
    """Keep the last ``length`` ids, zero-padded on the left."""
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(length)), ids)
    return F.slice(padded, -length, length)
