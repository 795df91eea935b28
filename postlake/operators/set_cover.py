"""Greedy set cover that matches the sequential algorithm exactly while making few passes over the data."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postlake.storage.workspace import checkpoint
from postlake.tables import create_small_df

CANDIDATES_PER_PASS = 16
PICK_FIELDS = {
    "pick_no": "int",
    "label": "string",
    "gain": "bigint",
    "covered": "bigint",
    "total": "bigint",
}


def greedy_set_cover(
    groups_df: DataFrame,
    target_coverage: Fraction,
    num_candidates: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Repeatedly pick the label with the most uncovered items until ``target_coverage`` is reached.

    Each row of ``groups_df`` represents ``weight`` items with the same array of distinct string ``labels``.
    Ties go to the smallest label. The result has ``pick_no``, ``label``, ``gain``, ``covered`` and ``total``.

    Each pass can make several picks. It takes the top labels and counts the items for each combination
    of them, which yields at most ``2 ** num_candidates`` rows regardless of input size. Labels are
    picked from those counts for as long as they beat the best non-candidate label, whose gain can
    only have decreased since it was computed.
    """
    uncovered_df = checkpoint(groups_df)
    total = uncovered_df.agg(F.sum("weight")).first()[0] or 0
    picks, covered = [], 0
    while covered < target_coverage * total:
        grouped_by_label = uncovered_df.selectExpr(
            "explode(labels) AS label", "weight"
        ).groupBy("label")
        top_rows = (
            grouped_by_label.agg(F.sum("weight").alias("gain"))
            .orderBy(F.desc("gain"), "label")
            .take(num_candidates + 1)
        )
        labels = [row.label for row in top_rows[:num_candidates]]
        picked_labels = []
        for label, gain in _select_guaranteed_picks(
            labels,
            _count_label_combinations(uncovered_df, labels),
            top_rows[num_candidates:],
        ):
            covered += gain
            picked_labels.append(label)
            picks.append((len(picks) + 1, label, gain, covered, total))
            if covered >= target_coverage * total:
                break
        else:
            uncovered_df = checkpoint(
                uncovered_df.where(~F.arrays_overlap("labels", F.lit(picked_labels)))
            )
    return create_small_df(groups_df.sparkSession, picks, PICK_FIELDS)


def _count_label_combinations(groups_df: DataFrame, labels: list[str]) -> np.ndarray:
    """Return a (label bit mask, item count) row for each combination of ``labels`` in the data."""
    mask = sum(
        F.array_contains("labels", label).cast("int") * (1 << bit)
        for bit, label in enumerate(labels)
    )
    return np.array(groups_df.groupBy(mask).sum("weight").collect(), dtype=np.int64)


def _select_guaranteed_picks(
    labels: list[str], combinations: np.ndarray, non_candidates: list[Row]
) -> Iterator[tuple[str, int]]:
    masks, weights = combinations.T
    membership_by_label = {
        label: (masks >> bit & 1).astype(bool) for bit, label in enumerate(labels)
    }
    while membership_by_label:
        neg_gain, label = min(
            (-int(weights[has_label].sum()), label)
            for label, has_label in membership_by_label.items()
        )
        if any((-row.gain, row.label) < (neg_gain, label) for row in non_candidates):
            return
        yield label, -neg_gain
        weights = np.where(membership_by_label.pop(label), 0, weights)
