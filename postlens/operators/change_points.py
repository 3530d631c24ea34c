"""Days on which the level of a daily measure shifts lastingly.

The posts of a group are first summed per day, where they are read.  A group's
days, one small record for each day of its history at most, are then split into
periods by the exact optimum of a penalised least-squares cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Costs closer than this share of the sum of squares are equal: rounding moves them by less.
ROUNDING = 1e-11


def best_periods(posts: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> np.ndarray:
    """Number of the period that each day has in the cheapest split.

    The cost of a period is the sum of squared differences from its mean; each
    period after the first costs ``penalty`` times the mean squared difference
    of all.  Ties go to fewer periods, then to earlier changes.
    """
    days = len(posts)
    n, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (posts, total, squares))
    if n[-1] <= penalty:  # a change costs at least as much as no change at all
        return np.zeros(days, np.int32)
    same = ROUNDING * q[-1]
    extra = penalty * max(q[-1] - s[-1] ** 2 / n[-1], 0.0) / n[-1]
    # Cheapest way to split the days from each position on, found from the last day backwards.
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    for i in range(days - 1, -1, -1):
        ends = slice(i + 1, days + 1)
        within = q[ends] - q[i] - (s[ends] - s[i]) ** 2 / (n[ends] - n[i])
        whole = np.maximum(within, 0) + cost[ends]
        whole[:-1] += extra
        near = np.flatnonzero(whole <= whole.min() + same)
        pick = near[np.argmin(periods[ends][near])]
        cost[i], periods[i], following[i] = whole[pick], periods[i + 1 + pick] + 1, i + 1 + pick
    number, at = np.zeros(days, np.int32), following[0]
    while at < days:
        number[at:] += 1
        at = following[at]
    return number


def change_points(rows: DataFrame, group: str, day: str, value: str, penalty: float = 10.0) -> DataFrame:
    """Periods of steady ``value`` of each ``group``.

    One row per group and period: ``first_day`` and ``last_day`` with rows,
    ``posts``, ``mean_score`` and its ``change`` from the period before (null
    for the first).  Rows without a value or day are left out.
    """
    daily = rows.where(F.col(value).isNotNull() & F.col(day).isNotNull()).groupBy(F.col(group).alias("community"), F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(value).alias("total"), F.sum(F.col(value) * F.col(value)).alias("squares"))

    days = daily.groupBy("community").agg(F.array_sort(F.collect_list(F.struct("day", "posts", "total", "squares"))).alias("days"))

    @F.pandas_udf("array<int>")
    def period_of_day(posts: pd.Series, total: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([best_periods(*(np.asarray(x, float) for x in sums), penalty) for sums in zip(posts, total, squares)])

    numbered = days.withColumn("period", period_of_day("days.posts", "days.total", "days.squares"))
    each = numbered.select("community", F.explode(F.arrays_zip("days", "period")).alias("d")).select("community", "d.period", "d.days.*")
    periods = each.groupBy("community", "period").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("posts").alias("posts"),
        (F.sum("total") / F.sum("posts")).alias("mean_score"))
    before = F.lag("mean_score").over(Window.partitionBy("community").orderBy("period"))
    return periods.select("community", "first_day", "last_day", "posts", "mean_score", (F.col("mean_score") - before).alias("change"))
