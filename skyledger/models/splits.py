"""Time-based train/test splits, so models are evaluated on dates after their training data."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.errors import NotEnoughHistoryError
from skyledger.functions.times import date_from_epoch_day
from skyledger.operators.ranking import add_row_number

TRAIN_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class Split:
    """A train/test split with an inclusive training cutoff `day`, in days since the Unix epoch.

    A fallback split instead starts the test set at the (city, day) key in `first_test_row`.
    """

    day: int
    train_rows: int
    test_rows: int
    first_test_row: tuple[str, int] | None = None

    def __post_init__(self) -> None:
        if not self.train_rows or not self.test_rows:
            raise NotEnoughHistoryError(
                f"the split leaves {self.train_rows} training rows and "
                f"{self.test_rows} test rows; more days of history are needed"
            )

    @property
    def date(self) -> Column:
        return date_from_epoch_day(self.day)

    @property
    def used_fallback(self) -> bool:
        return self.first_test_row is not None

    def label(self) -> Column:
        """Return an expression that assigns each labelled row to `train` or `test`."""
        if self.first_test_row is None:
            is_test = F.col("date") > self.date
        else:
            city = self.first_test_row[0]
            date = date_from_epoch_day(self.first_test_row[1])
            is_test = (F.col("city") > city) | (
                (F.col("city") == city) & (F.col("date") >= date)
            )
        return F.when(is_test, "test").otherwise("train")


Splitter = Callable[[DataFrame], Split]


def cumulative_counts_by_day(labelled: DataFrame) -> dict[int, int]:
    """Return cumulative row counts in epoch day order. One row per date is safe to collect."""
    daily_counts = sorted(labelled.groupBy(F.unix_date("date")).count().collect())
    if not daily_counts:
        raise NotEnoughHistoryError(
            "no row has a target; some city needs at least two days"
        )
    days, row_counts = zip(*daily_counts, strict=True)
    return dict(zip(days, accumulate(row_counts), strict=True))


def split_by_row_quantile(
    labelled: DataFrame, share: Fraction = TRAIN_FRACTION
) -> Split:
    """Split at the date of the row nearest the `share` quantile of all rows ordered by date.

    If that leaves no test rows, fall back to holding out the last rows ordered by city and date.
    """
    cumulative_counts = cumulative_counts_by_day(labelled)
    total = max(cumulative_counts.values())
    cutoff_idx = round(share * (total - 1))
    day = next(
        day for day, row_count in cumulative_counts.items() if row_count > cutoff_idx
    )
    if cumulative_counts[day] < total:
        return Split(day, cumulative_counts[day], total - cumulative_counts[day])

    test_count = max(1, math.floor((1 - share) * total))
    numbered_df = add_row_number(
        labelled.select("city", "date"), "place", "city", "date", start=0
    )
    boundary_df = numbered_df.filter(F.col("place") == total - test_count).select(
        "city", F.unix_date("date")
    )
    return Split(day, total - test_count, test_count, tuple(boundary_df.first()))


def split_by_distinct_dates(
    labelled: DataFrame, share: Fraction = TRAIN_FRACTION
) -> Split:
    """Split at the `share` quantile of the distinct dates, regardless of their row counts."""
    cumulative_counts = cumulative_counts_by_day(labelled)
    day = list(cumulative_counts)[math.floor(share * len(cumulative_counts))]
    return Split(
        day,
        cumulative_counts[day],
        max(cumulative_counts.values()) - cumulative_counts[day],
    )


def estimate_split_date(
    daily_df: DataFrame, share: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Return a single row with the estimated split date and the resulting row counts.

    The cutoff is within one row of `split_by_row_quantile`'s. Every day except a city's last is
    labelled, so two partial aggregations count the labelled rows per date without shuffling or
    sorting the history.
    """
    last_dates_df = daily_df.groupBy("city").agg(F.max("date").alias("date"))
    counts_df = (
        daily_df.select("date", F.lit(1).alias("rows"))
        .unionByName(last_dates_df.select("date", F.lit(-1).alias("rows")))
        .groupBy("date")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 0)
    )
    cutoff = counts_df.agg(
        F.percentile(F.unix_date("date"), float(share), F.col("rows"))
    ).scalar()
    flagged_df = counts_df.withColumn("is_train", F.unix_date("date") <= cutoff)
    is_train = F.col("is_train")
    return flagged_df.agg(
        F.sum("rows").alias("labelled_rows"),
        F.max(F.when(is_train, F.col("date"))).alias("split_date"),
        F.sum(F.when(is_train, F.col("rows"))).alias("train_rows"),
        F.sum(F.when(~is_train, F.col("rows"))).alias("test_rows"),
    ).fillna(0)
