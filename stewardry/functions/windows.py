"""Window functions that can be computed per slice by `operators.ordering.apply_window_functions`."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedWindowFunction(ABC):
    """A window function of `value` over a key's ordered rows, which may span multiple slices."""

    value: Column

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Compute the result using only the rows in the current slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice, ordered by `sort_key`, into the state that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of the other slices."""

    @abstractmethod
    def across(self, carry: Column, row_window: WindowSpec) -> Column:
        """Compute the final result using `carry`, which is null if the key has only one slice."""


class Lag(SlicedWindowFunction):
    """The value from the previous row."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.lag(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lag(summary).over(slice_window)

    def across(self, carry: Column, row_window: WindowSpec) -> Column:
        is_first = F.lag(F.lit(False), default=True).over(row_window)
        return F.when(is_first, carry).otherwise(self.within(row_window))


class Lead(SlicedWindowFunction):
    """The value from the next row."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.lead(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lead(summary).over(slice_window)

    def across(self, carry: Column, row_window: WindowSpec) -> Column:
        is_last = F.lead(F.lit(False), default=True).over(row_window)
        return F.when(is_last, carry).otherwise(self.within(row_window))


class RunningCount(SlicedWindowFunction):
    """The running count of rows where the value is true, including the current row."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.count_if(self.value).over(_cumulative_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.count_if(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(slice_window))

    def across(self, carry: Column, row_window: WindowSpec) -> Column:
        return F.zeroifnull(carry) + self.within(row_window)


class LastNonNull(SlicedWindowFunction):
    """The last non-null value up to and including the current row (forward fill)."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_cumulative_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(_preceding_frame(slice_window))

    def across(self, carry: Column, row_window: WindowSpec) -> Column:
        return F.coalesce(self.within(row_window), carry)
