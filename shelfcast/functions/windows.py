"""Lags, rolling means and gap filling over an ordered window."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import lag_column_name, rolling_column_name


@dataclass(frozen=True)
class OrderedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``. Its expressions share one sort."""

    keys: Sequence[str]
    order: Sequence[str]

    def _over(self, frame: str = "") -> str:
        keys, order = (
            ", ".join(f"`{name}`" for name in cols) for cols in (self.keys, self.order)
        )
        return f"OVER (PARTITION BY {keys} ORDER BY {order} {frame})"

    def _over_all(self) -> str:
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def position(self) -> Column:
        """Return the zero-based row number within the partition."""
        return F.expr(f"row_number() {self._over()} - 1")

    def length(self) -> Column:
        """Return the number of rows in the partition."""
        return F.expr(f"count(*) {self._over_all()}")

    def lags(self, columns: Sequence[str], offsets: Sequence[int]) -> dict[str, Column]:
        """Lag each column by each offset, defaulting to 0 for missing rows and null values."""
        return {
            lag_column_name(column, offset): F.expr(
                f"coalesce(lag(`{column}`, {offset}) {self._over()}, 0)"
            )
            for column in columns
            for offset in offsets
        }

    def rolling_means(
        self, columns: Sequence[str], window_sizes: Sequence[int]
    ) -> dict[str, Column]:
        """Return each column's trailing mean for each window size ``n``.

        The frame covers the current row and up to ``n - 1`` preceding rows.
        """
        return {
            rolling_column_name(name, n): F.expr(
                f"avg(`{name}`) {self._over(f'ROWS {n - 1} PRECEDING')}"
            )
            for name in columns
            for n in window_sizes
        }

    def latest_known(self, column: str, before: bool = False) -> Column:
        """Return the last non-null value up to the current row, exclusive if ``before`` is set."""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'1 PRECEDING' if before else 'CURRENT ROW'}"
        return F.expr(f"last(`{column}`) IGNORE NULLS {self._over(frame)}")

    def first_known(self, column: str, condition: str = "true") -> Column:
        """Return the partition's first non-null value among the rows that match ``condition``."""
        return F.expr(
            f"first(if({condition}, `{column}`, NULL)) IGNORE NULLS {self._over_all()}"
        )

    def nearest_known(self, column: str, backfill_condition: str = "true") -> Column:
        """Forward-fill nulls, then backfill any leading nulls.

        Only leading nulls remain after the forward fill. Their next non-null value is the first in
        the partition, so no second sort is needed. ``backfill_condition`` restricts which rows can
        supply that value.
        """
        return F.coalesce(
            self.latest_known(column), self.first_known(column, backfill_condition)
        )
