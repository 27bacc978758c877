"""Count rows as they are written, avoiding a second scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Counts the rows at one point in a query plan, optionally only those that match a condition."""

    def __init__(self, condition: Column | None = None):
        self._count = F.count(F.lit(1)) if condition is None else F.count_if(condition)
        self._observation = Observation()

    def counting(self, df: DataFrame) -> DataFrame:
        """Return `df` with an observation that counts its rows on the first action.

        Call this immediately before a write. Upstream of a shuffle, a recomputed task would be counted twice.
        """
        return df.observe(self._observation, self._count.alias("rows"))

    @property
    def rows(self) -> int:
        """The row count, available once the write has completed."""
        return self._observation.get["rows"]
