"""Prune a large table by a batch's join keys, so that join cost scales with the batch size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor

from starwright.functions.sql import quoted

MAX_RANGES = 64
MAX_BROADCAST_KEYS = 1_000_000


class BatchKeys:
    """The non-null integer join keys of a batch."""

    def __init__(self, batch: DataFrame, key: str) -> None:
        self.key = key
        self.keys = batch.select(key).dropna()

    @property
    def ranges(self) -> list[list[int]]:
        """A small set of inclusive ``[low, high]`` ranges covering all the keys."""
        return self._ranges[0]

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prune a stored table to the rows matching the batch keys. Some unmatched rows may remain.

        Range predicates are pushed down so that Parquet can skip other data, and an outlier key
        adds only its own range. If the batch is small enough to broadcast, a semi join drops the
        unmatched rows in those ranges before any shuffle.
        """
        if not df.inputFiles():
            return df
        ranges, key_count = self._ranges
        predicates = [
            f"{quoted(self.key)} >= {low}L AND {quoted(self.key)} <= {high}L"
            for low, high in ranges
        ]
        in_range_df = df.filter(" OR ".join(predicates) or "false")
        if key_count > MAX_BROADCAST_KEYS:
            return in_range_df
        matched_df = in_range_df.join(broadcast(self.keys), self.key, "left_semi")
        return matched_df.select(*map(quoted, df.columns))

    @cached_property
    def _ranges(self) -> tuple[list[list[int]], int]:
        """Compute the key ranges and the total key count.

        Group the keys into equal-width bins, take each bin's min and max, and merge adjacent bins.
        """
        key = col(self.key)
        bin_width = self.keys.agg(
            F.max(key) / MAX_RANGES - F.min(key) / MAX_RANGES + 1
        ).scalar()
        bins = self.keys.select(key, floor(key / bin_width).alias("bin")).groupBy("bin")
        ranges, key_count, prev_bin_id = [], 0, None
        for bin_id, low, high, count in sorted(
            bins.agg(F.min(key), F.max(key), F.count("*")).collect()
        ):
            if prev_bin_id == bin_id - 1:
                ranges[-1][1] = high
            else:
                ranges.append([low, high])
            key_count, prev_bin_id = key_count + count, bin_id
        return ranges, key_count
