"""Min/max data skipping for lookups against a stream's earlier batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starwright.operators.batches import BatchKeys
from starwright.sources import folders
from starwright.sources.parquet import BatchTable


@dataclass(frozen=True)
class RangeIndexedBatchTable(BatchTable):
    """A batch table that records each batch's min and max IDs or days in marker names.

    ``ranges`` maps index names to integer SQL expressions. A lookup lists the markers and reads only
    the batches with an overlapping range. A batch without a marker is always read.
    """

    ranges: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self,
        batch: int,
        df: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write a batch's range markers, then publish it as :class:`BatchTable` does."""

        def audit_and_index(written_df: DataFrame) -> None:
            if audit is not None:
                audit(written_df)
            bounds = written_df.selectExpr(
                *(f"array(min({sql}), max({sql}))" for sql in self.ranges.values())
            )
            for index_name, (low, high) in zip(self.ranges, bounds.first()):
                marker = batch if low is None else f"{batch}_{low}_{high}"
                folders.create_marker(
                    self.spark, f"{self.path}/_ranges/{index_name}/{marker}"
                )

        super().publish(batch, df, audit_and_index)

    def overlapping(
        self, index_name: str, query_ranges: Sequence[Sequence[int]]
    ) -> list[int]:
        """Return the published batches that may have an ``index_name`` value in any ``(low, high)`` range."""
        indexed, matched = set(), set()
        for marker in folders.list_names(
            self.spark, f"{self.path}/_ranges/{index_name}"
        ):
            batch, *bounds = map(int, marker.split("_"))
            indexed.add(batch)
            if bounds and any(
                low <= bounds[1] and bounds[0] <= high for low, high in query_ranges
            ):
                matched.add(batch)
        return [
            batch
            for batch in self.batches()
            if batch in matched or batch not in indexed
        ]

    def matching(self, keys: BatchKeys) -> DataFrame:
        """Read all rows matching ``keys``. The result may include a few false positives."""
        if not folders.exists(self.spark, self.path):
            return self.read_batches([])
        return keys.narrow(self.read_batches(self.overlapping(keys.key, keys.ranges)))
