"""Delivered files that lie in a folder, read by the same rules as those in a landing table.

Text files of any size are split over many tasks, and their lines are never shuffled.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast, col, expr, regexp_extract, regexp_replace

from starwright.operators.rows import create_local_df
from starwright.sources import folders
from starwright.sources.encodings import decode_sql
from starwright.sources.landing import to_decoded_records, decode_files
from starwright.sources.parquet import overwrite_table
from starwright.sources.records import (
    parse_lines,
    is_valid_header_sql,
    strip_carriage_return_sql,
)
from starwright.spec import DataQualityError, FileLayout, TextFormat

logger = logging.getLogger(__name__)

# Spark may format the same local path with either one or three slashes after the scheme.
_URI_SCHEME_PATTERN = r"^[^:]+:/+"


class DeliveryFolder:
    """A recursive listing of a folder's files, including empty ones, with IDs assigned in path order.

    A file's entity is inferred from its name prefix, as in ``orders_0001.csv``, or else from its parent
    folder, as in ``orders/part-0.csv``. Unmatched files are assigned to ``default``. If there is no
    default, they are listed in ``ignored``, unless they are under a quarantine folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entities: Collection[str],
        default: str = "",
    ) -> None:
        if not folders.exists(spark, path):
            raise FileNotFoundError(f"{path} does not exist")
        self.sparkSession = spark
        self.path = path
        self._default = default
        entity_pattern = "|".join(
            map(re.escape, sorted(entities, key=len, reverse=True))
        )
        parent = (
            re.sub(_URI_SCHEME_PATTERN, "/", folders.qualify_path(spark, path))
            .rstrip("/")
            .rpartition("/")[0]
        )
        self._naming = (
            rf"^(?:/[^/]*){{{parent.count('/')}}}.*/({entity_pattern})(?:[-_./][^/]*)?$"
        )
        files = sorted(
            re.sub(_URI_SCHEME_PATTERN, "/", uri)
            for uri in self._reader("binaryFile").load(path).inputFiles()
        )
        self._files = [
            (file_id, self._entity_of(file), file)
            for file_id, file in enumerate(files, start=1)
        ]
        self.ignored = [
            file
            for _, entity, file in self._files
            if not entity and "/quarantine/" not in file
        ]
        if self.ignored:
            logger.warning(
                "ignoring %d files of no known entity, such as %s",
                len(self.ignored),
                self.ignored[0],
            )

    def store_decoded(self, layout: FileLayout, path: str) -> DataFrame:
        """Decode one entity's files and write the result under ``path``. Raises if no file is readable."""
        entity = layout.table.name
        files = [file for file in self._files if file[1] == entity]
        if not files:
            raise FileNotFoundError(f"{self.path} has no file of {entity}")
        # Safe to broadcast: Spark already holds the same file listing to plan the scan.
        file_listing = broadcast(
            create_local_df(
                self.sparkSession, files, "file_id long, entity string, file string"
            )
        )
        if isinstance(layout.format, TextFormat):
            decoded = self._store_text(file_listing, layout, path)
        else:
            contents = self._scan(self._reader("binaryFile"), entity).join(
                file_listing, "file"
            )
            records = overwrite_table(decode_files(contents, layout), path)
            empty_files = file_listing.join(
                contents.select("file_id"), "file_id", "left_anti"
            )
            decoded = _add_unreadable_file_markers(records, empty_files, layout)
        if decoded.filter("record_no = 0").count() == len(files):
            raise DataQualityError(f"{self.path} has no readable file of {entity}")
        return decoded

    def _store_text(
        self, file_listing: DataFrame, layout: FileLayout, path: str
    ) -> DataFrame:
        """Validate lines without a shuffle, then derive line numbers from per-split line counts."""
        lines = self._scan(
            self._reader("text").option("lineSep", "\n"), layout.table.name
        ).selectExpr(
            "file",
            "split",
            "monotonically_increasing_id() AS place",
            f"{decode_sql('CAST(value AS BINARY)', layout.format.encoding)} AS line",
        )
        lines = lines.selectExpr(
            "* EXCEPT (line)",
            f"{strip_carriage_return_sql('line')} AS raw_record",
            "line IS NULL AS undecodable",
            "raw_record = '' AS is_empty",
            f"split = 0 AND {is_valid_header_sql('raw_record', layout)} AS fits_as_header",
        )
        parsed_lines = overwrite_table(
            parse_lines(lines, layout.table, layout.format), f"{path}/lines"
        )

        splits = parsed_lines.groupBy("file", "split").agg(
            expr("count(*) AS lines"),
            expr("max(place) AS last_place"),
            expr(
                "NOT bool_or(undecodable) AND (split > 0 OR min_by(fits_as_header, place)) AS sound"
            ),
        )
        splits = splits.join(file_listing, "file").selectExpr(
            "file_id",
            "file",
            "split",
            "sum(lines) OVER (PARTITION BY file ORDER BY split) - last_place AS shift",
            "bool_and(sound) OVER (PARTITION BY file) AS readable",
        )
        # Safe to broadcast: one row per split, and Spark already holds the list of splits.
        readable_splits = broadcast(
            overwrite_table(splits.filter("readable"), f"{path}/splits")
        )
        records = parsed_lines.join(readable_splits, ["file", "split"]).withColumn(
            "record_no", expr("place + shift")
        )
        unreadable_files = file_listing.join(readable_splits, "file_id", "left_anti")
        return _add_unreadable_file_markers(
            records.filter("record_no > 1 AND NOT is_empty"), unreadable_files, layout
        )

    def _entity_of(self, file: str) -> str:
        match = re.match(self._naming, file)
        return match[1] if match else self._default

    def _reader(self, file_format: str) -> DataFrameReader:
        return self.sparkSession.read.format(file_format).option(
            "recursiveFileLookup", True
        )

    def _scan(self, reader: DataFrameReader, entity: str) -> DataFrame:
        """Read one entity's files. Filtering on ``_metadata`` prunes other files without opening them."""
        file_path = regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "/")
        entity_names = [entity, ""] if entity == self._default else [entity]
        df = reader.load(self.path).filter(
            regexp_extract(file_path, self._naming, 1).isin(entity_names)
        )
        return df.withColumns(
            {"file": file_path, "split": col("_metadata.file_block_start")}
        )


# The source of a job's input files: a landing table or a folder.
Delivery = DataFrame | DeliveryFolder


def store_decoded(delivery: Delivery, layout: FileLayout, path: str) -> DataFrame:
    """Decode one entity's files as in :func:`decode_files` and materialise them as Parquet under ``path``."""
    if isinstance(delivery, DeliveryFolder):
        return delivery.store_decoded(layout, path)
    return overwrite_table(decode_files(delivery, layout), path)


def _add_unreadable_file_markers(
    records: DataFrame, unreadable_files: DataFrame, layout: FileLayout
) -> DataFrame:
    markers = unreadable_files.selectExpr("file_id", "0L AS record_no")
    return to_decoded_records(
        records.unionByName(markers, allowMissingColumns=True), layout
    )
