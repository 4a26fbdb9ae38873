"""Run file streams into warehouse tables. Each stream's checkpoint is stored in its target warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelkit.sources.files import with_file_metadata
from reelkit.sources.headed_csv import (
    CsvSpec,
    build_string_schema,
    group_files_by_header,
    header_csv_options,
)
from reelkit.sources.scratch import scratch_scope
from reelkit.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Inbox:
    """An input folder that receives complete files, plus the stream's rate limit and trigger interval.

    Without an ``interval``, such as '1 minute', the stream processes all available files and stops.
    """

    folder: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    def csv(
        self, spark: SparkSession, spec: CsvSpec, multi_line: bool = True
    ) -> DataFrame:
        """Stream incoming CSV files, selecting columns by name.

        The schema comes from the header of the last file by name, or the published header if the folder is empty.
        A file with a different header fails the stream rather than being misread.
        """
        files_by_header = group_files_by_header(spark, self.folder)
        header = max(
            files_by_header,
            key=lambda header: files_by_header[header][-1],
            default=spec.published_header,
        )
        reader = (
            self._reader(spark)
            .schema(build_string_schema(header))
            .options(**header_csv_options(multi_line))
        )
        return spec.pick(
            reader.csv(self.folder, enforceSchema=False), header, self.folder
        )

    def parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream incoming Parquet files."""
        return self._reader(spark).schema(schema).parquet(self.folder)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream the lines of incoming text files, with file and split metadata."""
        return with_file_metadata(self._reader(spark).text(self.folder))

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )


def start_append_stream(
    table: Table,
    stream_df: DataFrame,
    source: Inbox,
    warehouse: Warehouse,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Transform and append each micro-batch. Writes are keyed by batch ID, which makes replays idempotent."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(table, transform(batch_df), batch_id)

    return start_foreach_batch(table, stream_df, source, warehouse, append_batch)


def start_foreach_batch(
    table: Table,
    stream_df: DataFrame,
    source: Inbox,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a restart."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{table.name}"
    )
    writer = (
        writer.trigger(processingTime=source.interval)
        if source.interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_in_scratch_scope).start()
