"""Reader for CSV exports with a header row. Columns are resolved by name, in any order, and extras are ignored."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reelkit.sources import filesystem

CSV_QUOTING = {"quote": '"', "escape": '"'}


@dataclass(frozen=True)
class CsvSpec:
    """Maps the string fields of an export to their header aliases, with the published column name listed first.

    Header matching ignores case, whitespace and underscores. An ``optional`` field is omitted if a file lacks it.
    """

    headings: Mapping[str, Sequence[str]]
    optional: Sequence[str] = ()

    @property
    def published_header(self) -> tuple[str, ...]:
        """The default header, assumed until one can be read from a file."""
        return tuple((*aliases, field)[0] for field, aliases in self.headings.items())

    def read(
        self, spark: SparkSession, path: str, multi_line: bool | None = None
    ) -> DataFrame:
        """Read and union the configured fields from all files at ``path``. Headers may differ between files.

        Files with multiline records are not splittable. If ``multi_line`` is ``None``, a scan detects such records.
        """
        if multi_line is None:
            multi_line = has_multiline_records(spark, path)
        files_by_header = group_files_by_header(spark, path) or {
            self.published_header: []
        }
        dfs = []
        for header, files in files_by_header.items():
            reader = spark.read.schema(build_string_schema(header)).options(
                **header_csv_options(multi_line)
            )
            df = reader.csv(
                list(map(filesystem.literally, files))
                if len(files_by_header) > 1
                else path
            )
            dfs.append(self.pick(df, header, files[0] if files else path))
        return reduce(DataFrame.unionByName, dfs)

    def pick(self, df: DataFrame, header: Sequence[str], source_path: str) -> DataFrame:
        """Resolve the configured fields against ``header`` and select them under their canonical names."""
        normalised = list(map(_normalise_header, header))
        columns = []
        for field, aliases in self.headings.items():
            indices = [
                normalised.index(col)
                for col in map(_normalise_header, (*aliases, field))
                if col in normalised
            ]
            if indices:
                columns.append(df[indices[0]].alias(field))
            elif field not in self.optional:
                raise ValueError(
                    f"{source_path} has no column {' or '.join((*aliases, field))} among {list(header)}"
                )
        return df.select(columns)


ML_RATINGS = CsvSpec(
    {
        "user_id": ["userId"],
        "movie_id": ["movieId"],
        "rating": [],
        "epoch_s": ["timestamp"],
    }
)
ML_MOVIES = CsvSpec({"movie_id": ["movieId", "id"], "title": [], "genres": []})
ML_TAGS = CsvSpec(
    {
        "user_id": ["userId"],
        "movie_id": ["movieId"],
        "tag": [],
        "epoch_s": ["timestamp"],
    }
)
TITLE_METADATA = CsvSpec(
    {
        "item_id": ["item_id", "show_id", "id"],
        "title_type": ["type"],
        "title": [],
        "description": [],
        "listed_in": [],
        "release_year": [],
    },
    optional=["item_id"],
)
SENTIMENT_LEXICON = CsvSpec({"token": [], "valence": [], "modifier_kind": []})


def header_csv_options(multi_line: bool) -> dict[str, str]:
    """Return reader options for a quoted CSV export with a header row."""
    return {
        **CSV_QUOTING,
        "header": "true",
        "recursiveFileLookup": "true",
        "multiLine": str(multi_line).lower(),
    }


def build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema from a header. Empty and duplicate column names become ``_c<index>``."""
    lowercased = [name.lower() for name in header]
    names = (
        name if name and lowercased.index(name.lower()) == i else f"_c{i}"
        for i, name in enumerate(header)
    )
    return StructType([StructField(name, StringType()) for name in names])


def group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the non-empty files at ``path`` by header, in path order. Only the header lines are read."""
    files = filesystem.list_data_files(spark, path)
    files_by_header = defaultdict(list)
    for file, line in zip(files, filesystem.read_first_lines(spark, files)):
        if line:
            files_by_header[
                tuple(next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")])))
            ].append(file)
    return files_by_header


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Detect multiline records by checking for lines with unbalanced quotes."""
    n_quotes = """octet_length(value) - octet_length(replace(value, '"'))"""
    return (
        not spark.read.text(path, recursiveFileLookup=True)
        .filter(f"({n_quotes}) % 2 = 1")
        .isEmpty()
    )


def _normalise_header(column_name: str) -> str:
    return re.sub(r"[\s_]", "", column_name).lower()
