"""CSV reports that are published atomically and preserve row order across files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from duebook.sinks.commits import CommitLog

# RFC 4180 quoting without trimming, to preserve spaces, quotes and carriage returns.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Report:
    """A CSV report at `path`. Publishing atomically replaces the previous version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path)

    def publish(
        self, df: DataFrame, rows_per_file: int = 0, split_by: str | None = None
    ) -> Report:
        """Write `df` as CSV, preserving row order and including a header in every file.

        `rows_per_file` limits the number of rows in each file, and `split_by` names the column
        to partition the output by.
        """
        prev_commit = self.log.latest()
        folder = self.log.new_folder(prev_commit)
        writer = df.write.options(
            **CSV_FORMAT, quoteAll=True, maxRecordsPerFile=rows_per_file
        )
        (writer.partitionBy(split_by) if split_by else writer).csv(
            self.log.locate(folder)
        )
        self.log.commit(
            prev_commit,
            [folder],
            header=[name for name in df.columns if name != split_by],
        )
        return self

    def folder(self) -> str:
        """Return the directory of the current report version."""
        return self.log.locate(self.log.current()["folders"][0])

    def files(self, partition_dir: str = "") -> list[str]:
        """List the files of the report, or of its `partition_dir`, in row order."""
        folder = f"{self.log.current()['folders'][0]}/{partition_dir}".rstrip("/")
        return [
            self.log.locate(f"{folder}/{name}")
            for name in sorted(self.log.names(folder), key=_file_sort_key)
        ]

    def read(self) -> DataFrame:
        """Read the published report as string columns, replacing nulls with empty strings."""
        schema = ", ".join(f"`{name}` string" for name in self.log.current()["header"])
        reader = self.spark.read.schema(schema).options(
            **CSV_FORMAT, multiLine=True, lineSep="\n"
        )
        return reader.csv(self.folder()).fillna("")


def _file_sort_key(name: str) -> tuple[int, int]:
    """Parse Spark's task and file counters as integers, since file 1000 sorts before 101 lexicographically."""
    task_index, file_index = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()
    return int(task_index), int(file_index)
