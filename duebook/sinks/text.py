"""Read and write small text files on any file system that Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from duebook.session import get_file_system, hadoop_path


def read_text(spark: SparkSession, path: str) -> str:
    stream = get_file_system(spark, path).open(hadoop_path(spark, path))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a temporary file and rename it over `path`, so readers never see a partial write."""
    fs = get_file_system(spark, path)
    temp_path = hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path(spark, path), options
    )
