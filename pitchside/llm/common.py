"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.session import new_work_dir

#: ASCII white space, the only characters that separate words or count as blank here.
BLANK = b" \t\n\r\x0b\x0c"
_BLANK_RUN = re.compile(rb"[\x09-\x0d ]")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts the lineage: later jobs read the files, whichever executor wrote them.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_places(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column for the file and line that a row was read from, which no other row has, and its name.

    Rows that don't come from Parquet files are written to some first.
    """
    name = "_place"
    while name in docs.columns:
        name += "_"
    for rows in (lambda: docs, lambda: written(docs, "rows")):
        try:
            placed = rows()
            source = placed.metadataColumn("_metadata")
            return placed.withColumn(name, F.struct(source["file_path"].alias("file"), source["row_index"].alias("row"))), name
        except AnalysisException as error:
            reason = error
    raise reason


def without_places(placed: DataFrame, name: str, places: DataFrame) -> DataFrame:
    """The rows of ``placed`` whose place is not in ``places``, a frame with one column.

    The places are written first: Spark then knows their size, and sends them to the texts if they are few.
    """
    return placed.join(written(places.toDF(name).distinct(), "places"), name, "left_anti")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task holds beside its input stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    """Texts of a string column as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def blocks_of_words(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut a text at white space into blocks of about ``size`` bytes; no word is split."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            found = _BLANK_RUN.search(text, end)
            end = found.start() if found else len(text)
        yield text[start:end]
        start = end
