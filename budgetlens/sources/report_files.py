"""Report files in CSV whose text encoding nobody wrote down."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from budgetlens.session import ship_package

# Tried in this order; the last one can read any file.
ENCODINGS = ["utf-8", "windows-1254", "iso-8859-1"]
ROWS_AT_ONCE = 10_000


def decoded(content: bytes) -> tuple[str, str]:
    """The text, without a byte order mark, and the first encoding that reads all of it without error."""
    for encoding in ENCODINGS:
        try:
            return content.decode(encoding).removeprefix("\ufeff"), encoding
        except UnicodeDecodeError:
            continue
    raise AssertionError("iso-8859-1 reads every byte")


def read_report_files(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Rows of all CSV files with a header in the folder ``path``, with the ``Encoding`` each was read in.

    ``columns`` are declared names and types; every file must have them, in any order, and may
    have more.  Texts keep their blanks, quotes and line breaks; an empty cell is an empty text,
    or null in a column of another type.  A task holds one file at a time, as a quoted line break
    can only be told from the start of its file.  Files are at most 2 GB, the most Spark reads whole.
    """
    ship_package(spark)
    schema = StructType.fromDDL(columns)
    names = [*schema.names, "Encoding"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for content in batch.column("content"):
                text, encoding = decoded(content.as_py())
                rows = csv.reader(io.StringIO(text, newline=""), strict=True)
                header = next(rows, schema.names)
                places = [header.index(name) for name in schema.names]
                done = []
                for row in filter(None, rows):
                    done.append((*map(row.__getitem__, places), encoding))
                    if len(done) == ROWS_AT_ONCE:
                        yield batch_of(done)
                        done = []
                yield batch_of(done)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(len(names))], names=names)

    def typed(field):
        text = F.col(field.name)
        return text if isinstance(field.dataType, StringType) else F.nullif(text, F.lit("")).cast(field.dataType).alias(field.name)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"`{name}` string" for name in names)).select(*map(typed, schema), "Encoding")
