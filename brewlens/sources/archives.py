"""Raw export archives: list their members and load the review CSV inside.

An archive is a gzip-compressed tar, either in a table cell or a file in a
folder.  Its stream cannot be split, so one task unpacks one archive, a piece at
a time, and writes the data member as a text file to the shared folder.  Spark's
CSV reader takes it from there, whatever order an archive's header has.

Ingestion keeps a ledger of the archives it has finished.  An archive's rows
become part of the table only when its ledger entry is written after them,
so a run that stops half way leaves nothing behind that a rerun would
repeat, and a rerun skips the archives already done.
"""

from __future__ import annotations

import codecs
import gzip
import io
import tarfile
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.operators.ordering import with_positions
from brewlens.schema import CSV_COLUMNS, DATA_MEMBER
from brewlens.session import WorkArea, work_area

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("is_data", T.BooleanType()),
    ]
)

# Types of the CSV fields; review_time is Unix seconds.  The others are text.
WHOLE_COLUMNS = ["brewery_id", "review_time", "beer_beerid"]
DECIMAL_COLUMNS = ["review_overall", "review_aroma", "review_appearance", "review_palate", "review_taste", "beer_abv"]
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Spark reads decimals strictly, but takes texts such as 5d as doubles.
READ_AS = dict.fromkeys(WHOLE_COLUMNS, "bigint") | dict.fromkeys(DECIMAL_COLUMNS, "decimal(38,18)")

MALFORMED = "malformed"
CSV_OPTIONS = {
    "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True,
    "nullValue": "NA", "emptyValue": "NA", "columnNameOfCorruptRecord": MALFORMED, "columnPruning": False,
}

#: Ways in which a file shows that it is no whole gzip-compressed tar archive.
BROKEN = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError)
LINES_PER_BATCH = 5000


@contextmanager
def opened(content: bytes | None, uri: str | None) -> Iterator[BinaryIO]:
    """The bytes of an archive that lies in a cell or at ``uri``, of which one piece is held at a time."""
    if uri is None:
        yield io.BytesIO(content or b"")
    else:
        system, path = fs.FileSystem.from_uri(quote(uri, safe=punctuation))
        with system.open_input_stream(path, compression=None) as stream:
            yield stream


def data_lines(stream: BinaryIO) -> Iterator[str]:
    """The lines of the first data member; reads the archive to its end and raises one of BROKEN if it is cut."""
    with gzip.GzipFile(fileobj=stream) as plain:
        with tarfile.open(fileobj=plain, mode="r|") as tar:
            found = False
            for member in tar:
                if member.isfile() and member.name == DATA_MEMBER and not found:
                    found = True
                    lines = codecs.iterdecode(tar.extractfile(member), "utf-8-sig", errors="replace")
                    yield from (line for line in lines if line)
        while plain.read(1 << 20):
            pass


def _surveys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, content, uri in zip(*batch.columns):
            with opened(content.as_py(), uri.as_py()) as stream:
                header, complete = None, True
                try:
                    for line in data_lines(stream):
                        header = header or line.strip()
                except BROKEN:
                    complete = False
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.as_py()], key.type), pa.array([header], pa.string()), pa.array([complete])], ["key", "header", "complete"]
            )


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, uri in zip(*batch.columns):
            with opened(content.as_py(), uri.as_py()) as stream:
                for lines in batched(data_lines(stream), LINES_PER_BATCH):
                    yield pa.RecordBatch.from_arrays([pa.array([line.removesuffix("\n") for line in lines], pa.string())], ["value"])


def _member_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
                for m in tar.getmembers():
                    if m.isfile():
                        out.append((int(archive_id), m.name, int(m.size), m.name == DATA_MEMBER))
        yield pd.DataFrame(out, columns=[f.name for f in MEMBER_SCHEMA.fields])


def list_members(archives: DataFrame) -> DataFrame:
    """One row per regular-file member of every archive, with its size and data flag."""
    return archives.select("archive_id", "content").mapInPandas(_member_rows, MEMBER_SCHEMA)


def file_system(spark: SparkSession, location: str):
    """The Hadoop path of ``location`` and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, file_bytes, uri) of the files in a folder, empty ones included; their content is not read."""
    path, system = file_system(spark, folder)
    files = [(f.getPath().getName(), f.getLen(), f.getPath().toUri().toString()) for f in system.listStatus(path) if f.isFile()]
    return spark.createDataFrame(files, "file_name string, file_bytes bigint, uri string")


@dataclass
class Exports:
    """Unpacked CSV files with the same header: the column names, the folder, and each archive's place in it."""

    names: list[str]
    folder: str
    places: DataFrame


class Unpacked:
    """The data members of ``archives``, which have ``key`` and either content or uri.

    ``complete`` tells which archives could be read to their end; only these are
    unpacked.  Fields may be double-quoted; inside quotes, commas and line ends are
    data and a doubled quote is one quote.  Spaces around fields are dropped, those
    inside quotes stay.  ``NA`` and empty fields are null, quoted or not.
    """

    def __init__(self, archives: DataFrame, key: str = "archive_id", work: WorkArea | None = None):
        self.spark, self.key = archives.sparkSession, key
        work = work_area(self.spark, work)
        given = {c: F.col(c) if c in archives.columns else F.lit(None).cast(t).alias(c) for c, t in (("content", "binary"), ("uri", "string"))}
        sources = archives.select(F.col(key).alias("key"), *given.values())
        kind = sources.schema["key"].dataType.simpleString()
        # Many archives may lie in one file of the table; spread out, they are not read one after another.
        spread = sources.repartition(max(1, archives.count()), "key")
        surveyed = work.materialize(spread.mapInArrow(_surveys, f"key {kind}, header string, complete boolean"), "archive-survey")
        self.complete = surveyed.select(F.col("key").alias(key), "complete")
        placed = with_positions(surveyed.where("header is not null and complete"), [F.col("key")], "place", ["header"], work)
        placed = work.materialize(placed.select("key", "header", (F.col("place") - 1).cast("int").alias("place")), "archive-places")
        self.exports = []
        for header, n in placed.groupBy("header").agg(F.max("place") + 1).collect():  # few: one row a column order
            folder, places = work.fresh("archive-texts"), placed.where(F.col("header") == header).drop("header")
            texts = sources.join(places, "key").repartitionById(n, "place").select("content", "uri")
            texts.mapInArrow(_line_batches, "value string").write.text(folder)
            names = list(self.spark.read.options(**CSV_OPTIONS | {"nullValue": "", "emptyValue": ""}).csv(folder).first() or [])
            self.exports.append(Exports([name or "" for name in names], folder, places))

    def records(self, export: Exports, kinds: list[str]) -> DataFrame:
        """The records as columns c0, c1, ... of ``kinds``; ``malformed`` has the text of those that do not fit."""
        schema = ", ".join([*(f"c{i} {kind}" for i, kind in enumerate(kinds)), f"{MALFORMED} string"])
        rows = self.spark.read.schema(schema).options(**CSV_OPTIONS, header=True).csv(export.folder)
        place = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
        placed = rows.select("*", place.alias("place")).join(export.places, "place")
        return placed.drop("place").withColumnRenamed("key", self.key)

    def reviews(self) -> DataFrame:
        """Typed reviews, with ``raw_record`` holding the text of malformed records.

        A record is malformed if it has not exactly the 13 columns of the export, in
        any order, or if a number does not parse.
        """
        parts = []
        for export in self.exports:
            if sorted(export.names) == sorted(CSV_COLUMNS):
                rows = self.records(export, [READ_AS.get(name, "string") for name in export.names])
                values = {name: F.col(f"c{i}") for i, name in enumerate(export.names)}
                raw = F.col(MALFORMED)
            else:
                rows, values = self.records(export, ["string"]), dict.fromkeys(CSV_COLUMNS, F.lit(None))
                raw = F.coalesce(MALFORMED, "c0", F.lit(""))
            typed = [typed_value(values[name], name).alias(name) for name in CSV_COLUMNS]
            parts.append(rows.select(self.key, *typed, raw.alias("raw_record")))
        kind = self.complete.schema[self.key].dataType.simpleString()
        none = self.spark.createDataFrame([], f"{self.key} {kind}, {REVIEW_FIELDS}, raw_record string")
        return reduce(DataFrame.unionByName, parts, none)

    def fields(self) -> DataFrame:
        """(key, position, fields): the well-formed records as maps from column name to text.

        Position 0 is a header, whose values are null.  Of two columns with the same
        name, the first is the one that counts.
        """
        kind = self.complete.schema[self.key].dataType.simpleString()
        rows = [self.spark.createDataFrame([], f"{self.key} {kind}, position int, fields map<string,string>")]
        for export in self.exports:
            first = {name: i for i, name in reversed(list(enumerate(export.names)))}
            found = self.records(export, ["string"] * len(export.names)).where(F.col(MALFORMED).isNull())
            pairs = F.map_from_arrays(F.array(*map(F.lit, first)), F.array(*(F.col(f"c{i}") for i in first.values())))
            rows.append(found.select(self.key, F.lit(1).alias("position"), pairs.alias("fields")))
            header = self.spark.createDataFrame([(None, 0, dict.fromkeys(first))], rows[0].schema)
            rows.append(header)
        return reduce(DataFrame.unionByName, rows)


def typed_value(value: Column, name: str) -> Column:
    if name == "review_time":
        return F.timestamp_seconds(value.cast("bigint"))
    return value.cast("bigint" if name in WHOLE_COLUMNS else "double" if name in DECIMAL_COLUMNS else "string")


REVIEW_TYPES = dict.fromkeys(WHOLE_COLUMNS, "bigint") | dict.fromkeys(DECIMAL_COLUMNS, "double") | {"review_time": "timestamp"}
REVIEW_FIELDS = ", ".join(f"{c} {REVIEW_TYPES.get(c, 'string')}" for c in CSV_COLUMNS)


def whole_number(text: Column) -> Column:
    """The text as a bigint, null if it is anything else."""
    return F.when(text.rlike(WHOLE), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """The text as a double, null if it is anything but a decimal number."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def column_types(rows: DataFrame) -> DataFrame:
    """Per column name of the headers: the type that fits all its values, and how many are there or null."""
    cells = rows.where(F.col("fields").isNotNull()).select("position", F.explode("fields").alias("column_name", "value"))
    value, in_record = F.col("value"), F.col("position") > 0
    return cells.groupBy("column_name").agg(
        F.when(F.bool_and(F.when(value.isNotNull(), whole_number(value).isNotNull())), "bigint")
        .when(F.bool_and(F.when(value.isNotNull(), decimal_number(value).isNotNull())), "double")
        .otherwise("string").alias("data_type"),
        F.count("value").alias("n_values"),
        F.count_if(in_record & value.isNull()).alias("n_nulls"),
    )


def typed_table(rows: DataFrame, types: DataFrame) -> DataFrame:
    """The well-formed records as one table with the columns and types found by ``column_types``.

    Table columns ignore case, so a name already taken gets an underscore.
    """
    taken, columns = {"archive_id"}, []
    for name, kind in types.select("column_name", "data_type").orderBy("column_name").collect():  # one row a column
        alias = name or "_"
        while alias.lower() in taken:
            alias += "_"
        taken.add(alias.lower())
        columns.append(F.col("fields")[name].cast(kind).alias(alias))
    return rows.where((F.col("position") > 0) & F.col("fields").isNotNull()).select("archive_id", *columns)


class ArchiveIngest:
    """Ingest archives into a review table under ``root``, each archive once.

    Layout: ``reviews/run=<run>`` and ``quarantine/run=<run>`` (good and malformed
    records), ``parsed/run=<run>`` (the one parse both are taken from) and
    ``ledger/run=<run>`` (the archive ids the run finished, written last).
    Rows count only if the ledger names their run.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "archive_id", key_type: str = "bigint"):
        self.spark, self.key = spark, key
        self.root = root.rstrip("/")
        self.key_field = f"{key} {key_type}"

    def _read(self, table: str, fields: str) -> DataFrame:
        path, system = file_system(self.spark, f"{self.root}/{table}")
        schema = f"{self.key_field}, {fields}run string"
        if not system.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")

    def ledger(self) -> DataFrame:
        return self._read("ledger", "")

    def _finished(self, table: str, fields: str) -> DataFrame:
        return self._read(table, fields).join(self.ledger().select("run").distinct(), "run", "left_semi").drop("run")

    def reviews(self) -> DataFrame:
        return self._finished("reviews", f"{REVIEW_FIELDS}, ")

    def quarantine(self) -> DataFrame:
        """Malformed records: the archive and the record's raw text."""
        return self._finished("quarantine", "raw_record string, ")

    def run(self, archives: DataFrame, work: WorkArea | None = None) -> str:
        """Ingest the archives not yet in the ledger; return the run name.

        Archives that cannot be read to their end are left out and stay out of the ledger.
        """
        todo = archives.join(self.ledger().select(self.key), self.key, "left_anti")
        run = uuid.uuid4().hex[:12]
        unpacked = Unpacked(todo, self.key, work)
        unpacked.reviews().write.mode("errorifexists").parquet(f"{self.root}/parsed/run={run}")
        parsed = self.spark.read.parquet(f"{self.root}/parsed/run={run}")
        good = parsed.where(F.col("raw_record").isNull()).drop("raw_record")
        good.write.mode("errorifexists").parquet(f"{self.root}/reviews/run={run}")
        bad = parsed.where(F.col("raw_record").isNotNull()).select(self.key, "raw_record")
        bad.write.mode("errorifexists").parquet(f"{self.root}/quarantine/run={run}")
        done = unpacked.complete.where("complete").select(self.key)
        done.write.mode("errorifexists").parquet(f"{self.root}/ledger/run={run}")
        return run
