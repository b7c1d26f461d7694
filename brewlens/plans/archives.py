"""Raw export archives: what they hold, and the review table inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.session import WorkArea, work_area
from brewlens.sources.archives import ArchiveIngest, Unpacked, column_types, list_archive_files, list_members, typed_table
from brewlens.sources.tables import read_archives


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regular-file member of every archive with its size, flagging the data member."""
    return list_members(read_archives(spark, data_dir))


def ingest_review_archives(
    spark: SparkSession, data_dir: str, work: WorkArea | None = None, root: str | None = None
) -> DataFrame:
    """Parse the review CSV of every archive into one typed review table.

    With ``root`` the ingestion adds to the table kept there and skips the
    archives it already holds; without it, a fresh folder in the shared area
    is used.  Malformed records go to the quarantine kept beside the table.
    """
    work = work_area(spark, work)
    ingest = ArchiveIngest(spark, root or work.fresh("archive-ingest"))
    ingest.run(read_archives(spark, data_dir), work)
    return ingest.reviews()


def archive_quarantine(
    spark: SparkSession, data_dir: str, work: WorkArea | None = None, root: str | None = None
) -> DataFrame:
    """The malformed CSV records of every archive: archive_id and the record's raw text."""
    work = work_area(spark, work)
    ingest = ArchiveIngest(spark, root or work.fresh("archive-ingest"))
    ingest.run(read_archives(spark, data_dir), work)
    return ingest.quarantine()


def load_archives_inferred(
    spark: SparkSession, data_dir: str, work: WorkArea | None = None, root: str | None = None
) -> DataFrame:
    """Load the CSV of every archive by its header alone, and report the columns found.

    The types follow from all values.  The records are written as one table, with
    archive_id, to ``root`` or a fresh folder of the shared area.
    """
    work = work_area(spark, work)
    rows = work.materialize(Unpacked(read_archives(spark, data_dir), work=work).fields(), "archive-records")
    types = work.materialize(column_types(rows), "archive-columns")
    typed_table(rows, types).write.mode("errorifexists").parquet(root or work.fresh("archive-table"))
    return types


def load_archive_folder(spark: SparkSession, folder: str, work: WorkArea | None = None, root: str | None = None) -> DataFrame:
    """Load the archives that lie as files in ``folder``, of any size, and log what each file gave.

    With ``root``, a rerun loads only the files not loaded yet; the log always covers
    the whole folder.  Files that are no whole gzip-compressed tar archive give nothing.
    """
    work = work_area(spark, work)
    ingest = ArchiveIngest(spark, root or work.fresh("folder-ingest"), "file_name", "string")
    files = work.materialize(list_archive_files(spark, folder), "archive-files")
    ingest.run(files, work)
    loaded = ingest.ledger().select("file_name", F.lit(True).alias("loaded"))
    for rows, name in ((ingest.reviews(), "n_reviews"), (ingest.quarantine(), "n_malformed")):
        loaded = loaded.join(rows.groupBy("file_name").agg(F.count("*").alias(name)), "file_name", "left")
    return files.join(loaded, "file_name", "left").select(
        "file_name", "file_bytes",
        *(F.when(F.col("loaded"), F.coalesce(n, F.lit(0))).alias(n) for n in ("n_reviews", "n_malformed")),
        F.coalesce("loaded", F.lit(False)).alias("complete"),
    )
