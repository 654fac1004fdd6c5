"""The landing area: which objects are feed files, what landed, and gathering
the lines of the feed files into one columnar dataset.

The landing area is described by two tables: a listing of objects (``path``,
``size_bytes``, ``modified_at``, ``etag``) and the landed lines of the feed
files, each carrying its ``file_path``. Selecting files is a filter on the
listing; gathering their lines is a semi-join on the path, so same-named
files in different folders stay apart and files at any depth count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.schemas import SALES_FIELDS


def feed_files(listing: DataFrame, root: str = "", suffix: str = ".csv") -> DataFrame:
    """Listed objects under ``root`` whose key ends in ``suffix`` (case-sensitive).

    Partial uploads (``.csv.tmp``), archives (``.csv.gz``), manifests, exports
    and markers do not end in ``.csv`` and are skipped.
    """
    cond = F.col("path").endswith(suffix)
    if root:
        cond = cond & F.col("path").startswith(root)
    return listing.where(cond)


def gather_landed_lines(
    listing: DataFrame, lines: DataFrame, root: str = "landing/sales/", suffix: str = ".csv", fields=SALES_FIELDS
) -> DataFrame:
    """The lines of every feed file under ``root``: file_path, line_no and the
    text fields unchanged. Header-only files add no rows; repeated lines stay."""
    files = feed_files(listing, root, suffix).select(F.col("path").alias("file_path"))
    return lines.join(files, "file_path", "left_semi").select("file_path", "line_no", *fields)


def landing_manifest(listing: DataFrame, *line_tables: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Every listed CSV object with its size, time and number of landed lines
    (0 for header-only files). Line counts are aggregated before the join."""
    lines = reduce(DataFrame.unionByName, [t.select("file_path") for t in line_tables])
    counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    files = feed_files(listing, suffix=suffix).select("path", "size_bytes", "modified_at")
    return files.join(counts, files["path"] == counts["file_path"], "left").select(
        "path", "size_bytes", "modified_at", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )


def write_gathered(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write gathered lines as one Parquet dataset (an existing path is refused unless
    ``mode="overwrite"``)."""
    lines.write.mode(mode).parquet(path)


def ingest_landing_files(spark, root: str, target: str, fields=SALES_FIELDS, pattern: str = "*.csv") -> DataFrame:
    """Gather every CSV file under ``root`` (any depth, names matching ``pattern``)
    into one Parquet dataset at ``target``, keeping each line's source file, and
    return it read back."""
    from storeweek.sources.csv import scan_csv_raw

    write_gathered(scan_csv_raw(spark, root, fields, pattern=pattern), target)
    return spark.read.parquet(target)


def file_manifest(spark, root: str, fields=SALES_FIELDS, pattern: str = "*.csv") -> DataFrame:
    """Every file under ``root`` matching ``pattern`` with its size, modification
    time and number of data lines (0 for header-only files).

    The listing comes from the ``binaryFile`` source without its content column,
    so no file body is read for it; lines are counted by the CSV reader per file.
    """
    from storeweek.sources.csv import scan_csv_raw

    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    # The CSV reader gives paths with percent codes, the listing plain ones.
    plain = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    lines = scan_csv_raw(spark, root, fields, pattern=pattern).select(plain.alias("file_path"))
    counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    return listing.join(counts, listing["path"] == counts["file_path"], "left").select(
        "path", "size_bytes", "modified_at", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )
