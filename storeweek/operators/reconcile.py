"""Checks that a load is complete and that no file is loaded twice under two names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.functions import total_markdown
from storeweek.schemas import FEATURE_FIELDS, SALES_FIELDS
from storeweek.session import scratch_root
from storeweek.sources.warehouse import write_dataset

AMOUNTS = {"sales": (SALES_FIELDS, lambda: F.coalesce(F.col("weekly_sales"), F.lit(0))), "features": (FEATURE_FIELDS, total_markdown)}


def reconcile_load(feed: str, typed_lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed lines against stored rows of the ``sales`` or ``features`` feed, per week.

    ``typed_lines`` are all landed lines, ``stored`` is the clean table read back. A week found on one side only still gives a row, and so
    do lines without a readable date. After a sound load every row has ``n_lines = n_copies + n_rows``
    and, as copies are landed but not stored, ``landed_amount`` differs from ``stored_amount`` by the copies alone.
    """
    fields, amount = AMOUNTS[feed]
    count, none = F.count("*"), F.lit(0).cast("bigint")
    # Equal lines are counted first, so a week's copies never travel one by one.
    distinct = typed_lines.groupBy(*fields).agg(count.alias("n"))
    landed = distinct.groupBy("date").agg(F.sum("n").alias("lines"), count.alias("different"), F.sum(amount() * F.col("n")).alias("landed"))
    kept = stored.groupBy("date").agg(count.alias("rows"), F.sum(amount()).alias("stored"))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(32,2)")
    both = landed.withColumns({"rows": none, "stored": F.lit(0)}).unionByName(kept.withColumns({"lines": none, "different": none, "landed": F.lit(0)}))
    return both.groupBy("date").agg(F.sum("lines").alias("n_lines"), F.sum("different").alias("n_different"), F.sum("rows").alias("n_rows"), money("landed").alias("landed_amount"), money("stored").alias("stored_amount")).select(
        F.lit(feed).alias("feed"), "date", "n_lines", (F.col("n_lines") - F.col("n_different")).alias("n_copies"), "n_rows", "landed_amount", "stored_amount"
    )


def resent_files(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Files of landed ``lines`` whose content an earlier file already delivered.

    A file's content is the set of its lines, as landed; the order of lines and repeated ones don't matter, and null and empty
    fields are the same. Of files with equal content the first to arrive is the original, then the one with the smallest path.

    Returns ``file_path``, ``original_path``, ``n_lines`` and ``days_later`` for every other file. Files are first
    matched by the number of their lines and two sums of line hashes, however large they are. The
    lines of matching files are then compared themselves; a pair that differs is not listed. The matches are stored under the
    session's checkpoint folder, so that this comparison moves the lines of these files only.
    """
    text = [F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in fields]
    landed = lines.select("file_path", "arrived_at", *text)
    distinct = landed.groupBy("file_path", *fields).agg(F.count("*").alias("n"), F.min("arrived_at").alias("arrived_at"))
    hashes = [F.sum(F.xxhash64(*fields, F.lit(seed)).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    files = distinct.groupBy("file_path").agg(F.count("*").alias("n_different"), *hashes, F.sum("n").alias("n_lines"), F.min("arrived_at").alias("arrived_at"))
    alike = Window.partitionBy("n_different", "sum1", "sum2").orderBy("arrived_at", "file_path")
    first = F.first(F.struct("file_path", "arrived_at")).over(alike)
    matches = files.withColumn("original", first).where("file_path != original.file_path").select(
        "file_path",
        F.col("original.file_path").alias("original_path"),
        "n_lines",
        F.floor((F.unix_micros("arrived_at") - F.unix_micros("original.arrived_at")) / F.lit(86_400_000_000)).cast("int").alias("days_later"),
        "n_different",
    )
    found = write_dataset(matches, scratch_root(lines.sparkSession, "alike-files"))
    own = landed.join(found.select("file_path", "original_path"), "file_path").select("file_path", F.col("original_path").alias("other"), *fields).distinct()
    originals = found.select(F.col("original_path").alias("file_path")).distinct()
    theirs = landed.join(originals, "file_path", "left_semi").select(F.col("file_path").alias("other"), *fields)
    shared = own.join(theirs, ["other", *fields], "left_semi").groupBy("file_path").agg(F.count("*").alias("n_shared"))
    return found.join(shared, "file_path").where("n_shared = n_different").drop("n_shared", "n_different")


def without_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of all files but those listed in ``files`` (``file_path``), such as the re-sent ones."""
    return lines.join(files.select("file_path"), "file_path", "left_anti").select(lines.columns)
