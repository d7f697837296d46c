"""File streams over a landing folder.

Each call runs one ``availableNow`` trigger: it processes every file that
arrived since the last committed batch and stops. Progress lives in the
checkpoint, so calling again after a crash or a stop resumes exactly there.
Sinks are exactly-once: the Parquet file sink commits through its own log,
and ``foreachBatch`` writers overwrite a folder named by the batch id, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from groundwork.operators.versions import conform, dedup_groups, expand_groups, merge_groups
from groundwork.functions.dates import ntz_micros
from groundwork.schemas import KEYS, landing_schema
from groundwork.sources.csv_files import CSV_READ_OPTIONS, relative_path

# Options of the strict streaming CSV reader: a malformed record stops the stream.
STREAM_CSV_OPTIONS = {k: v for k, v in CSV_READ_OPTIONS.items()
                      if k not in ("mode", "columnNameOfCorruptRecord")} | {"mode": "FAILFAST"}


def landing_stream(spark: SparkSession, folder: str, table: str, archive_dir: str | None = None,
                   files_glob: str = "*.csv", subfolders: str = "") -> DataFrame:
    """Stream the landing CSV files of ``table`` dropped into ``folder``.

    ``subfolders`` is a glob below ``folder`` (for example ``*/*`` for
    ``<zone>/<agent>/``). Adds ``source_file`` (the path relative to
    ``folder``), ``file_name`` and ``landed_at`` (the file's modification time,
    i.e. its arrival, in the session time zone). With ``archive_dir`` Spark
    moves each file there after its batch is committed; it does so when the
    next batch commits, so the newest batch's files stay until a later run.
    """
    reader = spark.readStream.schema(landing_schema(table)).options(**STREAM_CSV_OPTIONS)
    # Spark would skip files that are older than the newest one by more than a week.
    reader = reader.option("pathGlobFilter", files_glob).option("maxFileAge", "36500d")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    path = f"{folder.rstrip('/')}/{subfolders}" if subfolders else folder
    return reader.csv(path).select(
        "*", relative_path(folder).alias("source_file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def append_new_files(spark: SparkSession, folder: str, table: str, target: str, checkpoint: str,
                     archive_dir: str | None = None, keep_source_file: bool = False) -> None:
    """Append the stored form of every newly landed file's rows to the Parquet table ``target``."""
    stream = landing_stream(spark, folder, table, archive_dir)
    if keep_source_file:
        stored = conform(stream.drop("source_file").withColumnRenamed("file_name", "source_file"),
                         table, extra=["source_file"])
    else:
        stored = conform(stream, table)
    _run(stored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start(target))


def append_new_landing_batches(spark: SparkSession, folder: str, table: str, raw_root: str,
                               stats_root: str, run_label: str, checkpoint: str,
                               archive_dir: str | None = None, subfolders: str = "") -> None:
    """Append newly landed files of ``table`` to the raw table ``raw_root``.

    Rows keep their landing form plus ``source_file`` (path relative to
    ``folder``). Each micro-batch overwrites its own partition
    ``load=s<batch id>``, so a batch replayed after a failure replaces itself,
    and records its row and file counts, tagged with ``run_label``, under
    ``stats_root``. Only files whose name contains the table name are read, and
    files that any other load brought into the raw table are left out.
    """
    stream = landing_stream(spark, folder, table, archive_dir, files_glob=f"*{table}*.csv",
                            subfolders=subfolders)
    cols = [f.name for f in landing_schema(table).fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        label = f"s{batch_id:09d}"
        target = f"{raw_root}/load={label}"
        try:
            other = batch.sparkSession.read.parquet(raw_root).where(F.col("load") != label)
            batch = batch.join(other.select("source_file").distinct(), "source_file", "left_anti").select(batch.columns)
        except AnalysisException:
            pass  # the raw table has no rows yet
        batch.write.mode("overwrite").parquet(target)
        written = batch.sparkSession.read.parquet(target)
        stats = written.agg(F.count(F.lit(1)).alias("rows_loaded"),
                            F.count_distinct("source_file").alias("files_loaded"))
        stats.select(F.lit(run_label).alias("run_label"), "rows_loaded", "files_loaded").write.mode(
            "overwrite").parquet(f"{stats_root}/load={label}")

    _run(stream.select(*cols, "source_file").writeStream.foreachBatch(write)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id}")
    return write


def run_update_stream(aggregated: DataFrame, target: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode; each trigger's changed groups
    are written to ``<target>/batch=<id>``."""
    _run(aggregated.writeStream.outputMode("update").foreachBatch(_batch_writer(target))
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def dedup_stream(spark: SparkSession, folder: str, table: str, target: str, checkpoint: str) -> None:
    """Maintain the latest version of every key of ``table`` while files stream in.

    A streaming aggregation with per-key state (``min`` over the version
    order, as in batch dedup); an older version arriving late never replaces a
    newer one. Changed keys are written per trigger.
    """
    stream = landing_stream(spark, folder, table)
    stored = conform(stream, table)
    run_update_stream(dedup_groups(stored, KEYS[table]), target, checkpoint)


def read_dedup_result(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The current deduplicated table from the changes written by :func:`dedup_stream`."""
    from groundwork.schemas import stored_columns
    return expand_groups(merge_groups(spark.read.parquet(target).drop("_batch", "batch"),
                                      cumulative_counts=True), stored_columns(table), KEYS[table])


def daily_totals_stream(spark: SparkSession, folder: str, target: str, checkpoint: str) -> None:
    """Running count of landed activity lines and their whole-number cost per activity day.

    No watermark: a row dated months back still updates its day when it lands.
    The state is one row per day.
    """
    stream = landing_stream(spark, folder, "activities")
    stored = conform(stream, "activities")
    totals = (stored.where(F.col("activity_date").isNotNull())
                    .groupBy(F.to_date("activity_date").alias("activity_day"))
                    .agg(F.count(F.lit(1)).cast("bigint").alias("landed_rows"),
                         F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,0)").alias("cost_sum")))
    run_update_stream(totals, target, checkpoint)


def read_latest_groups(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """Latest emitted row of each group from an update-mode change folder."""
    changes = spark.read.parquet(target).drop("batch")
    values = [c for c in changes.columns if c not in keys and c != "_batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def late_file_alerts_stream(spark: SparkSession, folder: str, table: str, target: str,
                            checkpoint: str, max_delay_hours: int = 24, subfolders: str = "") -> None:
    """Flag each file of ``table`` that landed more than ``max_delay_hours`` after
    the batch time in its name; each file is reported once (the set of files
    seen is the streaming state)."""
    stream = landing_stream(spark, folder, table, subfolders=subfolders).select("source_file", "landed_at")
    stamp = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv$", 1)
    batch_time = F.to_timestamp_ntz(stamp, F.lit("yyyy-MM-dd_HH-mm-ss"))
    files = stream.dropDuplicates(["source_file"]).select(
        "source_file", F.lit(table).alias("table_name"), batch_time.alias("batch_time"), "landed_at")
    late = files.where(F.col("landed_at") > F.col("batch_time") + F.expr(f"INTERVAL {max_delay_hours} HOURS"))
    alerts = late.withColumn("delay_minutes", F.floor(
        (ntz_micros("landed_at") - ntz_micros("batch_time")) / 60_000_000).cast("bigint"))
    _run(alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start(target))
