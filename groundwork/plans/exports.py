"""Daily CSV export of the four base tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.schemas import BASE_TABLES, landing_schema
from groundwork.session import fresh_subdir
from groundwork.sources.csv_files import CSV_READ_OPTIONS, export_csv
from groundwork.sources.tables import read_table

# The batch exported by the scheduled job: the day and the batch time of day.
EXPORT_DAY = dt.date(2024, 3, 15)
BATCH_TIME = dt.time(23, 0, 0)


def batch_label(ts: dt.datetime) -> str:
    """Batch time as used in landing file names: ``yyyy-MM-dd_HH-mm-ss``."""
    return ts.strftime("%Y-%m-%d_%H-%M-%S")


def export_batch(spark: SparkSession, tables: dict[str, DataFrame], root: str, day: dt.date,
                 batch_time: dt.time = BATCH_TIME) -> DataFrame:
    """Write each table's rows whose ``update_at`` falls on ``day`` as one headered
    CSV output ``<root>/<table>_<batch>.csv`` (a folder of part files).

    Returns table_name, path and row_count, the records read back from the
    written output with the table's landing types.
    """
    label = batch_label(dt.datetime.combine(day, batch_time))
    out = []
    for t, df in tables.items():
        cols = [f.name for f in landing_schema(t).fields]
        rows = df.where(F.to_date("update_at") == F.lit(day)).select(*cols)
        path = f"{root.rstrip('/')}/{t}_{label}.csv"
        export_csv(rows, path)
        out.append((t, path, read_export(spark, path, t).count()))
    return spark.createDataFrame(out, "table_name string, path string, row_count bigint")


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an exported batch back with the table's landing types."""
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    options["mode"] = "FAILFAST"
    return spark.read.schema(landing_schema(table)).options(**options).csv(path)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the 2024-03-15 batch of the four landing tables."""
    tables = {t: read_table(spark, tables_dir, t) for t in BASE_TABLES}
    return export_batch(spark, tables, fresh_subdir(spark, "export"), EXPORT_DAY)
