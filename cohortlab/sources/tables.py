"""Table readers, snapshots and sinks.

All readers take the folder that holds the tables as an argument. Floating NaN
is turned into SQL NULL on entry, so the rest of the package knows a single
missing marker.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cohortlab.sources.schemas import SATELLITE_TABLES, SCHEMAS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping column order."""
    cols: list[Column] = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
            changed = True
        else:
            cols.append(F.col(field.name))
    return df.select(*cols) if changed else df


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one known table with its declared schema; NaN becomes NULL."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return nan_to_null(df)


def stored_columns(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table with the columns and types that its files have, for checks of
    the delivery itself."""
    return spark.read.parquet(table_path(base_dir, name))


def read_optional(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Read an optional table; a missing file gives None, other errors raise."""
    try:
        df = read_table(spark, base_dir, name)
        df.schema  # resolves the path now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def load_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    """Lazy reads of a family of tables by name. A satellite without a file
    counts as empty, so that its columns exist and are NULL."""
    tables = {}
    for name in names:
        df = read_optional(spark, base_dir, name) if name in SATELLITE_TABLES else read_table(spark, base_dir, name)
        tables[name] = spark.createDataFrame([], SCHEMAS[name]) if df is None else df
    return tables


#: Cells that stand for a missing value in a delivered CSV file, exactly as written.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>")


def _line_options(spark: SparkSession, path: str) -> dict[str, object]:
    """How the reader finds the ends of records. A quoted cell that goes on in the next line leaves a line with an odd number
    of quotes; one with a lone carriage return would be cut there."""
    lines = spark.read.option("lineSep", "\n").text(path)
    broken = (F.regexp_count("value", F.lit('"')) % 2 == 1) | F.regexp_like("value", F.lit("\r(?s:.)"))
    if lines.filter(broken).isEmpty():
        return {"multiLine": False}
    header = lines.first()[0]
    return {"multiLine": True, "lineSep": "\r\n" if header.endswith("\r") else "\n"}


def _typed(cell: Column, dtype: T.DataType) -> Column:
    """A text cell as its column's type. Whole numbers may be written with a zero fraction, as in "34.0"."""
    return (F.regexp_replace(cell, r"\.0*$", "") if isinstance(dtype, T.LongType) else cell).cast(dtype)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    null_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read a headed CSV file, or a folder of files with the same header.

    Every column is read as text, so codes keep their leading zeros. A cell that is exactly one of ``null_tokens`` is NULL;
    all other text stays as it is, with its spaces, doubled quotes and line breaks. With a schema its columns are picked by
    header name, in any order, and cast to their types; a missing column or a value that does not fit its type raises.

    Files are split over tasks, unless a quoted cell holds a line break: then each file is read by one task, since only its
    beginning tells which quotes open a cell. Deliver large tables of that kind in several files."""
    options = {"header": True, "sep": sep, "quote": '"', "escape": '"', **_line_options(spark, path)}
    raw = spark.read.options(**options).csv(path)

    def cell(name: str) -> Column:
        return F.when(~F.col(f"`{name}`").isin(*null_tokens), F.col(f"`{name}`"))

    if schema is None:
        return raw.select(*[cell(c).alias(c) for c in raw.columns])
    return nan_to_null(raw.select(*[_typed(cell(f.name), f.dataType).alias(f.name) for f in schema.fields]))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir``, else the session's
    checkpoint folder, else the warehouse folder, unless that is a local
    folder of one machine in a cluster. Jobs never pick a machine-local
    temporary folder themselves.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return posixpath.dirname(ckpt.rstrip("/"))
    # The warehouse folder is the other location a cluster names for shared
    # table data.
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse and (spark.sparkContext.master.startswith("local") or not warehouse.startswith("file:")):
        return warehouse.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
    )


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable output folder for a named job inside the shared folder."""
    return posixpath.join(shared_dir(spark), "cohortlab", *parts)


def input_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """An output folder for what was made from one input folder."""
    tag = hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, "inputs", tag, *parts)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared work area and read it back:
    later steps neither plan nor compute what led to it, and need none of the
    executors that made it."""
    return write_snapshot(df, job_dir(df.sparkSession, "work", f"{name}-{uuid.uuid4().hex}"))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet (replacing earlier output) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_predictions_csv(df: DataFrame, path: str, key: str = "primary_key", value: str = "target") -> None:
    """Write (key, prediction) as headed CSV files without an index column."""
    df.select(key, value).write.mode("overwrite").option("header", True).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
