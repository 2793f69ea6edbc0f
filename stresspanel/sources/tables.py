"""Scans of the raw input tables.

Every scan declares the columns it needs so that Parquet reads only those
columns (``ReadSchema`` in the plan); later filters are pushed to the scan by
Catalyst.  Raw text columns are kept as text: parsing and cleaning happen in
``stresspanel.functions`` with explicit rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("STNAME", T.StringType()),
    T.StructField("YEAR", T.StringType()),
    T.StructField("ASSET", T.DoubleType()),
    T.StructField("NETINC", T.DoubleType()),
    T.StructField("DEP", T.DoubleType()),
    T.StructField("BANKS", T.DoubleType()),
    T.StructField("NIM", T.DoubleType()),
    T.StructField("EQ", T.DoubleType()),
    T.StructField("LNLSNET", T.DoubleType()),
])

HEADLINES_SCHEMA = T.StructType([
    T.StructField("headline_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("stock", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LABELLED_SCHEMA = T.StructType([
    T.StructField("phrase_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
])

CALL_REPORTS_SCHEMA = T.StructType([
    T.StructField("CERT", T.LongType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("STNAME", T.StringType()),
    T.StructField("YEAR", T.StringType()),
    T.StructField("ASSET", T.DoubleType()),
    T.StructField("NETINC", T.DoubleType()),
    T.StructField("DEP", T.DoubleType()),
    T.StructField("NIM", T.DoubleType()),
    T.StructField("FILED_AT", T.TimestampType()),
])

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

REGIONS_SCHEMA = T.StructType([
    T.StructField("NAME", T.StringType()),
    T.StructField("STUSPS", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("STNAME", T.StringType()),
    T.StructField("sector", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``, keeping ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def _typed(df: DataFrame, schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """Project to ``schema``: cast present columns, add absent optional ones as NULL."""
    cols = []
    present = set(df.columns)
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in optional:
            continue
        else:
            raise ValueError(f"input lacks required column {field.name!r}")
    return df.select(*cols)


def scan_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-by-year fundamentals; DEP, BANKS, NIM, EQ and LNLSNET are optional."""
    df = read_table(spark, data_dir, "state_summary")
    return _typed(df, STATE_SUMMARY_SCHEMA, optional=("DEP", "BANKS", "NIM", "EQ", "LNLSNET"))


def scan_headlines(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The headline feed, the largest input; ``columns`` limits what the scan reads."""
    df = read_table(spark, data_dir, "headlines")
    df = _typed(df, HEADLINES_SCHEMA)
    return spread_splits(df.select(*columns) if columns else df)


def spread_splits(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than there are cores.

    A Parquet row group cannot be split, so a big single-group file is read by
    one task and all per-row work would run there.  A round-robin repartition
    spreads its rows first; large tables of many files come as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def scan_labelled_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "labelled_phrases"), LABELLED_SCHEMA)


def scan_call_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "call_reports")
    return _typed(df, CALL_REPORTS_SCHEMA, optional=("DEP", "NIM"))


def scan_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region boundary table: NAME, STUSPS and a multipolygon in degrees."""
    return _typed(read_table(spark, data_dir, "regions"), REGIONS_SCHEMA)


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "listings"), LISTINGS_SCHEMA)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True,
             multiline: bool = False) -> DataFrame:
    """Header CSV scan.  Without a schema every column is read as text.

    ``multiline`` is opt-in because a multi-line CSV file cannot be split
    across tasks.
    """
    reader = spark.read.option("header", header).option("escape", '"').option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


# Stands for a quoted empty field while a CSV file is read, as the reader takes "" for null.
EMPTY_FIELD = "\x00empty"


def scan_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV with the columns of ``schema``, found by name in any order; columns that the file lacks are left out.

    Quoted fields may hold line breaks, ``""`` is empty text and an empty
    field null.  Values that their column's type can't hold are null.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("emptyValue", EMPTY_FIELD).csv(path)
    return raw.select(*[F.when(F.col(f.name) == EMPTY_FIELD, F.lit("")).otherwise(F.col(f.name)).try_cast(f.dataType).alias(f.name)
                        for f in schema.fields if f.name in raw.columns])


def import_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> str:
    """Store the study's CSV files as the tables that all jobs read, and return their folder ``out_dir``.

    ``state_summary.csv`` and ``headlines.csv`` have a header; ``labelled_phrases.csv``
    is label and text in windows-1252 without one, and its empty fields are
    empty text.  Each may be a folder of files, which are read in parallel.
    """
    scan_typed_csv(spark, f"{csv_dir}/state_summary.csv", STATE_SUMMARY_SCHEMA).write.parquet(table_path(out_dir, "state_summary"))
    scan_typed_csv(spark, f"{csv_dir}/headlines.csv", HEADLINES_SCHEMA).write.parquet(table_path(out_dir, "headlines"))
    phrases = scan_labelled_csv(spark, f"{csv_dir}/labelled_phrases.csv").fillna("")
    phrases.select(F.monotonically_increasing_id().alias("phrase_id"), "label", "text").write.parquet(table_path(out_dir, "labelled_phrases"))
    return out_dir


def scan_labelled_csv(spark: SparkSession, path: str, encoding: str = "cp1252") -> DataFrame:
    """Headerless ``label,text`` CSV in a legacy single-byte encoding.

    Spark rejects Windows code pages unless ``spark.sql.legacy.javaCharsets``
    is on; without it the file is read as ISO-8859-1 and the 0x80-0x9F range
    is mapped to the characters cp1252 puts there.
    """
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("text", T.StringType())])
    legacy = spark.conf.get("spark.sql.legacy.javaCharsets", "false") == "true"
    if encoding.lower() in ("cp1252", "windows-1252") and not legacy:
        df = spark.read.schema(schema).option("header", False).option("escape", '"').option("multiLine", True) \
            .option("encoding", "ISO-8859-1").csv(path)
        return df.select(F.translate("label", _C1_FROM, _C1_TO).alias("label"),
                         F.translate("text", _C1_FROM, _C1_TO).alias("text"))
    return spark.read.schema(schema).option("header", False).option("escape", '"').option("multiLine", True) \
        .option("encoding", encoding).csv(path)


# Characters that cp1252 assigns to the bytes 0x80-0x9F (the five unassigned
# bytes 0x81, 0x8D, 0x8F, 0x90 and 0x9D are left as they are).
_C1_FROM = "".join(chr(b) for b in (0x80, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x8B, 0x8C,
                                    0x8E, 0x91, 0x92, 0x93, 0x94, 0x95, 0x96, 0x97, 0x98, 0x99, 0x9A, 0x9B,
                                    0x9C, 0x9E, 0x9F))
_C1_TO = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
