"""Catalog CSV exports: a folder of quoted CSV files, one header line each, read by position.

Every column is read as text with a declared schema, never inferred, and cast later by the
cleaning step. Fields are quoted with inner quotes doubled (``escape='"'``); an empty
unquoted field reads as null. Only the first line of each file is skipped as its header;
repeated header lines further down are ordinary rows that the cleaning step drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.schemas import CATALOG_TEXT_SCHEMA

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "enforceSchema": "true"}


def read_catalog_csv(spark: SparkSession, folder: str, with_file_name: bool = True,
                     multi_line: bool = False) -> DataFrame:
    """All CSV files in ``folder`` as the 22 catalog text columns, plus the file's base name.

    Line-based parsing keeps large files splittable across tasks; ``multi_line`` reads
    quoted line breaks at the cost of one task per file.
    """
    reader = spark.read.schema(CATALOG_TEXT_SCHEMA).options(**CSV_OPTIONS)
    df = reader.option("multiLine", str(multi_line).lower()).csv(folder)
    if with_file_name:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def register_catalog_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Register ``folder`` as the external table ``name`` and return the table read by name.

    Re-registering replaces only the catalog entry of an external table; the files stay
    where they are. A managed table of that name is refused rather than dropped.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType.upper() != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; register the folder under another name")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="csv", schema=CATALOG_TEXT_SCHEMA,
                              **CSV_OPTIONS)
    return spark.table(name)
