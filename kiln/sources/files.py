"""File sources and sinks: delimited text, JSON lines, CSV with a header,
line files tagged by path, and consolidation of many small files."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def scan_delimited(spark: SparkSession, paths, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Unquoted delimited lines cast by position to ``schema``; an empty field
    reads as null. Files split across tasks like any text input."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


def schema_of_record(record_type) -> StructType:
    """Schema derived from a record type: a dataclass with ``str``, ``int``,
    ``bool`` or ``float`` fields, in field order."""
    from dataclasses import fields

    names = {"str": "string", "int": "int", "bool": "boolean", "float": "double"}
    parts = []
    for f in fields(record_type):
        t = f.type if isinstance(f.type, str) else f.type.__name__
        parts.append(f"{f.name} {names[t]}")
    return StructType.fromDDL(", ".join(parts))


def scan_json(spark: SparkSession, paths) -> DataFrame:
    """JSON lines with the schema inferred from the data: integers become
    bigint, fields come out in name order and an absent field is null."""
    return spark.read.json(paths)


def scan_csv_inferred(spark: SparkSession, paths, record: StructType | str) -> DataFrame:
    """CSV with a header and inferred types, then bound to a declared record type.

    Where the two differ, the declared type holds for the field as written: a
    text like ``007`` is not read as a number first. Quoted fields may hold line
    breaks, so such files are read whole."""
    target = StructType.fromDDL(record) if isinstance(record, str) else record
    options = {"header": True, "multiLine": True, "escape": '"'}
    inferred = spark.read.options(**options, inferSchema=True).csv(paths).schema
    declared = {f.name: f.dataType for f in target}
    bound = StructType([StructField(f.name, declared.get(f.name, f.dataType)) for f in inferred])
    return spark.read.options(**options).schema(bound).csv(paths).to(target)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """CSV with a header line; fields holding the separator, a quote or a line
    break are quoted, quotes doubled."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Unquoted delimited text replacing earlier output; nulls become empty
    fields (``concat_ws`` alone would skip them and shift later fields)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines replacing earlier output; null fields are left out."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)


def write_for_replay(df: DataFrame, path: str, files: int, *order: str) -> None:
    """Store rows as ``files`` Parquet files for a stream to read in ``order``.

    A file stream takes files by modification time, which parallel tasks leave
    to chance; here the times follow the order, one second apart.
    """
    df.repartitionByRange(files, *order).write.parquet(path)
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f.getPath() for f in fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "part-*"))), key=str)
    start = int(time.time()) - len(parts)
    for second, part in enumerate(parts):
        fs.setTimes(part, (start + second) * 1000, -1)


def tag_by_path(lines: DataFrame, path_col: str, tags: Sequence[tuple[str, str]]) -> DataFrame:
    """Assign each line to a logical table by a substring of its file path;
    the first matching ``(substring, tag)`` wins and unmatched files are
    dropped, as are lines with fewer than two space-separated fields."""
    tag = F.lit(None).cast("string")
    for needle, name in reversed(list(tags)):
        tag = F.when(F.instr(F.col(path_col), needle) > 0, F.lit(name)).otherwise(tag)
    fields = F.size(F.split(F.rtrim(F.col("line"), F.lit(" ")), " ", -1))
    kept = lines.withColumn("tag", tag).where(F.col("tag").isNotNull() & (F.col("line") != "") & (fields >= 2))
    return kept


def read_lines_with_path(spark: SparkSession, paths) -> DataFrame:
    """Text lines with the path of the file each came from."""
    return spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))


def consolidate_files(spark: SparkSession, src, dst: str, mode: str = "errorifexists", target_files: int | None = None) -> DataFrame:
    """Merge many small (possibly gzipped) text files into a line dataset.

    ``mode`` is ``errorifexists`` (create), ``overwrite`` or ``append``. Small
    files are packed into read tasks by ``spark.sql.files.openCostInBytes``;
    the write is rebalanced into ``target_files`` files, or into files of the
    advisory partition size when it is not given.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(src).withColumnRenamed("value", "line")
    packed = lines.repartition(target_files) if target_files else lines.hint("rebalance")
    packed.write.mode(mode).parquet(dst)
    return spark.read.parquet(dst)


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; repeats keep their multiplicity."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
