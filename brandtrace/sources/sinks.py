"""Writers: table overwrite, sharded text files and catalog registration."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.session import freed_shuffles


def _normalise(path: str) -> str:
    path = re.sub(r"^file:(//)?", "", path)
    return path.rstrip("/")


def input_paths(df: DataFrame) -> list[str]:
    """Files a DataFrame reads, as far as Spark can tell."""
    try:
        return [_normalise(p) for p in df.inputFiles()]
    except Exception:
        return []


def overwrite_path(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> str:
    """Replace whatever is stored at ``path`` with the rows of ``df``.

    A file-based overwrite deletes the target before writing, so writing over
    the frame's own input would destroy it; that case is refused.
    """
    target = _normalise(path)
    for source in input_paths(df):
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite the job's own input: {path}")
    with freed_shuffles(df.sparkSession):  # jobs go on for long after they have stored a table
        writer = df.select("*").write.format(fmt).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
    return path


def write_text_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one string column as UTF-8 text lines, one shard per partition.

    NULL values are skipped rather than written as blank lines.
    """
    with freed_shuffles(df.sparkSession):
        (df.select(F.col(column).alias("value"))
           .where(F.col("value").isNotNull())
           .write.mode("overwrite").text(path))
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back, one row per line, keeping each line byte for byte."""
    return spark.read.option("lineSep", "\n").text(path)


def register_external_table(spark: SparkSession, database: str, table: str,
                            path: str, fmt: str = "parquet") -> str:
    """Create the database if missing and register ``path`` as an external table.

    Both statements are idempotent: a second call changes nothing. A name that
    already stands for another folder is an error, as its readers would get other
    rows. Because the table has an explicit location, dropping it leaves the
    files in place.
    """
    for name in (database, table):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"not a plain identifier: {name!r}")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` "
              f"USING {fmt} LOCATION '{location}'")
    details = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`")
    registered = details.where("col_name = 'Location'").first()["data_type"]
    plain = lambda p: re.sub("^file:/*", "/", p).rstrip("/")
    if plain(registered) != plain(path):
        raise ValueError(f"{database}.{table} is registered at {registered}, not at {path}")
    return f"{database}.{table}"


def _versions(spark: SparkSession, name: str) -> dict[int, str]:
    """Folders of a table's versions by number, the live one last."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").where("key like 'version.%'").collect()  # one row per version
    return dict(sorted((int(r["key"].split(".")[1]), r["value"]) for r in rows))


def replace_live_table(df: DataFrame, database: str, table: str, root: str) -> int:
    """Replace the rows of a registered table while others read it; returns the number of the new version.

    Every version is written to a new folder below ``root``. Only when it is complete
    does the table's name move there, in one step. Who opened the table before goes on
    reading the earlier folder, which stays, and a load that fails changes nothing.
    """
    spark, path, name = df.sparkSession, f"{root.rstrip('/')}/{uuid.uuid4().hex}", f"`{database}`.`{table}`"
    df.write.parquet(path)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        register_external_table(spark, database, table, path)
    number = max(_versions(spark, name), default=0) + 1
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('version.{number}' = '{path}')")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{database}.{table}")
    return number


def read_version(spark: SparkSession, database: str, table: str, number: int) -> DataFrame:
    """An earlier version of a table that :func:`replace_live_table` writes."""
    return spark.read.schema(spark.table(f"{database}.{table}").schema).parquet(
        _versions(spark, f"`{database}`.`{table}`")[number])


def save_bucketed_table(df: DataFrame, database: str, table: str, path: str, key: str,
                        buckets: int) -> str:
    """Write ``df`` as an external table at ``path`` bucketed and sorted by ``key``.

    Later joins and aggregations on ``key`` read the buckets in place
    instead of shuffling the table.
    """
    for name in (database, table):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"not a plain identifier: {name!r}")
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    (df.write.mode("overwrite").format("parquet").option("path", path)
       .bucketBy(int(buckets), key).sortBy(key).saveAsTable(f"`{database}`.`{table}`"))
    return f"{database}.{table}"
