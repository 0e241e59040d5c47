"""Reading input tables and locating the tables jobs write.

Inputs are Parquet tables named ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Output tables live under the shared folder the cluster names in
``spark.checkpoint.dir``: it is the one location every executor can reach and that
survives the loss of any single machine.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import SCHEMAS
from tessera.sources.snapshots import write_generation

from tessera import __version__

# Written tables are kept per release: a new release never resumes a stream or
# merges into a table that an older release wrote.
LAYOUT_VERSION = "v" + __version__


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (inferred if not declared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(input_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open ``path`` (a folder or glob of Parquet files) as a stream of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fails if it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor "
            "can read and write (for example an HDFS or object-store path)")
    return root.rstrip("/")


def table_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Location of a table written by ``job`` from input ``source``.

    The input location is part of the key, so the same job over two inputs writes
    two tables, and rerunning it over one input finds its own earlier output.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    tail = "/".join(parts)
    base = f"{shared_root(spark)}/tessera/{LAYOUT_VERSION}/{job}/{digest}"
    return f"{base}/{tail}" if tail else base


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it, read back.

    The version before stays in place until the new one is complete, so a job that
    fails halfway leaves the old table readable.
    """
    return write_generation(df, path)
