"""Tables replaced as a whole, one committed generation at a time.

A keyed table that is updated in place (upserts, running results) is stored as
numbered generations ``gen-000000001``, ``gen-000000002`` ... under its root.
A generation counts once Spark's commit protocol has written its ``_SUCCESS``
marker; readers take the newest such generation.  A job that dies while
writing leaves an uncommitted folder that is never read, so a rerun starts from
the last good state.  A superseded generation stays readable for
``KEEP_SECONDS``; the run that wrote it then removes it with its next write.  What
earlier runs wrote is left to the table's retention policy.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREFIX = "gen-"
_NAME = re.compile(r"^gen-(\d{9})$")
# Readers that opened a table before it was replaced have this long to finish.
KEEP_SECONDS = 6 * 3600
# Generations this run wrote, by root: path and when it was superseded (None: current).
_made_here: dict[str, list[tuple[str, float | None]]] = {}


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _listing(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(number, path, committed)`` for every generation folder under ``root``."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _NAME.match(status.getPath().getName())
        if status.isDirectory() and m:
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), status.getPath().toString(), committed))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; a store that can't be read raises its own error."""
    _, folder, fs = _fs(spark, path)
    return fs.exists(folder)


def committed_generations(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(number, path)`` of every committed generation, oldest first."""
    return [(n, p) for n, p, ok in _listing(spark, root) if ok]


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed generation, or None when there is none yet."""
    done = committed_generations(spark, root)
    return spark.read.schema(schema).parquet(done[-1][1]) if done else None


def write_generation(df: DataFrame, root: str, keep_seconds: float = KEEP_SECONDS) -> DataFrame:
    """Write ``df`` as the next generation of ``root`` and return it, read back.

    Generations of this run that were superseded ``keep_seconds`` ago or earlier are removed.
    """
    spark = df.sparkSession
    numbers = [n for n, _, _ in _listing(spark, root)]
    target = f"{root.rstrip('/')}/{PREFIX}{max(numbers, default=0) + 1:09d}"
    df.write.mode("errorifexists").parquet(target)
    made = _made_here.setdefault(root, [])
    jvm, _, fs = _fs(spark, root)
    now = time.monotonic()
    kept = [(path, now if since is None else since) for path, since in made]
    for old, since in kept:
        if now - since >= keep_seconds:
            fs.delete(jvm.org.apache.hadoop.fs.Path(old), True)
    made[:] = [(path, since) for path, since in kept if now - since < keep_seconds] + [(target, None)]
    return spark.read.schema(df.schema).parquet(target)
