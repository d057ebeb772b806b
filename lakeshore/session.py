"""Where jobs keep intermediate and default output folders.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` (a
shared file system on a cluster). Only a local-mode session without that
setting gets a fresh temporary folder, set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshore-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it read from there.

    Used where several jobs read the same intermediate result: it is
    computed once, and its lineage is cut, so a lost executor re-reads the
    checkpoint instead of recomputing from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/lakeshore/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(jobs: list[Callable[[], None]]) -> None:
    """Run independent actions (typically writes) as concurrent Spark jobs.

    The scheduler interleaves their tasks, so several small writes share the
    cluster instead of queueing one after another. The first failure is
    raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(j) for j in jobs]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
