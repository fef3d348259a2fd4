"""Session settings and the shared work folder for written tables.

Jobs that write tables (snapshots, sinks, layouts) put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them.  Each run gets its own fresh subfolder, so a
job never touches output it did not create.  ``without_leftovers`` removes what jobs
have written there once their result is stored elsewhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: For each open ``without_leftovers`` block, how to remove what was made in it.
_removals: list[list[Callable[[], object]]] = []


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC session time zone, AQE)."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a
    private folder is created and registered; on a cluster an absent setting is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="logsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for the output of one job run."""
    path = os.path.join(checkpoint_root(spark), "logsift", name, uuid.uuid4().hex)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    remove_later(lambda: folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True))
    return path


def remove_later(removal: Callable[[], object]) -> None:
    """Call ``removal`` at the end of the innermost ``without_leftovers`` block, if there is one."""
    if _removals:
        _removals[-1].append(removal)


@contextmanager
def without_leftovers() -> Iterator[None]:
    """Remove at the end of the block every table that jobs have written to the shared folder within it.

    Results read those tables, so write them elsewhere before the block ends.  Nothing else is removed:
    neither tables of earlier runs nor what the block has written to paths of its own.
    """
    _removals.append([])
    try:
        yield
    finally:
        for removal in reversed(_removals.pop()):
            removal()
