"""Session settings and shared storage locations.

Jobs that write tables or keep streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    The service stamps every record in UTC, and day or hour boundaries in
    the reports are UTC boundaries. Bucketing in this package does not depend
    on the zone, but rendering and collecting timestamps does.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session, whose executors share this machine's disk,
    gets a private folder; on a cluster that would lose data, so it is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path and not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not path:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="applause-"))
        path = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job reading one source.

    The same job on the same input always gets the same folder, so a rerun
    replaces its table and a restarted stream resumes from its checkpoint;
    a different input never shares state with it. The package version is
    part of the path: a changed job cannot resume an older job's checkpoint.
    """
    from applause import __version__

    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/applause/v{__version__}/{job}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small, reused intermediate to a new folder under the shared one and read it back.

    Later uses read it instead of recomputing it, and a lost executor loses nothing.
    Spark also learns how large it is. Of a checkpoint it only has an estimate, which
    joins multiply, so it would take a small table for the larger side of a join and
    gather the other one on the driver.
    """
    path = f"{shared_dir(df.sparkSession)}/applause/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
