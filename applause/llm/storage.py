"""Reading corpus tables and keeping intermediates in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.session import shared_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``<root>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from the written rows: nothing before them runs
    twice, a lost executor loses nothing, and Spark knows the table's size
    when it picks a join. Every call takes a folder of its own, which stays
    for as long as the returned rows may be read.
    """
    path = f"{shared_dir(df.sparkSession)}/applause/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with a number of its own in ``row``.

    Ids may be missing or shared; these numbers tell rows apart. They are
    stored, so every later read finds the same ones.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
