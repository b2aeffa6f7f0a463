"""Session conventions shared by every job."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_utc(spark: SparkSession) -> None:
    """All instants are UTC; day boundaries and formatting rely on a UTC session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, outboxes and rewritten tables live under it so that a lost
    executor or a restarted job finds them again.  A cluster names it; only a local
    session (``local[...]`` master) without one gets a private scratch folder, set on
    the session so that every job of the session shares it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="pacewatch-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def if_exists(read) -> DataFrame | None:
    """What ``read()`` gives, or None when its path does not exist.  Other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


AS_OF_SCHEMA = T.StructType([T.StructField("as_of", T.TimestampType(), False)])


def instants(spark: SparkSession, values=None) -> DataFrame:
    """A one-column frame of evaluation instants (UTC).

    ``values`` may be a datetime, a list of datetimes (naive ones are UTC), or an
    existing frame with an ``as_of`` column, which is returned unchanged.
    """
    from pacewatch.settings import DEFAULT_AS_OF

    if isinstance(values, DataFrame):
        return values.select(F.col("as_of").cast("timestamp").alias("as_of"))
    if values is None:
        values = [DEFAULT_AS_OF]
    if isinstance(values, dt.datetime):
        values = [values]
    rows = []
    for v in values:
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        rows.append((v.astimezone(dt.timezone.utc),))
    ensure_utc(spark)
    return spark.createDataFrame(rows, AS_OF_SCHEMA)


def hourly_instants(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every whole UTC hour from ``start`` to ``end`` inclusive, generated on executors."""
    s = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    e = int(end.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    return spark.range(s, e + 1).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("as_of")
    )


def on_whole_minutes(values=None) -> bool:
    """Whether the given instants (as accepted by ``instants``) are all whole minutes.

    Frames cannot be inspected without running a job, so they count as not whole.
    """
    from pacewatch.settings import DEFAULT_AS_OF

    if isinstance(values, DataFrame):
        return False
    if values is None:
        values = [DEFAULT_AS_OF]
    if isinstance(values, dt.datetime):
        values = [values]
    return all(v.second == 0 and v.microsecond == 0 for v in values)


def instant_bounds(values=None):
    """(earliest, latest) of instants given as Python values, in UTC; None for a frame."""
    from pacewatch.settings import DEFAULT_AS_OF

    if isinstance(values, DataFrame):
        return None
    if values is None:
        values = [DEFAULT_AS_OF]
    if isinstance(values, dt.datetime):
        values = [values]
    values = [v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc) for v in values]
    return min(values), max(values)


_shipped: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Jobs that run pandas functions on executors call this once per application: the
    package's modules are zipped on the driver and added with ``addPyFile``, so workers
    import the same code whatever their working directory or installed packages.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    handle, path = tempfile.mkstemp(prefix="pacewatch-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
