"""Where the warehouse keeps its files, and the run clock."""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` must be set, since executors and the driver
    all need to reach it. Only in local mode, when it is unset, does this create a
    fresh folder of its own and register it as the checkpoint directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app] + "/checkpoints")
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure ``DataFrame.checkpoint`` has a reliable folder, and returns it."""
    root = shared_root(spark)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession, source: str) -> str:
    """A warehouse folder for one input location, under the shared root."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/warehouse/{tag}"


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def run_timestamp(run_ts: _dt.datetime | None = None) -> Column:
    """One zone-less timestamp literal shared by every row a run writes."""
    ts = run_ts or now_utc()
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
