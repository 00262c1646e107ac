"""Session settings and the shared working folder.

Every job pins the session time zone to UTC: bar boundaries, calendar cuts
and date columns are defined in UTC, and timestamp expressions resolve their
zone when a DataFrame is built, so the setting must be in place before any
plan is declared.

Jobs that write (model tables, scored tables, stream checkpoints, record
files) write under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder is shared storage, so a lost executor or a restarted
driver finds everything again. Only when the setting is absent (a local
session, as in tests) does the library create a private folder and register
it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

SESSION_TIME_ZONE = "UTC"


_SHIPPED: set = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session.

    Also makes the package importable on executors, whose Python workers run
    the vectorised scoring and tree-growing functions.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per application and add it to the executors' Python path."""
    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:
        return
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = workspace(spark)
    # The archive is read once by the driver, which serves it to executors;
    # a URI workspace (hdfs://, s3a://) cannot be written with Python file
    # calls, so the archive then goes to a driver-side folder.
    target = tempfile.mkdtemp(prefix="barwatch-pyfiles-") if "://" in root else os.path.join(root, "barwatch", "pyfiles", app)
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "barwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the library writes.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset and the
    session runs in local mode, a private folder is created and registered as
    the checkpoint directory; a cluster without the setting is refused, since
    a machine-local folder would not survive the loss of an executor.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="barwatch-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the workspace, e.g. for a table that reruns overwrite."""
    return os.path.join(workspace(spark), "barwatch", *parts)


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the workspace for one run (checkpoints, staging)."""
    return os.path.join(workspace(spark), "barwatch", *parts, uuid.uuid4().hex)


def stored_version(spark: SparkSession, path: str) -> tuple:
    """Size and change times of a file or folder on any storage Spark reads; empty when there is nothing."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return ()
    return tuple((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(target))
