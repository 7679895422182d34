"""Where jobs keep what they write, and small file-system helpers.

Written tables, stream landing folders and stream checkpoints must live in a
folder every executor can reach.  The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "arrivalcep"
#: Version of what jobs keep between runs (landings, stream state, sinks).
#: Raise it when that layout changes, so no run resumes from an older layout.
STORAGE_LAYOUT = 6


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one job over one input: reruns on the same input reuse it.

    Jobs with a folder may render text in Python, so the package is shipped to
    the workers here as well.
    """
    ship_package(spark)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{PACKAGE_FOLDER}/layout{STORAGE_LAYOUT}/{job}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (recursively), skipping hidden and marker files."""
    p, fs = _fs(spark, path)
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        leaf = name.rsplit("/", 1)[-1]
        if not leaf.startswith((".", "_")):
            found.append(name)
    return found


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of each data file: what tells a rewritten table from the old one."""
    p, fs = _fs(spark, path)
    stats = (fs.getFileStatus(_fs(spark, f)[0]) for f in data_files(spark, path)) if fs.exists(p) else ()
    return sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in stats)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    p, fs = _fs(spark, path)
    fs.setTimes(p, int(millis), -1)


def modification_time(spark: SparkSession, path: str) -> int:
    p, fs = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def make_folder(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Give a written folder its final name, unless an earlier attempt already has it."""
    if not path_exists(spark, target):
        make_folder(spark, target.rsplit("/", 1)[0])
        move_file(spark, written, target)


def move_file(spark: SparkSession, path: str, target: str) -> None:
    """Give a file its final name; other readers see all of it or nothing."""
    p, fs = _fs(spark, path)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not move {path} to {target}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs).

    Zips the package once per session and hands it to ``addPyFile``, which
    distributes it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    marker = "_arrivalcep_shipped"
    if getattr(sc, marker, False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="arrivalcep-pkg-"), f"{PACKAGE_FOLDER}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join(PACKAGE_FOLDER, os.path.relpath(full, root)))
    sc.addPyFile(target)
    setattr(sc, marker, True)


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A fresh folder for one run of a job: runs never replace each other's output."""
    import uuid

    return f"{job_dir(spark, job, source)}/run={uuid.uuid4().hex}"


def new_attempt(root: str, level: str, number: int) -> str:
    """Folder for one write attempt of item ``number`` (a micro-batch or a table version).

    Every attempt gets its own folder, so a retry never deletes earlier files;
    readers take one committed attempt per item (see ``committed``).
    """
    import uuid

    return f"{root}/{level}={number}/attempt={uuid.uuid4().hex}"


def committed_attempt(spark: SparkSession, root: str, level: str, number: int) -> str | None:
    """The folder of one committed attempt of item ``number``, without listing the others."""
    p, fs = _fs(spark, f"{root}/{level}={number}")
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    attempts = sorted(a.getPath().toString() for a in fs.listStatus(p) if a.getPath().getName().startswith("attempt="))
    return next((a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{a}/_SUCCESS"))), None)


def committed(spark: SparkSession, root: str, level: str) -> list[tuple[int, str]]:
    """``(number, folder)`` of one committed attempt (it has ``_SUCCESS``) per item under ``root``."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for item in fs.listStatus(p):
        name = item.getPath().getName()
        if not item.isDirectory() or not name.startswith(f"{level}="):
            continue
        attempts = sorted(
            (a.getPath().toString() for a in fs.listStatus(item.getPath()) if a.isDirectory()
             and a.getPath().getName().startswith("attempt=")),
        )
        for attempt in attempts:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{attempt}/_SUCCESS")):
                found.append((int(name.split("=", 1)[1]), attempt))
                break
    return sorted(found)


def read_committed(spark: SparkSession, root: str, level: str, schema: str, fmt: str = "parquet"):
    """Read one committed attempt per item under ``root``; ``schema`` lists the data columns."""
    folders = [f for _, f in committed(spark, root, level)]
    full = f"{schema}, {level} bigint, attempt string"
    if not folders:
        return spark.createDataFrame([], full).drop("attempt")
    reader = spark.read.schema(full).option("basePath", root).format(fmt)
    return reader.load(folders).drop("attempt")
