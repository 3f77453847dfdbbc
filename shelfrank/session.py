"""Session helpers: make the package importable on executors.

Python code that runs inside tasks (Arrow-batched UDFs, mapInArrow bodies) needs
``shelfrank`` on the executors. On a cluster, submit with
``--py-files shelfrank.zip`` or install the package on every node. Otherwise
``ship_package(spark)`` writes a zip of this package, named by its content, into
the session's shared checkpoint folder through the Hadoop file system API and adds
it with ``addPyFile``, once per session.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

_SHIPPED: set[int] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in sorted(os.walk(package_dir)):
            dirs.sort()
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, root), date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    return buffer.getvalue()


def ship_package(spark) -> None:
    """Add a zip of the ``shelfrank`` package to the session's Python files, once.

    Does nothing when the session names no checkpoint folder to hold the zip.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        return
    data = _package_zip()
    digest = hashlib.sha1(data).hexdigest()[:16]
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/shelfrank/pyfiles/{digest}/shelfrank.zip")
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, False)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path.toString())
    _SHIPPED.add(key)
