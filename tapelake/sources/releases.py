"""Tables that are published together.

A store is a folder with data folders and releases.  A release is a small file
that names one complete set of tables.  It is written after the tables are, in
one step, so readers see the whole set or the one before.  Data folders are
never written again, so a reader can finish on an old release, and a job that
is cut short leaves only a folder that no release names.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tapelake.sources.streams import _fs, list_names


@dataclass(frozen=True)
class Release:
    """One complete set of tables: the folder of each, and facts about the set such as row counts."""

    name: str
    tables: dict[str, str]
    facts: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.tables[table])


def new_folder(store: str) -> str:
    """A data folder of the store that no release names yet."""
    return f"{store.rstrip('/')}/data/{uuid.uuid4().hex}"


def _file(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/releases/{name}.json"


def publish(spark: SparkSession, store: str, release: Release) -> Release:
    """Show ``release`` to readers; it takes the place of an earlier one of the same name."""
    text = bytearray(json.dumps(asdict(release)).encode())
    target = _file(store, release.name)
    fs, path = _fs(spark, target)
    _, draft = _fs(spark, f"{store.rstrip('/')}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(text)
    finally:
        out.close()
    fs.mkdirs(path.getParent())
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(draft), fs.makeQualified(path), options)
    return release


def release_names(spark: SparkSession, store: str) -> list[str]:
    """Names of the store's releases in ascending order."""
    return sorted(n[: -len(".json")] for n in list_names(spark, f"{store.rstrip('/')}/releases") if n.endswith(".json") and not n.startswith("."))


def find_release(spark: SparkSession, store: str, name: str | None = None) -> Release | None:
    """The release called ``name``, by default the one whose name comes last; None if there is none."""
    if name is None:
        names = release_names(spark, store)
        if not names:
            return None
        name = names[-1]
    fs, path = _fs(spark, _file(store, name))
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Release(**json.loads(text))
