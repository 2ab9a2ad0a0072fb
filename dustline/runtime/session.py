"""Create and configure Spark sessions for the library's jobs."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dustline.runtime import files
from dustline.runtime.scratch import scratch_folder

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_to = weakref.WeakSet()
_ship_lock = Lock()

# Per session, maps each (key, value) setting to its reference count and the value to restore.
_active_overrides = weakref.WeakKeyDictionary()
_overrides_lock = Lock()


def build_session(
    name: str = "dustline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], force: bool = False
) -> Iterator[None]:
    """Temporarily apply session settings, skipping those already set unless ``force`` is true.

    Overrides are reference-counted across threads; the last one to exit restores the previous value.
    """
    with _overrides_lock:
        overrides = _active_overrides.setdefault(spark, {})
        acquired = []
        for setting in settings.items():
            previous_value = spark.conf.get(setting[0], None)
            if setting in overrides or force or previous_value is None:
                ref_count, previous_value = overrides.get(setting, (0, previous_value))
                overrides[setting] = ref_count + 1, previous_value
                spark.conf.set(*setting)
                acquired.append(setting)
    try:
        yield
    finally:
        with _overrides_lock:
            for setting in acquired:
                ref_count, previous_value = overrides.pop(setting)
                if ref_count > 1:
                    overrides[setting] = ref_count - 1, previous_value
                elif previous_value is None:
                    spark.conf.unset(setting[0])
                else:
                    spark.conf.set(setting[0], previous_value)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files("dustline"), "dustline")
        path = f"{scratch_folder(spark, 'dustline')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so reading it needs no Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_together(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
