"""Spark session setup for the CLI, temporary config overrides, and concurrent action helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache, partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so stages with many columns run much faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job generates far more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Stateful streams keep one row per patient. Use RocksDB so that the state does not have to fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (session, key) to the original value, followed by the override from each active `setting` block.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = Lock()


def build_session(
    app_name: str = "prodrome", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. The master, its size and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a runtime config value for the duration of a ``with`` block.

    Threads share the session config and may exit their blocks in any order. The most recent
    active override takes precedence, so one job never resets a value that another is relying on.
    """
    override_id = object()
    with _conf_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
        overrides = _conf_overrides.setdefault((spark, key), {None: previous_value})
        overrides[override_id] = str(value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del overrides[override_id]
            *earlier_values, latest_value = overrides.values()
            if not earlier_values:
                del _conf_overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run independent Spark actions concurrently so that they share the cluster, and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using `run_actions_concurrently`."""
    return run_actions_concurrently(spark, *(partial(action, item) for item in items))


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` lazily on the first call and caches the result."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
