"""Helpers for measuring the shuffle bytes written by a Spark action."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from typing import Any

from pyspark import SparkFiles


def _get_shuffle_file_sizes() -> dict[Path, int]:
    sizes = {}
    for path in (
        Path(SparkFiles.getRootDirectory())
        .parents[1]
        .glob("blockmgr-*/*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(action: Callable[[], Any]) -> tuple[Any, int]:
    """Run ``action`` and return its result and shuffle bytes. Files are polled because Spark may delete them early."""
    baseline_sizes, observed_sizes, done = _get_shuffle_file_sizes(), {}, False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not done:
            done = wait([future], timeout=0.2).done
            observed_sizes |= _get_shuffle_file_sizes()
    return future.result(), sum(
        size for path, size in observed_sizes.items() if path not in baseline_sizes
    )
