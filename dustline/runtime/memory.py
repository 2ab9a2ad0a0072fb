"""Reduce Python worker memory usage between tasks."""

import ctypes
import platform

import pyarrow as pa


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise idle at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
