"""Vectorised per-tile kernels for computations that Spark expressions do not support."""
