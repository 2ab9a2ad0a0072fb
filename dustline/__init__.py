"""Cleaning, profiling and spatial modelling of fine particulate chemistry readings on Apache Spark."""

__version__ = "0.1.0"
