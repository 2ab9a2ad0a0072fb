"""Resumable pipeline stages: a stage is skipped if its inputs and outputs are unchanged since its last run."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from dustline import __version__
from dustline.runtime import files

log = logging.getLogger(__name__)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Hash the path, size and modification time of all files under ``paths``; return None if a path is missing.

    Spark lists the files, in parallel when there are many, without opening them.
    """
    if not all(files.exists(spark, path) for path in paths):
        return None
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    n_files, digest = listing.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def run_stage(
    spark: SparkSession,
    output_dir: str,
    name: str,
    input_paths: Sequence[str],
    action: Callable[[], object],
) -> bool:
    """Run ``action`` to build ``output_dir/name`` from ``input_paths``, unless the output is up to date.

    Returns whether the stage ran. The manifest is written last, so an interrupted stage has no matching
    manifest and is rerun. The same applies if the output was modified afterwards.
    """
    manifest_path = f"{output_dir}/_receipts/{name}.json"
    input_fingerprint = fingerprint(spark, input_paths)

    def build_manifest() -> bytes:
        output_fingerprint = fingerprint(spark, [f"{output_dir}/{name}"])
        return json.dumps(
            {
                "version": __version__,
                "inputs": input_fingerprint,
                "output": output_fingerprint,
            }
        ).encode()

    if (
        files.exists(spark, manifest_path)
        and files.read_bytes(spark, manifest_path) == build_manifest()
    ):
        log.info("Stage %s is up to date.", name)
        return False
    log.info("Running stage %s.", name)
    action()
    files.write_bytes(spark, manifest_path, build_manifest())
    return True
