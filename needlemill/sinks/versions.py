"""Versioned outputs: each write creates ``<folder>/v<n>`` alongside the earlier versions.

A version is complete once its ``_SUCCESS`` marker exists, and readers use the latest complete one.
A rerun therefore replaces an output atomically, a failed run leaves it unchanged, and no job
deletes or overwrites a file. A retention policy may remove superseded versions at any time.
"""

import re

from pyspark.sql import SparkSession

from needlemill.plans.storage import list_child_names, exists, glob_paths

SUCCESS_MARKER = "_SUCCESS"
IN_PROGRESS_PREFIX = ".unfinished-"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version's path, numbered after all existing versions, complete or not."""
    return f"{folder}/v{max(_numbers(spark, folder, 'v'), default=-1) + 1}"


def list_complete_versions(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """List the paths of the versions that contain the marker file, oldest first."""
    paths = (f"{folder}/v{version}" for version in _numbers(spark, folder, "v"))
    return [path for path in paths if exists(spark, f"{path}/{marker}")]


def latest_version_path(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> str:
    """Return the path of the latest complete version.

    Raises:
        FileNotFoundError: if no complete version exists.
    """
    if versions := list_complete_versions(spark, folder, marker):
        return versions[-1]
    raise FileNotFoundError(f"{folder} holds no completely written output")


def list_output_numbers(spark: SparkSession, folder: str) -> list[int]:
    """List the numbers of the outputs ``<folder>/<number>`` up to the last complete one.

    Earlier outputs are not checked for completeness.
    """
    numbers = _numbers(spark, folder, "")
    while numbers and not list_complete_versions(spark, f"{folder}/{numbers[-1]}"):
        numbers.pop()
    return numbers


def latest_version_paths(
    spark: SparkSession, folder: str, after: int = -1
) -> dict[int, str]:
    """Return the latest complete version path of each ``<folder>/<number>``, using a single glob.

    Outputs numbered ``after`` or lower are skipped.
    """
    if not (
        number_list := ",".join(
            str(n) for n in _numbers(spark, folder, "") if n > after
        )
    ):
        return {}
    markers = glob_paths(spark, folder, f"{{{number_list}}}/v[0-9]*/{SUCCESS_MARKER}")
    matches = (
        re.search(rf"/([0-9]+)/v([0-9]+)/{SUCCESS_MARKER}\Z", path) for path in markers
    )
    versions = sorted((int(match[1]), int(match[2])) for match in matches if match)
    return {number: f"{folder}/{number}/v{version}" for number, version in versions}


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{prefix}([0-9]+)", name)
        for name in list_child_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)
