"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from contextlib import closing
from itertools import takewhile

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext


def list_child_names(context: SparkContext, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, path = _resolve_path(context, directory)
    if not fs.exists(path):
        return []
    entries = context._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    # Py4J calls are slow, so fetch all paths as a single string: "{dir/a,dir/b}".
    listing = context._jvm.org.apache.commons.lang3.ArrayUtils.toString(entries)
    return f",{listing[1:-1]}".split(f",{fs.makeQualified(path).toString()}/")[1:]


def static_prefix_depth(context: SparkContext, location: str) -> int:
    """Count the path segments from the root to a location, stopping at the first glob pattern."""
    fs, path = _resolve_path(context, location)
    segments = fs.makeQualified(path).toUri().getPath().split("/")
    return sum(map(bool, takewhile(set("*?[{").isdisjoint, segments)))


def create_empty_file(context: SparkContext, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve_path(context, location)
    fs.create(path, False).close()


def claim(context: SparkContext, location: str, owner: str) -> bool:
    """Try to create a claim file containing ``owner``, and return whether ``owner`` holds the claim.

    Relies on the file system's exclusive create to resolve concurrent claims.
    """
    fs, path = _resolve_path(context, location)
    try:
        with closing(fs.create(path, False)) as stream:
            stream.write(owner.encode())
    except Py4JJavaError:
        if not fs.exists(path):
            raise
        return read_claim_owner(context, location) == owner
    return True


def read_claim_owner(context: SparkContext, location: str) -> str:
    fs, path = _resolve_path(context, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_temporary_folder(context: SparkContext, location: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, path = _resolve_path(context, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_folder(context: SparkContext, location: str) -> None:
    fs, path = _resolve_path(context, location)
    fs.delete(path, True)


def _resolve_path(context: SparkContext, location: str):
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
