"""Job GUID generation and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import md5, regexp_replace, upper


def guid_for(request_id: Column) -> Column:
    """Derive a job GUID from the MD5 of the request ID, so reruns produce the same GUID."""
    hex_digest = upper(md5(request_id.cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def normalize_guid(guid: Column | str) -> Column:
    """Uppercase a GUID for comparison across tables, since producers use inconsistent casing."""
    return upper(guid)
