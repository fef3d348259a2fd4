"""Access-log line parsing as JVM-side column expressions.

A line holds tab-separated fields: client ip, ident, user, time, method, path,
status, bytes, referrer, agent.  Trailing empty fields are dropped before the
fields are numbered.  Every line gets a kind, so lines that do not parse are kept
and counted rather than dropped:

* ``empty``: nothing but tabs;
* ``comment``: starts with ``#``;
* ``short``: fewer than eight fields (no status or bytes);
* ``malformed``: eight or more fields, but the status is not a three-digit code;
* ``request``: a parsed request line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions (1-based) of the fields a request line carries.
METHOD_FIELD = 5
STATUS_FIELD = 7
BYTES_FIELD = 8


def fields(line: Column) -> Column:
    """The tab-separated fields of a line, trailing empty fields removed."""
    return F.split(F.regexp_replace(line, "\t+$", ""), "\t", -1)


def _field(parts: Column, position: int) -> Column:
    return F.try_element_at(parts, F.lit(position))


def line_kind(line: Column) -> Column:
    parts = fields(line)
    return (
        F.when(F.regexp_replace(line, "\t+$", "") == "", F.lit("empty"))
        .when(line.startswith("#"), F.lit("comment"))
        .when(F.size(parts) < BYTES_FIELD, F.lit("short"))
        .when(~_field(parts, STATUS_FIELD).rlike("^[0-9]{3}$"), F.lit("malformed"))
        .otherwise(F.lit("request"))
    )


def parsed_request(line: Column) -> Column:
    """A struct ``kind, method, status, bytes``; the last three are null unless ``kind`` is ``request``.

    ``bytes`` is null when the field is ``-`` or not a number that fits in a bigint.
    """
    parts = fields(line)
    kind = line_kind(line)
    is_request = kind == "request"
    size = _field(parts, BYTES_FIELD)
    return F.struct(
        kind.alias("kind"),
        F.when(is_request, _field(parts, METHOD_FIELD)).alias("method"),
        F.when(is_request, _field(parts, STATUS_FIELD).cast("int")).alias("status"),
        F.when(is_request & size.rlike("^[0-9]{1,18}$"), size.cast("bigint")).alias("bytes"),
    )


def typed_request(line: Column) -> Column:
    """The ten fields of a request with their types; null for a line that is not a request.

    A request has a real time, a numeric status and size (or ``-``), and nothing but empty fields beyond
    the tenth.  A field that is exactly ``-`` is null, any other text is kept as it is.
    """
    fields = F.split(line, "\t", -1)
    field = lambda i: F.get(fields, F.lit(i))
    text = lambda i: F.nullif(field(i), F.lit("-"))
    whole = lambda i, kind: F.when(field(i).rlike(r"\A[0-9]+\z"), field(i).try_cast(kind))
    time = F.when(field(3).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), field(3).try_cast("timestamp_ntz"))
    status, size = whole(6, "int"), whole(7, "bigint")
    is_request = (
        ~line.startswith("#") & (F.size(fields) >= 10) & F.forall(F.slice(fields, 11, F.greatest(F.size(fields), F.lit(1))), lambda x: x == "")
        & time.isNotNull() & (status.isNotNull() | (field(6) == "-")) & (size.isNotNull() | (field(7) == "-"))
    )
    return F.when(is_request, F.struct(
        text(0).alias("client_ip"), text(1).alias("ident"), text(2).alias("user"), time.alias("time"), text(4).alias("method"),
        text(5).alias("path"), status.alias("status"), size.alias("bytes"), text(8).alias("referrer"), text(9).alias("agent"),
    ))
