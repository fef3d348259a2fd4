import regex
import pytest
from pyspark.sql import functions as F

from logsift.functions.access import parsed_request


def brute_highlight(text, terms):
    pattern = regex.compile(r"\p{Han}|[[\p{L}\p{Nd}]--\p{Han}]+", flags=regex.V1)
    out, last = [], 0
    for m in pattern.finditer(text):
        if m.group(0).lower() in terms:
            out.append(text[last:m.start()])
            out.append(f"<em>{m.group(0)}</em>")
            last = m.end()
    out.append(text[last:])
    return "".join(out)


def _parse_line_by_hand(line):
    parts = line.rstrip("\t").split("\t")
    if line.rstrip("\t") == "":
        return ("empty", None, None, None)
    if line.startswith("#"):
        return ("comment", None, None, None)
    if len(parts) < 8:
        return ("short", None, None, None)
    status = parts[6]
    if not (len(status) == 3 and status.isascii() and status.isdigit()):
        return ("malformed", None, None, None)
    size = parts[7]
    ok = size.isascii() and size.isdigit() and len(size) <= 18
    return ("request", parts[4], int(status), int(size) if ok else None)


def test_access_line_parsing_brute_force(spark):
    # made-up access-log lines, dirty on purpose
    lines = [
        "10.0.0.1\t-\t-\t2024-03-04 00:00:00\tGET\t/a\t200\t512\t-\tagent",
        "10.0.0.1\t-\t-\t2024-03-04 00:00:00\tPOST\t/b\t404\t-\t-\tagent\t\t",
        "10.0.0.1\t-\t-\t2024-03-04 00:00:00\tGET\t/c\t500\t99999999999999999999\t-\t-",
        "10.0.0.1\t-\t-\t2024-03-04 00:00:00\tGET\t/d\tok\t12",
        "10.0.0.1\t-\t-\t2024-03-04 00:00:00\tGET\t/e\t2000\t12",
        "10.0.0.1\t-\t-\t\tGET\t\t301\t7",
        "10.0.0.1\t-\t-\t2024-03-04\tGET\t/f",
        "\t\t\t",
        "",
        "# rotated",
        "#",
        "\t-\t-\t2024-03-04 00:00:00\tGET\t/g\t304\t0\t-\t-",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r.p) for r in df.select(parsed_request(F.col("line")).alias("p")).collect()]
    assert got == [_parse_line_by_hand(x) for x in lines]
