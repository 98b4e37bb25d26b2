"""Comma-separated text lines (a socket or text-file feed) into typed rows.

A line parses when it has at least as many comma-separated pieces as there
are fields (further pieces are ignored) and every piece converts strictly to
its field's kind:

* ``string``  - kept as is, possibly empty;
* ``bigint`` / ``int`` - an optional sign and ASCII digits within range;
* ``timestamp`` - ``yyyy-MM-dd HH:mm:ss`` read as UTC.

There is no quoting and no trimming. Lines that do not parse are kept apart
(``is_parsed`` false) for a quarantine, instead of failing the whole stream.
Everything is a native column expression, usable on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.timefmt import parse_strict_time

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Field lists of the line formats the feeds use.
SENSOR_LINE = [("sensor_id", "string"), ("tp", "bigint"), ("temp", "int")]
CLICK_LINE = [("user", "string"), ("url", "string"), ("cTime", "string")]
PRODUCT_LINE = [("product_id", "bigint"), ("name", "string")]
ORDER_LINE = [("user", "string"), ("product_id", "bigint"), ("amount", "int"), ("order_ts", "timestamp")]


def _convert(piece: Column, kind: str) -> Column:
    if kind == "string":
        return piece
    if kind in ("bigint", "int"):
        return F.when(piece.rlike(_SIGNED_DIGITS), piece.try_cast(kind))
    if kind == "timestamp":
        return parse_strict_time(piece)
    raise ValueError(f"unsupported field kind {kind!r}")


def parse_delimited_lines(lines: DataFrame, fields: list[tuple[str, str]], line: str = "line",
                          flag: str = "is_parsed") -> DataFrame:
    """Add ``flag`` and one typed column per field (null where the line does
    not parse).

    The line is split once and every piece converted once: the steps are
    bound to lambda variables of one-element ``transform`` calls and the
    result is expanded with ``inline``, so neither the validity check nor a
    filter on ``flag`` repeats the conversions.
    """
    names = [n for n, _ in fields]

    def convert(parts: Column) -> Column:
        return F.struct(F.size(parts).alias("_n"),
                        *[_convert(F.get(parts, i), kind).alias(name) for i, (name, kind) in enumerate(fields)])

    def check(v: Column) -> Column:
        ok = v["_n"] >= len(fields)
        for name in names:
            ok = ok & v[name].isNotNull()
        ok = F.coalesce(ok, F.lit(False))
        return F.struct(ok.alias(flag), *[F.when(ok, v[name]).alias(name) for name in names])

    one = F.transform(F.transform(F.array(F.split(F.col(line), ",", -1)), convert), check)
    return lines.select("*", F.inline(one))
