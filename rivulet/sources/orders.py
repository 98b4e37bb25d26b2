"""Order lines from a text stream: strict parsing with a quarantine.

A line parses when it has at least four comma-separated pieces (more are
ignored): user = piece 1 as is; productId and amount = pieces 2 and 3, each an
optional sign and ASCII digits within BIGINT and INT; orderTp = piece 4 read
strictly as ``yyyy-MM-dd HH:mm:ss`` UTC. There is no quoting or trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sources.lines import ORDER_LINE, parse_delimited_lines


def parse_order_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``is_order`` and the typed ``user, product_id, amount, order_ts``."""
    return parse_delimited_lines(lines, ORDER_LINE, line=line, flag="is_order")


def orders_of(parsed: DataFrame) -> DataFrame:
    """The parsed orders: ``seq, arr, user, product_id, amount, order_ts``."""
    return parsed.where("is_order").select("seq", "arr", "user", "product_id", "amount", "order_ts")


def bad_lines_of(parsed: DataFrame) -> DataFrame:
    """The lines that do not parse: ``seq, line``."""
    return parsed.where(~F.col("is_order")).select("seq", "line")
