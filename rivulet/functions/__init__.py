"""Column-level functions: each returns a native Spark ``Column`` expression."""

from rivulet.functions.text import concat_columns, substring_inclusive, substring_range
from rivulet.functions.timefmt import epoch_seconds_to_time, parse_strict_time, parse_time_or_epoch

__all__ = [
    "concat_columns",
    "epoch_seconds_to_time",
    "parse_strict_time",
    "parse_time_or_epoch",
    "substring_inclusive",
    "substring_range",
]
