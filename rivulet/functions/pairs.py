"""Packed ``subject:score`` lists, split into typed rows with native
higher-order functions (no Python per row).

Rules: split at every comma and skip empty pieces; a piece is valid when it
splits at its first colon into a subject (any text, kept as is) and a score
that is an optional sign and ASCII digits within INT. A sheet holding any
invalid piece is bad as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _piece(p: Column) -> Column:
    pos = F.instr(p, ":")
    text = F.substring(p, pos + 1, F.length(p))
    score = F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))
    return F.struct(
        F.when(pos > 0, F.substring(p, 1, pos - 1)).alias("subject"),
        score.alias("score"),
        ((pos > 0) & score.isNotNull()).alias("valid"),
    )


def parsed_pairs(packed: Column | str) -> Column:
    """Array of ``struct<subject, score, valid>``, one per non-empty piece, in
    order. Null or empty input gives an empty array."""
    c = F.col(packed) if isinstance(packed, str) else packed
    pieces = F.filter(F.split(F.coalesce(c, F.lit("")), ",", -1), lambda p: p != F.lit(""))
    return F.transform(pieces, _piece)


def sheet_is_bad(pairs: Column) -> Column:
    """True when any piece of the sheet is invalid."""
    return F.exists(pairs, lambda x: ~x["valid"])


def pair_rows(pairs: Column) -> Column:
    """The pairs as ``struct<subject, score>`` ready for ``inline``."""
    return F.transform(pairs, lambda x: F.struct(x["subject"].alias("subject"), x["score"].alias("score")))


# SQL table function with the same rules, so that SQL text can expand a sheet
# with ``LATERAL score_pairs(scores)``; it yields nothing for a bad sheet.
SCORE_PAIRS_FUNCTION_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION score_pairs(s STRING)
RETURNS TABLE (subject STRING, score INT)
RETURN
  SELECT p.subject, p.score FROM (
    SELECT inline(CASE WHEN exists(parsed, x -> NOT x.valid) THEN array() ELSE parsed END)
    FROM (
      SELECT transform(filter(split(coalesce(s, ''), ',', -1), x -> x != ''),
        x -> named_struct(
          'subject', CASE WHEN instr(x, ':') > 0 THEN substring(x, 1, instr(x, ':') - 1) END,
          'score', CASE WHEN substring(x, instr(x, ':') + 1) RLIKE '^[+-]?[0-9]+\\z'
                        THEN try_cast(substring(x, instr(x, ':') + 1) AS INT) END,
          'valid', instr(x, ':') > 0
                   AND substring(x, instr(x, ':') + 1) RLIKE '^[+-]?[0-9]+\\z'
                   AND try_cast(substring(x, instr(x, ':') + 1) AS INT) IS NOT NULL)) AS parsed
    )
  ) p
"""


def register_score_pairs(spark: SparkSession) -> str:
    """Register the ``score_pairs`` SQL table function in this session."""
    spark.sql(SCORE_PAIRS_FUNCTION_SQL)
    return "score_pairs"


def register_splitter(spark: SparkSession, name: str, split: Callable[[str | None], Iterable[tuple]], columns: str) -> str:
    """Make a user's own ``split`` a table function that SQL text can call by ``name``.

    It takes one text and gives any number of rows with the declared ``columns``.
    SQL puts them beside the row they come from with ``LATERAL name(text)``, and
    keeps rows without any with ``LEFT JOIN LATERAL name(text) ON true``.
    """
    ship_package(spark)

    class Splitter:
        def eval(self, text: str):
            yield from split(text)

    spark.udtf.register(name, F.udtf(Splitter, returnType=columns))
    return name
