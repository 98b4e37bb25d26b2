"""Score jobs over ``exam_scores`` and the packed ``score_sheets``.

Subjects compare exactly (``'math'`` and ``'Math '`` are their own subjects).
There are only a dozen subjects, so every per-subject result is built from
partial aggregates or per-task top-N before the shuffle: no subject's rows
ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.accumulators import (
    AVERAGE,
    COUNT,
    MEAN,
    TOP_N_SCORES,
    TOP_TWO,
    Accumulator,
    merged_states,
    partial_states,
)
from rivulet.functions.pairs import pair_rows, parsed_pairs, register_score_pairs, register_splitter, sheet_is_bad
from rivulet.operators.scan import Running, bucket_seconds_for, carry_totals, running_aggregates, time_bucket
from rivulet.operators.topn import top_n
from rivulet.streaming.carry import current_results, drain, key_bucket, results_of
from rivulet.tables import read_table


def exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores")


def top2_per_subject(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` highest non-null scores per subject; repeats count, so two
    equal top scores fill ranks 1 and 2."""
    s = exam_scores(spark, data_dir).where(F.col("score").isNotNull())
    ranked = top_n(s.select("subject", "score"), ["subject"], [F.col("score").desc()], n)
    return ranked.select("subject", "score", F.col("rank").cast("int"))


def top2_per_subject_accumulator(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The same result through the bounded top-N accumulator (merge of
    per-partition partial states, then emit), the table-aggregate form."""
    return TOP_N_SCORES.aggregate(exam_scores(spark, data_dir), "subject", "score", n)


def avg_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-null score per subject from a (sum, count) accumulator;
    null when every score is null."""
    return MEAN.aggregate(exam_scores(spark, data_dir), "subject", "score", out="avg_score")


def avg_per_subject_sql(spark: SparkSession, data_dir: str, view: str = "exam_scores") -> DataFrame:
    """The same mean, calling the accumulator by its registered SQL name."""
    MEAN.register(spark, "mean_score")
    exam_scores(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT subject, mean_score(score) AS avg_score FROM {view} GROUP BY subject")


def score_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_sheets").withColumn("_pairs", parsed_pairs("scores"))


def bad_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets holding an invalid piece: ``id, scores`` (the quarantine)."""
    return score_sheets(spark, data_dir).where(sheet_is_bad(F.col("_pairs"))).select("id", "scores")


def sheet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid pair of every good sheet; sheets without pairs give none."""
    good = score_sheets(spark, data_dir).where(~sheet_is_bad(F.col("_pairs")))
    return good.select("id", "name", F.inline(pair_rows(F.col("_pairs"))))


def sheet_pairs_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`sheet_pairs`, but a good sheet without pairs keeps one row
    with null subject and score."""
    good = score_sheets(spark, data_dir).where(~sheet_is_bad(F.col("_pairs")))
    return good.select("id", "name", F.inline_outer(pair_rows(F.col("_pairs"))))


def sheet_pairs_sql(spark: SparkSession, data_dir: str, left: bool = False) -> DataFrame:
    """The pair expansion written in SQL with the ``score_pairs`` table function."""
    register_score_pairs(spark)
    sheets = read_table(spark, data_dir, "score_sheets")
    bad = "exists(transform(filter(split(coalesce(scores, ''), ',', -1), x -> x != ''), " \
          "x -> instr(x, ':') > 0 AND substring(x, instr(x, ':') + 1) RLIKE '^[+-]?[0-9]+\\\\z' " \
          "AND try_cast(substring(x, instr(x, ':') + 1) AS INT) IS NOT NULL), v -> NOT v)"
    join = "LEFT JOIN LATERAL score_pairs(s.scores) p ON true" if left else ", LATERAL score_pairs(s.scores) p"
    return spark.sql(
        f"SELECT s.id, s.name, p.subject, p.score FROM {{sheets}} s {join} WHERE NOT {bad}",
        sheets=sheets)


def sheet_rows(spark: SparkSession, data_dir: str, split: Callable[[str | None], Iterable[tuple]], columns: str, left: bool = False) -> DataFrame:
    """Every good sheet with the rows that a user's own ``split`` makes of its scores;
    with ``left``, sheets without rows are kept, padded with nulls."""
    name = register_splitter(spark, "split_scores", split, columns)
    good = score_sheets(spark, data_dir).where(~sheet_is_bad(F.col("_pairs")))
    join = "LEFT JOIN LATERAL {f}(s.scores) p ON true" if left else ", LATERAL {f}(s.scores) p"
    return spark.sql("SELECT s.id, s.name, p.* FROM {sheets} s " + join.replace("{f}", name), sheets=good)


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the same tables, used by the tests.

TOP2_PER_SUBJECT_SQL = """
SELECT subject, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT subject, score, row_number() OVER (PARTITION BY subject ORDER BY score DESC) AS rank
  FROM exam_scores WHERE score IS NOT NULL
) WHERE rank <= 2"""

AVG_PER_SUBJECT_SQL = "SELECT subject, avg(score) AS avg_score FROM exam_scores GROUP BY subject"

_PIECES_SQL = r"""
pieces AS (
  SELECT id, name, scores, ord, piece,
    strpos(piece, ':') AS pos
  FROM (
    SELECT id, name, scores, generate_subscripts(parts, 1) AS ord, unnest(parts) AS piece
    FROM (SELECT id, name, scores, string_split(coalesce(scores, ''), ',') AS parts FROM score_sheets)
  ) WHERE piece <> ''
),
typed AS (
  SELECT *, CASE WHEN pos > 0 THEN piece[1:pos - 1] END AS subject,
    CASE WHEN pos > 0 AND regexp_full_match(piece[pos + 1:], '[+-]?[0-9]+')
         THEN try_cast(piece[pos + 1:] AS INTEGER) END AS score
  FROM pieces
),
bad AS (SELECT DISTINCT id FROM typed WHERE score IS NULL)"""

SHEET_PAIRS_SQL = "WITH " + _PIECES_SQL + """
SELECT id, name, subject, score FROM typed WHERE id NOT IN (SELECT id FROM bad)"""

SHEET_PAIRS_LEFT_SQL = "WITH " + _PIECES_SQL + """
SELECT id, name, subject, score FROM typed WHERE id NOT IN (SELECT id FROM bad)
UNION ALL
SELECT id, name, NULL, NULL FROM score_sheets
WHERE id NOT IN (SELECT id FROM typed)"""

BAD_SHEETS_SQL = "WITH " + _PIECES_SQL + """
SELECT id, scores FROM score_sheets WHERE id IN (SELECT id FROM bad)"""


TOP2_RETRACT_CHANGELOG_SQL = """
WITH a AS (
  SELECT *, max(score) OVER w AS top1, max(score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old1
  FROM score_feed WHERE score IS NOT NULL AND subject IS NOT NULL WINDOW w AS (PARTITION BY subject ORDER BY arr, seq)
), b AS (
  SELECT *, CASE WHEN old1 IS NOT NULL THEN least(score, old1) END AS runner_up FROM a
), c AS (
  SELECT *, max(runner_up) OVER w AS top2, max(runner_up) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old2
  FROM b WINDOW w AS (PARTITION BY subject ORDER BY arr, seq)
)
SELECT arr, seq, false AS is_add, subject, old1 AS score, 1 AS rank FROM c WHERE old1 <> top1
UNION ALL SELECT arr, seq, true, subject, top1, 1 FROM c WHERE old1 IS DISTINCT FROM top1
UNION ALL SELECT arr, seq, false, subject, old2, 2 FROM c WHERE old2 <> top2
UNION ALL SELECT arr, seq, true, subject, top2, 2 FROM c WHERE old2 IS DISTINCT FROM top2"""

BUCKET_TARGET_ROWS = 1_000_000
TOP1, TOP2 = Running("top1", "max", "score"), Running("top2", "max", "runner_up")
TOP2_STATE = "subject STRING, top1 DOUBLE, top2 DOUBLE"


def top2_changelog_step(batch: DataFrame, state: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """Changes of each subject's running top two scores in one micro-batch;
    carries the two scores.

    The second largest score so far (repeats counted) is the largest of what each
    row left over: the lower one of its score and the largest before it. So both
    ranks are running maxima and a subject's rows never meet in one task.
    """
    order = ["arr", "seq"]
    s = batch.where("score is not null and subject is not null")
    bucket = time_bucket("arr", bucket_seconds_for(s, ["subject"], "arr", BUCKET_TARGET_ROWS))
    r = running_aggregates(s, ["subject"], order, bucket, [TOP1], previous=True, carried=state)
    r = keep(r.withColumn("runner_up", F.when(F.col("top1_prev").isNotNull(), F.least("score", "top1_prev")))
             .withColumnRenamed("top1", "now1").withColumnRenamed("top1_prev", "old1"))
    ranked = running_aggregates(r, ["subject"], order, bucket, [TOP2], previous=True, carried=state)

    def change(is_add: bool, rank: int, score: str, changed):
        row = F.struct(F.lit(is_add).alias("is_add"), F.col("subject"), F.col(score).alias("score"), F.lit(rank).alias("rank"))
        return F.when(changed & F.col(score).isNotNull(), row)

    changed1, changed2 = ~F.col("old1").eqNullSafe(F.col("now1")), ~F.col("top2_prev").eqNullSafe(F.col("top2"))
    changes = F.array(change(False, 1, "old1", changed1), change(False, 2, "top2_prev", changed2),
                      change(True, 1, "now1", changed1), change(True, 2, "top2", changed2))
    return (ranked.select("arr", "seq", F.inline(F.array_compact(changes))),
            carry_totals(r, ["subject"], [TOP1, TOP2], state))


def top2_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of each subject's running top two scores over the score feed as a
    stream: the old score at a rank is withdrawn, then the new one added."""
    root = drain(spark, data_dir, "score_feed", TOP2_STATE, top2_changelog_step)
    return results_of(spark, root, "arr TIMESTAMP, seq BIGINT, is_add BOOLEAN, subject STRING, score DOUBLE, rank INT")


# --- standings that follow corrections ------------------------------------------

CURRENT_SCORES = "subject STRING, student_id BIGINT, arr TIMESTAMP, seq BIGINT, score DOUBLE"
CURRENT_KEYS = ["subject", "student_id"]
STANDINGS = [COUNT, AVERAGE, TOP_TWO]


def standings_step(aggregates: list[Accumulator]):
    """Each student's newest score per subject, and what ``aggregates`` make of them.

    A correction takes an earlier score out again, which a mean or a top two
    cannot do. So they are accumulated anew, but only over the buckets of students
    that the batch touches; a subject's result is merged from all buckets.
    """
    def step(batch: DataFrame, state: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
        entries = batch.where("score is not null").select(*state.columns).unionByName(state)
        newest = F.max_by(F.struct("arr", "seq", "score"), F.struct("arr", "seq"))
        current = keep(entries.groupBy(*CURRENT_KEYS).agg(newest.alias("e")).select(*CURRENT_KEYS, "e.*"))
        by_bucket = current.withColumn("bucket", key_bucket(CURRENT_KEYS))
        return partial_states(by_bucket, ["bucket", "subject"], "score", aggregates), current

    return step


def standings_of(spark: SparkSession, root: str, aggregates: list[Accumulator]) -> DataFrame:
    states = current_results(spark, root, "bucket INT, subject STRING, states STRING")
    return merged_states(states.select("subject", "states"), ["subject"], aggregates)


def live_standings(spark: SparkSession, data_dir: str, aggregates: list[Accumulator] | None = None) -> DataFrame:
    """One row per subject over the score feed as a stream: number of students,
    mean and two best of their current scores, or what other ``aggregates`` give."""
    aggregates = aggregates or STANDINGS
    root = drain(spark, data_dir, "score_feed", CURRENT_SCORES, standings_step(aggregates), keys=CURRENT_KEYS, results_replace=True)
    return standings_of(spark, root, aggregates)


LIVE_STANDINGS_SQL = """
WITH newest AS (
  SELECT subject, arg_max(score, (arr, seq)) AS score FROM score_feed WHERE score IS NOT NULL GROUP BY subject, student_id
), r AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY score DESC) AS n FROM newest)
SELECT subject, count(*) AS students, avg(score) AS avg_score, max(score) AS best_score, max(score) FILTER (WHERE n = 2) AS second_score
FROM r GROUP BY subject"""


def _land_sheets(spark: SparkSession, data_dir: str, left: bool) -> DataFrame:
    from pyspark import StorageLevel

    from rivulet.session import fresh_dir

    base = fresh_dir(spark, "score-sheets")
    sheets = score_sheets(spark, data_dir).withColumn("_bad", sheet_is_bad(F.col("_pairs")))
    sheets.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sheets.where("_bad").select("id", "scores").write.mode("overwrite").parquet(f"{base}/quarantine")
        explode = F.inline_outer if left else F.inline
        (sheets.where(~F.col("_bad")).select("id", "name", explode(pair_rows(F.col("_pairs"))))
         .write.mode("overwrite").parquet(f"{base}/pairs"))
    finally:
        sheets.unpersist()
    return spark.read.schema("id DECIMAL(10,2), name STRING, subject STRING, score INT").parquet(f"{base}/pairs")


def sheet_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair rows of good sheets and the bad sheets' quarantine
    (``id, scores``) from one read of the sheets; return the pairs table."""
    return _land_sheets(spark, data_dir, left=False)


def sheet_pairs_left_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`sheet_pairs_job`, keeping good sheets without pairs as one
    null-padded row."""
    return _land_sheets(spark, data_dir, left=True)
