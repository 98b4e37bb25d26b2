"""Click messages: strict JSON decoding with a quarantine for the rest.

A message decodes to a click when its payload is exactly one JSON object with
nothing after it, and each of ``user``, ``url`` and ``cTime`` (exact,
case-sensitive keys) is a JSON string, JSON null or absent. Anything else -
a null payload, empty or truncated text, trailing garbage, a non-object, a
non-string field - is undecodable and goes to the quarantine instead.

Decoding runs inside the JVM: the payload is parsed once into a VARIANT
(``try_parse_json``) and the fields are read from it, so no row leaves Spark's
generated code for Python. The same function serves batch and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Objects may repeat a key: its last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

CLICK_FIELDS = ("user", "url", "cTime")
CLICK_SCHEMA = "user STRING, url STRING, cTime STRING"

# JSON whitespace, then the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _wrapped(payload: Column) -> Column:
    # The parser stops after the first complete value and ignores what
    # follows. Wrapping the payload as the first element of a two-element
    # array makes anything after the object a syntax error inside the array,
    # and a second value shows up as an extra element.
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(",0]")))


def _string_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value) | (F.schema_of_variant(value) == "STRING")


def _decoded(payload: Column, w: Column) -> Column:
    """Struct ``<is_click, v>`` from the wrapped parse ``w``; ``v`` holds the
    three fields read as strings in one pass over the object."""
    # A payload can close the array itself and go on (``{...},0] more``). It
    # cannot close an object in the same way, so it must parse as a field too.
    whole = ~payload.contains("]") | F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull()
    shape_ok = (
        payload.rlike(_OBJECT_START)
        & whole
        & w.isNotNull()
        & (F.try_variant_get(w, "$[1]", "int") == 0)
        & F.try_variant_get(w, "$[2]", "variant").isNull()
    )
    ok = shape_ok
    for f in CLICK_FIELDS:
        ok = ok & _string_or_null(F.try_variant_get(w, f"$[0].{f}", "variant"))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("is_click"),
                    F.try_variant_get(w, "$[0]", "struct<user:string,url:string,cTime:string>").alias("_v"))


def decode_click_messages(msgs: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``is_click`` and the decoded ``user``, ``url``, ``cTime`` columns.

    Works on any DataFrame with a string payload column, batch or streaming.
    The fields are null wherever ``is_click`` is false.

    The payload is parsed exactly once per row: the parse is bound to a
    lambda variable of a one-element ``transform`` and the resulting struct is
    expanded with ``inline``. (Written as plain column expressions, every
    check would repeat the parse, and a filter on ``is_click`` pushed below
    the projection would repeat it again.)
    """
    p = F.col(payload)
    one = F.transform(F.array(_wrapped(p)), lambda w: _decoded(p, w))
    # The parser takes this setting over when the columns are added. Streams add them again in
    # their own session, see ``streaming.runner.stream_session``.
    conf = msgs.sparkSession.conf
    before = conf.get(REPEATED_KEYS)
    conf.set(REPEATED_KEYS, "true")
    try:
        out = msgs.select("*", F.inline(one))
    finally:
        conf.set(REPEATED_KEYS, before)
    return out.select(*msgs.columns, "is_click",
                      *[F.when(F.col("is_click"), F.col("_v")[f]).alias(f) for f in CLICK_FIELDS])


def clicks_of(decoded: DataFrame, *keep: str) -> DataFrame:
    """The decoded clicks, with ``keep`` columns of the message in front."""
    return decoded.where("is_click").select(*keep, *CLICK_FIELDS)


def quarantine_of(decoded: DataFrame) -> DataFrame:
    """The undecodable messages: offset and raw payload."""
    return decoded.where(~F.col("is_click")).select("msg_offset", "payload")


def read_click_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as a stream of raw click messages in the table layout
    (``msg_offset, msg_partition, msg_time, payload``). Needs the Kafka
    connector on the classpath."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("payload"),
    )


def csv_message_value(*cols: str, quote_edge_spaces: bool = False) -> Column:
    """One CSV line from columns: a field holding a comma, double quote or
    line break (or, with ``quote_edge_spaces``, a leading or trailing space) is
    quoted with inner quotes doubled, null is an empty field, nothing is
    trimmed. Native string functions only."""
    needs_quotes = '[,"\r\n]|^ | $' if quote_edge_spaces else '[,"\r\n]'
    parts = []
    for c in cols:
        v = F.col(c).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
        parts.append(F.when(v.isNull(), F.lit(""))
                     .when(v.rlike(needs_quotes), quoted)
                     .otherwise(v))
    return F.concat_ws(",", *parts)
