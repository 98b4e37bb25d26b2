"""Streaming arrival-time windows equal the batch windows that the final
watermark has closed, over several micro-batches."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.plans import sensors
from rivulet.streaming.runner import run_available
from rivulet.tables import SCHEMAS
from tests.helpers import bag

BATCH = {
    "tumble_avg": (sensors.arrival_tumble_avg, "window_end"),
    "tumble_max": (sensors.arrival_tumble_max, None),
    "slide_count": (sensors.arrival_slide_count, "window_end"),
    "hop_count": (sensors.arrival_hop_count, None),
    "session_count": (sensors.arrival_session_count, "session_end"),
}
SIZES = {"tumble_avg": 5, "tumble_max": 5, "slide_count": 8, "hop_count": 4}


@pytest.mark.parametrize("kind", sorted(BATCH))
def test_arrival_windows_stream(spark, small, kind):
    t = pq.read_table(f"{small}/sensor_readings.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("arr", "ascending"), ("seq", "ascending")]))
    base = tempfile.mkdtemp(prefix="rivulet-arr-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    for i in range(3):
        lo, hi = t.num_rows * i // 3, t.num_rows * (i + 1) // 3
        p = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        os.utime(p, (time.time() - 100 + i,) * 2)
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(base, "out")
    run_available(sensors.arrival_windows_stream(stream, kind).writeStream.outputMode("append")
                  .option("checkpointLocation", os.path.join(base, "ckpt"))
                  .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch_id={i}")))
    got = spark.read.parquet(out).drop("batch_id")
    fn, end_col = BATCH[kind]
    want = fn(spark, small)
    last = spark.read.parquet(f"{small}/sensor_readings.parquet").agg(F.max("arr")).first()[0]
    end = F.col(end_col) if end_col else F.col("window_start") + F.expr(f"INTERVAL {SIZES[kind]} SECONDS")
    want = want.where(end <= F.lit(last))
    assert bag(got.collect()) == bag(want.collect())
