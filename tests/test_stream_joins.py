"""Stream joins and filters equal their batch forms over several batches."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

from rivulet.plans import clicks, orders
from rivulet.plans import orders as plans_orders
from rivulet.sources.orders import orders_of, parse_order_lines
from rivulet.streaming.joins import hot_products, clicks_of_user_stream, product_join_stream, product_join_ttl_stream
from rivulet.streaming.runner import run_available
from rivulet.tables import SCHEMAS
from tests.helpers import bag


def _feed(table_path, folder, parts, order):
    t = pq.read_table(table_path)
    t = t.take(pc.sort_indices(t, sort_keys=[(c, "ascending") for c in order]))
    os.makedirs(folder)
    for i in range(parts):
        lo, hi = t.num_rows * i // parts, t.num_rows * (i + 1) // parts
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        stamp = time.time() - 1000 + i
        os.utime(p, (stamp, stamp))


def _drain(spark, df, base):
    out = os.path.join(base, "out")
    run_available(df.writeStream.option("checkpointLocation", os.path.join(base, "ckpt"))
                  .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch_id={i}")))
    return spark.read.parquet(out).drop("batch_id")


def _stream(spark, folder, table):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_clicks_of_user_stream(spark, small):
    base = tempfile.mkdtemp(prefix="rivulet-sj-")
    _feed(f"{small}/click_msgs.parquet", f"{base}/msgs", 3, ["msg_time", "msg_offset"])
    got = _drain(spark, clicks_of_user_stream(_stream(spark, f"{base}/msgs", "click_msgs"), "zeta_crawler"), base)
    assert bag(got.collect()) == bag(clicks.clicks_of_user(spark, small).collect())


def test_product_joins_stream(spark, small):
    base = tempfile.mkdtemp(prefix="rivulet-sj-")
    _feed(f"{small}/order_feed.parquet", f"{base}/orders", 3, ["arr", "seq"])
    _feed(f"{small}/product_feed.parquet", f"{base}/products", 3, ["arr", "seq"])
    plain = _drain(spark, product_join_stream(orders_of(parse_order_lines(_stream(spark, f"{base}/orders", "order_feed"))),
                                              _stream(spark, f"{base}/products", "product_feed")),
                   os.path.join(base, "plain"))
    assert bag(plain.collect()) == bag(orders.product_join(spark, small).collect())
    ttl = _drain(spark, product_join_ttl_stream(orders_of(parse_order_lines(_stream(spark, f"{base}/orders", "order_feed"))),
                                                _stream(spark, f"{base}/products", "product_feed")),
                 os.path.join(base, "ttl"))
    assert bag(ttl.collect()) == bag(orders.product_join_ttl(spark, small).collect())


def test_hot_products_spread_by_their_share(spark, small):
    # Of 3,000 orders, product 7 has a third, product 8 a tenth and each other one very few.
    orders = spark.range(3000).selectExpr("id as seq", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN 8 ELSE 1000 + id END AS product_id")
    copies = {r.product_id: r.copies for r in hot_products(orders, 8).collect()}
    assert copies[7] == 8 and 2 <= copies[8] <= 4 and set(copies) == {7, 8}

    base = tempfile.mkdtemp(prefix="rivulet-sj-")
    _feed(f"{small}/order_feed.parquet", f"{base}/orders", 3, ["arr", "seq"])
    _feed(f"{small}/product_feed.parquet", f"{base}/products", 3, ["arr", "seq"])
    hot = spark.createDataFrame([(100, 5), (101, 2)], "product_id BIGINT, copies INT")
    got = _drain(spark, product_join_stream(orders_of(parse_order_lines(_stream(spark, f"{base}/orders", "order_feed"))),
                                            _stream(spark, f"{base}/products", "product_feed"), hot), base)
    assert bag(got.collect()) == bag(plans_orders.product_join(spark, small).collect())
