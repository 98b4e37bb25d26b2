from pyspark.sql import functions as F

from rivulet.sources.clicks import clicks_of, csv_message_value, decode_click_messages, quarantine_of
from rivulet.sources.orders import bad_lines_of, orders_of, parse_order_lines
from rivulet.functions.timefmt import parse_strict_time, parse_time_or_epoch


def test_click_payload_rules(spark):
    # Made-up messages for the test: one valid click per accepted shape, and
    # one per kind of defect.
    payloads = [
        (1, '{"user":"Mary","url":"./home","cTime":"2022-02-02 12:00:00"}', True),
        (2, '{"cTime":"x","url":"./a","user":" Bob ","ref":"./r"}', True),
        (3, '{"user":null,"url":"./a"}', True),
        (4, '{"user":"a","ctime":"2022-02-02 12:00:00"}', True),
        (5, ' {"user":"a"}\n', True),
        (6, '{"user":"\\u4e1c\\ud83d\\ude00"}', True),
        (7, '{"user":"a"} trailing', False),
        (8, '{"user":"a"}{"b":1}', False),
        (9, '{"user":"a","url":"./pro', False),
        (10, '', False),
        (11, None, False),
        (12, '[{"user":"a"}]', False),
        (13, '{"user":1}', False),
        (14, '{"user":"a","cTime":17}', False),
        (15, '"just text"', False),
        (16, '{"user":{"x":1}}', False),
    ]
    df = spark.createDataFrame([(i, p) for i, p, _ in payloads], "msg_offset long, payload string")
    decoded = decode_click_messages(df)
    got = {r.msg_offset: r.is_click for r in decoded.collect()}
    assert got == {i: ok for i, _, ok in payloads}
    rows = {r.msg_offset: r for r in clicks_of(decoded, "msg_offset").collect()}
    assert rows[2].user == " Bob " and rows[2].cTime == "x"
    assert rows[3].user is None and rows[3].url == "./a"
    assert rows[4].cTime is None
    assert rows[6].user == "东\U0001F600"
    assert sorted(r.msg_offset for r in quarantine_of(decoded).collect()) == [i for i, _, ok in payloads if not ok]


def test_strict_time(spark):
    texts = ["2025-06-02 06:00:00", "2025-06-02T06:00:00", "2025-02-30 06:00:00", "1748844000", "",
             " 2025-06-02 06:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(F.unix_seconds(parse_strict_time("t")).alias("a"),
                    F.unix_seconds(parse_time_or_epoch("t")).alias("b")).collect()
    assert [r.a for r in out] == [1748844000, None, None, None, None, None, None]
    assert [r.b for r in out] == [1748844000, 0, 0, 0, 0, 0, 0]


def test_order_line_rules(spark):
    # Made-up order lines: valid ones and one per defect.
    lines = [
        (1, "Ann,100,3,2022-02-17 16:18:20", True),
        (2, "Ann,+100,-3,2022-02-17 16:18:20,extra", True),
        (3, ",7,0,2022-02-17 16:18:20", True),
        (4, "Ann,100, 3,2022-02-17 16:18:20", False),
        (5, "Ann,100,x3,2022-02-17 16:18:20", False),
        (6, "Ann,Lee,100,3,2022-02-17 16:18:20", False),
        (7, "Ann,100,3,2022-02-17T16:18:20", False),
        (8, "Ann,100,3", False),
        (9, "", False),
        (10, "Ann,100,99999999999,2022-02-17 16:18:20", False),
    ]
    df = spark.createDataFrame([(i, None, l) for i, l, _ in lines], "seq long, arr timestamp, line string")
    parsed = parse_order_lines(df)
    good = {r.seq: r for r in orders_of(parsed).collect()}
    assert sorted(good) == [i for i, _, ok in lines if ok]
    assert good[2].product_id == 100 and good[2].amount == -3
    assert good[3].user == ""
    assert sorted(r.seq for r in bad_lines_of(parsed).collect()) == [i for i, _, ok in lines if not ok]


def test_csv_value_quoting(spark):
    df = spark.createDataFrame([("a", 'b,"c"', None), (" x ", "line\nbreak", "")], "a string, b string, c string")
    plain = [r.v for r in df.select(csv_message_value("a", "b", "c").alias("v")).collect()]
    edged = [r.v for r in df.select(csv_message_value("a", "b", "c", quote_edge_spaces=True).alias("v")).collect()]
    assert plain == ['a,"b,""c""",', ' x ,"line\nbreak",']
    assert edged[1] == '" x ","line\nbreak",'


def test_quarantine_law_on_odd_tables(spark, odd):
    from rivulet.plans import scores
    from rivulet.tables import read_table

    msgs = read_table(spark, odd, "click_msgs")
    decoded = decode_click_messages(msgs)
    good = {r.msg_offset for r in clicks_of(decoded, "msg_offset").collect()}
    bad = {r.msg_offset for r in quarantine_of(decoded).collect()}
    assert not good & bad and len(good) + len(bad) == msgs.count()

    lines = read_table(spark, odd, "order_feed")
    parsed = parse_order_lines(lines)
    ok = {r.seq for r in orders_of(parsed).collect()}
    ko = {r.seq for r in bad_lines_of(parsed).collect()}
    assert not ok & ko and len(ok) + len(ko) == lines.count()

    sheets = read_table(spark, odd, "score_sheets")
    bad_ids = {r.id for r in scores.bad_sheets(spark, odd).collect()}
    left_ids = {r.id for r in scores.sheet_pairs_left(spark, odd).collect()}
    assert not bad_ids & left_ids and len(bad_ids) + len(left_ids) == sheets.count()


def test_objects_may_repeat_a_key(spark):
    # Messages made up for the test.
    rows = [('{"x":1,"x":2,"user":"a"}',), ('{"user":"a","user":"b"}',)]
    decoded = decode_click_messages(spark.createDataFrame(rows, "payload STRING"))
    assert [(r.is_click, r.user) for r in decoded.collect()] == [(True, "a"), (True, "b")]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
