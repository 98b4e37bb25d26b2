import collections
import datetime
import decimal


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def same(df, con, sql):
    got, want = bag(df.collect()), bag(con.execute(sql).fetchall())
    assert got == want, f"only ours {list((got - want).elements())[:3]} only DuckDB {list((want - got).elements())[:3]}"
