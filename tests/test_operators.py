"""Operators checked against brute-force Python over small generated rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickbars.operators.ordered import first_n, latest_by, prefix_max_before, with_previous

from pyref import rows


def generated(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        key = rnd.choice(["HOT"] * 6 + ["a", "b", None])          # one key holds most rows
        order = rnd.randint(0, 60)
        value = rnd.choice([None, rnd.randint(0, 50)])
        data.append((i, key, order, value))
    return data, spark.createDataFrame(data, "id int, k string, o int, v int")


def test_prefix_max_before_matches_brute_force(spark):
    data, df = generated(spark)
    out = prefix_max_before(df, group=["k"], order=["o", "id"], bucket=F.floor(F.col("o") / 7),
                            value="v", out="m")
    got = {r["id"]: r["m"] for r in out.collect()}
    for i, k, o, _ in data:
        earlier = [v for (j, k2, o2, v) in data if k2 == k and (o2, j) < (o, i) and v is not None]
        assert got[i] == (max(earlier) if earlier else None), i


def test_prefix_max_over_whole_table(spark):
    data, df = generated(spark, seed=11)
    out = prefix_max_before(df, group=[], order=["o", "id"], bucket=F.floor(F.col("o") / 10), value="v", out="m")
    got = {r["id"]: r["m"] for r in out.collect()}
    for i, _, o, _ in data:
        earlier = [v for (j, _, o2, v) in data if (o2, j) < (o, i) and v is not None]
        assert got[i] == (max(earlier) if earlier else None)


def test_with_previous_matches_brute_force(spark):
    data, df = generated(spark, seed=3)
    out = with_previous(df, group=["k"], order=["o", "id"], bucket=F.floor(F.col("o") / 5), values=["v"])
    got = {r["id"]: (r["has_previous"], r["prev_v"]) for r in out.collect()}
    for i, k, o, _ in data:
        before = sorted(((o2, j, v) for (j, k2, o2, v) in data if k2 == k and (o2, j) < (o, i)))
        expect = (True, before[-1][2]) if before else (False, None)
        assert got[i] == expect, i


def test_first_n_and_latest(spark):
    data, df = generated(spark, seed=5)
    got = rows(first_n(df, group=["k"], order=["o", "id"], n=3).select("k", "rank", "id"))
    expect = []
    for k in {d[1] for d in data}:
        ordered = sorted((o, i) for (i, k2, o, _) in data if k2 == k)
        expect += [(k, r + 1, i) for r, (_, i) in enumerate(ordered[:3])]
    assert got == sorted(expect, key=lambda t: tuple((x is not None, x) for x in t))
    latest = {r["k"]: r["id"] for r in latest_by(df, group=["k"], order=["o", "id"], values=["id"]).collect()}
    for k in {d[1] for d in data}:
        assert latest[k] == max((o, i) for (i, k2, o, _) in data if k2 == k)[1]


def test_compaction_keeps_rows_and_lessens_files(spark, tmp_path):
    from tickbars.sources.tables import append_by_symbol, compact_by_symbol, compacted_path, read_table
    table, schema = str(tmp_path / "table"), "price DOUBLE, symbol STRING"
    rows = [(1.0, "0417"), (1.0, "0417"), (2.0, None), (3.0, " A")]
    assert compacted_path(spark, table) == table
    for _ in range(3):
        append_by_symbol(spark.createDataFrame(rows, schema), table)
    for _ in range(2):
        compact = compact_by_symbol(spark, table, schema)
        assert compacted_path(spark, table) == compact
        got = [tuple(r) for r in read_table(spark, compact, schema).collect()]
        assert sorted(got, key=str) == sorted(3 * rows, key=str)
        assert len(list((tmp_path / "table_copies").glob(f"{compact.rsplit('/', 1)[1]}/*/*.parquet"))) == 3


def test_tables_of_many_folders_have_no_checksum_files(spark, tmp_path):
    """Each checksum file costs as much time as the small file beside it."""
    from tickbars.sources.tables import append_by_symbol, overwrite_by_symbol, overwrite_symbols
    for write in (append_by_symbol, overwrite_by_symbol, overwrite_symbols):
        table = tmp_path / write.__name__
        write(spark.range(50).selectExpr("id", "concat('S', id) AS symbol"), str(table))
        assert len(list(table.glob("symbol=*/*.parquet"))) == 50
        assert not list(table.rglob("*.crc"))


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    from tickbars.sources.tables import read_if_present
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "damaged")).count()
