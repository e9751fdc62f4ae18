"""The bucketed order-dependent operators agree with a plain sequential scan,
whatever the bucket size, and file readers number rows in file order across
many splits."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.ordered import carry_forward, previous_value, running_sum
from strata.sources.files import read_csv_records, read_lines


def _rows(seed=7, keys=3, n=200):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        pos = 0
        for _ in range(n if k == 0 else n // 10):  # key 0 holds most rows
            pos += rnd.randint(1, 4)
            mark = rnd.choice([None, None, None, rnd.randint(0, 50), -1])
            rows.append((f"k{k}", pos, mark, rnd.randint(-5, 9)))
    return rows


@pytest.mark.parametrize("bucket_width", [1, 5, 37, 10_000])
def test_carry_previous_running_match_scan(spark, bucket_width):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, pos long, mark long, v long")
    bucket = F.floor(F.col("pos") / F.lit(bucket_width))
    marker = F.when(F.col("mark").isNotNull(), F.struct(F.when(F.col("mark") >= 0, F.col("mark")).alias("m")))
    out = carry_forward(df, ["k"], "pos", marker, bucket, "carried")
    out = previous_value(out, ["k"], "pos", "v", bucket, "prev_v")
    out = running_sum(out, ["k"], "pos", F.col("v"), bucket, "total")
    got = {(r.k, r.pos): (r.carried, r.prev_v, r.total) for r in out.collect()}

    expected = {}
    for key in sorted({r[0] for r in rows}):
        carried, prev, total = None, None, 0
        for _, pos, mark, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if mark is not None:
                carried = (mark if mark >= 0 else None,)
            total += v
            expected[(key, pos)] = (carried, prev, total)
            prev = v
    normalized = {
        key: ((tuple(c) if c is not None else None), p, t) for key, (c, p, t) in got.items()
    }
    assert normalized == expected


def test_read_lines_numbers_across_splits(spark, scratch):
    path = f"{scratch}/lines"
    import os

    os.makedirs(path)
    expected = {}
    for f in range(3):
        lines = [("" if i % 17 == 0 else f"file{f} line {i} " + "x" * (i % 40)) for i in range(1, 3000)]
        with open(f"{path}/f{f}.txt", "w") as handle:
            handle.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines, start=1):
            expected[(f"f{f}.txt", i)] = line
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = read_lines(spark, path)
        assert df.rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_read_csv_records_keeps_quoted_breaks(spark, scratch):
    import os

    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w", newline="") as handle:
        handle.write('IPAddress-h\nx,y\n"a\r\nb",z\n"q""x"\n""\n  pad \n')
    got = [(r.record_no, r.cell) for r in read_csv_records(spark, f"{scratch}/csv").orderBy("record_no").collect()]
    assert got == [(1, "IPAddress-h"), (2, "x"), (3, "a\r\nb"), (4, 'q"x'), (5, None), (6, "  pad ")]
