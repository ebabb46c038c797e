"""Text outputs by key: same layout as Spark's partitioned writer, at a cost that allows very many of them."""

import glob
import tempfile
import time

from pyspark.sql import functions as F

from tidewatch.plans.exports import write_outputs


def test_outputs_hold_every_line_in_order(spark):
    target = tempfile.mkdtemp(prefix="outputs-")
    names = ["198.18.0.1", "a/b=c%d:e", "é [x]", "", None]
    rows = [(k, names[k % 5], None if k == 7 else f"line {k}\n  ü") for k in range(2_000)]  # made up
    lines = spark.createDataFrame(rows, "position int, source string, line string").withColumn("poll", F.lit(3))
    for place in (target + "/out", "file://" + target + "/uri"):
        write_outputs(lines, ["poll", "source"], ["position"], place)
        folder = place.removeprefix("file://")
        read = spark.read.schema("value string, poll int, source string").option("lineSep", "\0").text(place)
        assert {tuple(r) for r in read.select("poll", "source").distinct().collect()} == {(3, n or None) for n in names}
        for value, kept in (("198.18.0.1", [names[0]]), ("__HIVE_DEFAULT_PARTITION__", ["", None])):
            parts = sorted(glob.glob(f"{folder}/poll=3/source={value}/part-*"))
            text = "".join(open(p, encoding="utf-8").read() for p in parts)
            assert text == "".join((line or "") + "\n" for _, name, line in rows if name in kept)


def test_many_small_outputs_take_little_time(spark):
    lines = spark.range(6_000).select(F.col("id").alias("source"), F.lit("x").alias("line"))
    start = time.monotonic()
    write_outputs(lines, ["source"], ["source"], tempfile.mkdtemp(prefix="outputs-") + "/out")
    assert time.monotonic() - start < 20
