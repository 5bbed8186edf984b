"""Line numbers of delivered files that several tasks read."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillstar.sources import delivered_files


def test_one_file_is_read_by_several_tasks_with_right_line_numbers(spark, workdir):
    os.makedirs(f"{workdir}/feed")
    contents = {"large.csv": [f"line {i}" * (1 + i % 9) for i in range(20_000)], "small.csv": ["a", "", "b\rc", ""], "one.csv": ["x"]}
    for name, lines in contents.items():
        with open(f"{workdir}/feed/{name}", "w", newline="") as file:
            file.write("\r\n".join(lines) if name == "small.csv" else "\n".join(lines) + "\n")
    open(f"{workdir}/feed/empty.csv", "w").close()
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        lines = delivered_files.read_delivered_lines(spark, f"{workdir}/feed")
        got = {(r["source_file"], r["line_no"]): r["line"] for r in lines.collect()}
        parts = spark.read.option("lineSep", "\n").text(f"{workdir}/feed").select(F.col("_metadata.file_block_start")).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert parts > 5
    want = {(name, i): line for name, lines in contents.items() for i, line in enumerate(lines, 1)}
    del want["small.csv", 4]
    assert got == want


def test_a_files_text_is_split_once_into_its_lines(spark):
    contents = {"": [], "\n": [""], "\r\n": [""], "a": ["a"], "a\n": ["a"], "a\r\n": ["a"], "a\n\n": ["a", ""], "a\n\r\nb\r": ["a", "", "b\r"],
                "é\r\r\n": ["é\r"]}
    files = spark.createDataFrame([(repr(text), dt.datetime(2020, 1, 1), text) for text in contents],
                                  "source_file string, received_at timestamp, content string")
    lines = delivered_files.lines_of_files(files)
    got = {(r["source_file"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got == {(repr(text), i): line for text, want in contents.items() for i, line in enumerate(want, 1)}
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
