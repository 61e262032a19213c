"""Numbered lines of text files, wherever the files are cut."""

import pytest

from tidemark.sources.behavior import parse_valid
from tidemark.sources.text import read_ordered_lines, write_ordered_lines

# Made up for this test: empty lines, spaces, a carriage return and repeated lines.
LINES = ["user,item", "", "  two  ", "a\rb", "1,2,3,pv,100", "1,2,3,pv,100", "", "last\r"] * 40


@pytest.mark.parametrize("files", [1, 3, 7])
def test_lines_keep_their_order(spark, scratch, files):
    df = spark.createDataFrame(list(enumerate(LINES)), "seq long, value string")
    write_ordered_lines(df.repartition(5), f"{scratch}/{files}", files=files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
        rows = read_ordered_lines(spark, f"{scratch}/{files}").collect()
        records = parse_valid(read_ordered_lines(spark, f"{scratch}/{files}", order="seq")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["value"] for r in sorted(rows)] == LINES and sorted(r["line_no"] for r in rows) == list(range(len(LINES)))
    assert sorted(r["seq"] for r in records) == [i for i, line in enumerate(LINES) if line.startswith("1,2")]
