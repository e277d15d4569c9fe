"""CSV files with line breaks inside quoted values, read by many tasks. All rows are made up for the tests."""

from __future__ import annotations

import csv
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from unirecord.sources.csvrecords import UnbalancedQuotesError
from unirecord.sources.extracts import CSV_READ_OPTIONS, read_csv_extract


@pytest.fixture()
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(["ipp", "opposition", "date_recueil"])
        out.writerows(rows)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def random_rows(seed, n, longest):
    rnd = random.Random(seed)
    parts = ["a", "é", '"', ",", "\n", "\n\n", " ", "NULL", '",\n"']
    return [(f"8{i}", "".join(rnd.choices(parts, k=rnd.randrange(longest))) if rnd.random() < 0.5 else "oui", rnd.choice(["", "x\ny", "2020"]))
            for i in range(n)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_split_files_give_the_rows_that_were_written(spark, scratch_dir, small_blocks, end):
    files = [random_rows(1, 600, 12), random_rows(2, 5, 8000), [], random_rows(3, 300, 3)]
    for i, rows in enumerate(files):
        write(os.path.join(scratch_dir, f"{i}.csv"), rows, end)
    got = read_csv_extract(spark, scratch_dir, "research_optouts")
    assert rows_of(got) == Counter(tuple(v or None for v in r) for rows in files for r in rows)
    assert got.columns == ["ipp", "opposition", "date_recueil"]
    if end == "\n":
        assert rows_of(got) == rows_of(spark.read.options(**CSV_READ_OPTIONS).csv(scratch_dir))
    assert got.select(F.spark_partition_id().alias("task")).distinct().count() > 5


def test_one_file_in_one_block(spark, scratch_dir):
    rows = random_rows(4, 50, 10)
    write(os.path.join(scratch_dir, "a.csv"), rows)
    assert rows_of(read_csv_extract(spark, scratch_dir, "research_optouts")) == Counter(tuple(v or None for v in r) for r in rows)


def test_a_header_with_a_line_break_is_no_row(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as f:
        f.write('ipp,opposition,"date\nrecueil"\n81,"o\nui",2020\n\n82,non,\n')
    assert rows_of(read_csv_extract(spark, scratch_dir, "research_optouts")) == {("81", "o\nui", "2020"): 1, ("82", "non", None): 1}


def test_unbalanced_quotes_fail_the_read(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as f:
        f.write('ipp,opposition,date_recueil\n81,"oui,2020\n82,non,2021\n')
    with pytest.raises(UnbalancedQuotesError):
        read_csv_extract(spark, scratch_dir, "research_optouts").count()
