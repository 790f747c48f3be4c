"""CSV files with line breaks inside quoted fields, read in splits far smaller than a record."""

import csv
import os
import random
import tempfile

import pytest

from quayline.schemas import ROUTE_LEGS
from quayline.sources.csv import NULL_TOKENS, read_csv_table, write_csv

HEADER = [" Start Port ", "DESTINATION CITY", "country_iso", "Distance Km", "duration_minutes", "Risk Level"]
ODD = ['a\nb', '\n', 'one\r\ntwo', '"', '""\n"', "  padded ", "x,y", 'end"', "\n\n\n", "plain", "", "NA", "é\n名", "\ttab"]


def made_up_rows(seed, n):
    rng = random.Random(seed)
    return [[rng.choice(ODD) + rng.choice(["", "z"]), rng.choice(ODD), str(i), str(i / 2), "", rng.choice(ODD)] for i in range(n)]


def write(path, rows, end, header=HEADER, mark=""):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(mark)
        csv.writer(f, lineterminator=end).writerows([header, *rows])


def read(spark, path):
    rows = read_csv_table(spark, path, ROUTE_LEGS).orderBy("_ord").collect()
    assert [r._ord for r in rows] == list(range(len(rows)))
    return [(r.start_port, r.destination_city, r.country_iso, r.distance_km, r.risk_level) for r in rows]


def expected(rows):
    return [(*[None if v in NULL_TOKENS else v for v in r[:3]], float(r[3]), None if r[5] in NULL_TOKENS else r[5]) for r in rows]


@pytest.mark.parametrize("split", [60, 1000, 128 << 20])
def test_line_breaks_survive_in_order(spark, split):
    folder = tempfile.mkdtemp(prefix="csv-")
    parts = [made_up_rows(i, n) for i, n in enumerate((30, 0, 21, 1))]
    for i, rows in enumerate(parts):
        write(os.path.join(folder, f"part-{i}.csv"), rows, "\r\n" if i == 2 else "\n", mark="﻿" if i == 0 else "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        assert read(spark, folder) == [row for rows in parts for row in expected(rows)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_written_tables_keep_line_breaks(spark):
    rows = [(i, a, b, str(i), 1.5, None, a + b) for i, (a, b) in enumerate(zip(ODD, ODD[1:]))]
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(spark.createDataFrame(rows, ROUTE_LEGS).repartition(1).sortWithinPartitions("_ord"), folder)
    none = lambda v: None if v in NULL_TOKENS else v
    assert read(spark, folder) == [(none(r[1]), none(r[2]), r[3], 1.5, none(r[6])) for r in rows]


def test_faulty_files_are_errors(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(os.path.join(folder, "twice.csv"), [], "\n", header=["Risk Level", "x", "risk_level "])
    with pytest.raises(ValueError, match="risk_level"):
        read_csv_table(spark, os.path.join(folder, "twice.csv"), ROUTE_LEGS)
    with open(os.path.join(folder, "open.csv"), "w") as f:
        f.write('start_port,risk_level\n"Quay,Low\nNew,High\n')
    with pytest.raises(Exception, match="never ends"):
        read_csv_table(spark, os.path.join(folder, "open.csv"), ROUTE_LEGS).collect()
    mixed = os.path.join(folder, "mixed")
    os.mkdir(mixed)
    write(os.path.join(mixed, "a.csv"), made_up_rows(1, 3), "\n")
    write(os.path.join(mixed, "b.csv"), made_up_rows(1, 3), "\n", header=HEADER[::-1])
    with pytest.raises(Exception, match="another header"):
        read_csv_table(spark, mixed, ROUTE_LEGS).collect()
