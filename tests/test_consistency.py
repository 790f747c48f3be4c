from pyspark.sql import functions as F

from quayline.operators.matrix import zero_filled_counts
from quayline.plans.analyses import consistency
from quayline.sources.tables import conform


def test_mirror_gaps_take_each_sides_first_report(spark):
    rows = [
        (1, 2021, "A", "B", "Export", 100.0),
        (2, 2021, "A", "B", "Export", 70.0),
        (3, 2021, "B", "A", "Import", 80.0),
        (4, 2021, "B", "A", "Export", 5.0),
        (5, 2021, None, "A", "Export", 9.0),
        (6, 2021, "A", "B", "export", 9.0),
    ]
    df = spark.createDataFrame(rows, "_ord long, year long, reporter_iso string, partner_iso string, flow string, trade_value_usd double")
    got = {tuple(r) for r in consistency.trade_mirror_gaps(df).collect()}
    assert got == {(2021, "A", "B", 100.0, 80.0, 20.0, 20.0), (2021, "B", "A", 5.0, None, None, None)}


def test_unmatched_references_count_nulls_and_compare_exactly(spark):
    tables = {
        "country_scores": spark.createDataFrame([("AAA",), (None,)], "iso3 string"),
        "port_index": spark.createDataFrame([("Port", "AAA"), ("Bay", None)], "port_name string, iso3 string"),
        "trade_flows": spark.createDataFrame([("AAA", "AAA")], "reporter_iso string, partner_iso string"),
        "route_legs": spark.createDataFrame([("port", "AAA"), ("port", "aaa"), ("Bay", "AAA")], "start_port string, country_iso string"),
    }
    assert {tuple(r) for r in consistency.unmatched_references(tables).collect()} == {
        ("route_legs", "start_port", "port", 2),
        ("port_index", "iso3", None, 1),
        ("route_legs", "country_iso", "aaa", 1),
    }


def test_matrix_has_no_limit_on_levels(spark):
    df = spark.range(1001).select(F.lit("r").alias("r"), F.col("id").cast("string").alias("c"))
    assert zero_filled_counts(df.union(df.limit(0)), "r", "c", "n").agg(F.sum("n"), F.count("n")).first() == (1001, 1001)


def test_padded_headers_are_conformed(spark):
    df = spark.createDataFrame([(1, "A")], "`_ord` long, ` Country ` string").withColumns({" LPI Score ": F.lit(3.0)})
    for c in ("rank", "ISO3", "customs", "infrastructure", "logistics_quality", "tracking_tracing", "timeliness", "international shipments"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    row = conform(df, "country_scores").first()
    assert row.country == "A" and row.lpi_score == 3.0
