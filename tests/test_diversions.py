"""Shortest chains of roads against Dijkstra, and nearest deep ports against all pairs."""

import heapq
import math
import random

import pytest

from quayline.operators import paths, sphere
from quayline.plans.analyses.ports import congested_port_diversions
from quayline.plans.analyses.routes import reroute_from_open_ports
from quayline.sources import storage


def dijkstra(roads, starts):
    near = {}
    for port, city, km in roads:
        near.setdefault(("port", port), []).append((km, ("city", city)))
        near.setdefault(("city", city), []).append((km, ("port", port)))
    best, heap = {}, [(0.0, ("port", s)) for s in starts]
    while heap:
        km, node = heapq.heappop(heap)
        if node not in best:
            best[node] = km
            for more, other in near.get(node, []):
                heapq.heappush(heap, (km + more, other))
    return best


@pytest.mark.parametrize("seed, ports, cities, roads", [(1, 12, 40, 70), (2, 25, 25, 200)])
def test_chains_equal_dijkstra(spark, seed, ports, cities, roads):
    rng = random.Random(seed)
    pairs = {(f"n{rng.randrange(ports)}", f"n{rng.randrange(cities)}") for _ in range(roads)}
    # Whole lengths, so that ties and equal sums occur; two places that no open port reaches.
    table = [(p, c, float(rng.randint(1, 30))) for p, c in sorted(pairs)] + [("far", "island", 5.0), ("far", "reef", 7.0)]
    congestion = {f"n{i}": rng.random() for i in range(ports - 3)} | {"far": 0.9}
    listed = [(p, c) for p, c in congestion.items()] + [("n0", 0.95), ("n1", None)]
    closed = {p for p, c in listed if c is not None and c > 0.6}
    extra = [(None, "x", 1.0), ("n1", None, 1.0), ("n1", "y", None)]
    found = reroute_from_open_ports(
        spark.createDataFrame(table + extra, "start_port string, destination_city string, distance_km double"),
        spark.createDataFrame(listed, "port_name string, congestion_index double"),
    ).collect()
    want = dijkstra(table, {p for p, _, _ in table} - closed)
    assert {r.destination_city for r in found} == {c for _, c, _ in table} and len(found) == len({c for _, c, _ in table})
    for r in found:
        assert r.chain_km == want.get(("city", r.destination_city))
        assert r.direct_km == min((km for p, c, km in table if c == r.destination_city and p not in closed), default=None)
        if r.chain_km is not None:
            assert r.start_port not in closed and dijkstra(table, [r.start_port])["city", r.destination_city] == r.chain_km


def test_roads_that_shorten_nothing_are_left_out(spark, monkeypatch):
    sizes = []

    def recorded(df, name):
        out = storage.kept(df, name)
        if name == "edges":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(paths, "kept", recorded)
    roads = [(f"p{i}", f"c{j}", 10.0 + i + j) for i in range(8) for j in range(8)] + [("c0", "far", 1.0)]
    edges = spark.createDataFrame(roads, "a string, b string, length double")
    found = paths.shortest_from_any(edges, spark.createDataFrame([("p0",), ("p1",)], "node string"))
    assert {r.node: r.length for r in found.collect()}["far"] == 11.0
    assert sizes[0] < 2 * len(roads) and sizes[1] < sizes[0] / 1.5


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_diversions_equal_all_pairs(spark):
    rng = random.Random(4)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(rng.gauss(35, 0.4), rng.gauss(-6, 0.4)) for _ in range(150)]  # many ports of one coast
    places += [(10.0, 179.999), (10.0, -179.998), (90.0, 12.0), (89.99, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0)] * 3
    rows = [(i, f"port {i}", *p, rng.choice([5.0, 9.5, 12.0, 18.0]), rng.choice([0.1, 0.6, 0.61, 0.9, None])) for i, p in enumerate(places)]
    rows += [(900, "deepest", 35.0, -6.0, 40.0, 0.9), (901, "no depth", 35.0, -6.0, None, 0.9), (902, "nowhere", 95.0, 0.0, 5.0, 0.9), (903, "unknown", None, 0.0, 5.0, 0.9)]
    schema = "_ord long, port_name string, latitude double, longitude double, max_depth double, congestion_index double"
    found = {r._ord: r for r in congested_port_diversions(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {r[0] for r in rows if (r[5] or 0) > 0.6} - {902, 903}
    for key, _, lat, lon, depth, _ in (r for r in rows if r[0] in found):
        fits = [r for r in rows[: len(places)] if r[5] is not None and r[5] <= 0.6 and depth is not None and r[4] >= depth]
        ranked = sorted((round(distance((lat, lon), r[2:4]), 5), r[0], r[1]) for r in fits)
        row = found[key]
        if not ranked:
            assert (row.alt_ord, row.alt_port_name, row.distance_km) == (None, None, None)
        else:
            assert (row.alt_ord, row.alt_port_name) == ranked[0][1:]
            assert row.distance_km == pytest.approx(ranked[0][0], abs=1e-4)


def test_searches_shuffle_bounds_not_cells(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return storage.kept(df, name)

    monkeypatch.setattr(sphere, "kept", recorded)
    rows = [(i, 1.0, True, 0.3 * i, 0.5 * i) for i in range(60)]
    points = spark.createDataFrame(rows, "key long, amount double, usable boolean, latitude double, longitude double")
    assert sphere.around(points, 100.0).count() == 60
    ports = points.withColumnRenamed("amount", "value")
    found = sphere.nearest_with_minimum(ports, ports)
    assert found.filter("found = key").count() == 60
    plans.append(found._jdf.queryExecution().optimizedPlan().toString())
    # A window over the cells of a search would send every one of them through the shuffle.
    assert not any("Window" in plan for plan in plans)
