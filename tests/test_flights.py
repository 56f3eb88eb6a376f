"""Flights that last past midnight, are seen in part, or touch the ground briefly."""

import pytest

from contrail import jobs, schemas
from contrail.plans import flights

NIGHT = 86_400 * 100 - 600
PORTS = [("AAA", "A", "X", 0.0, 0.0), ("BBB", "B", "X", 10.0, 10.0), (None, "small", "X", 10.0, 10.1)]


def _history(spark, rows):
    made = [{"icao24": a, "batch_time": t, "on_ground": g, "callsign": c, "latitude": lat, "longitude": lat} for a, t, g, c, lat in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in schemas.HISTORY_NAMES) for r in made], schemas.HISTORY)


def test_flights_made_up_for_this_test(spark):
    step = lambda i: NIGHT + 300 * i
    history = _history(spark, [
        ("a", step(0), True, None, 0.1), ("a", step(1), False, "", 1.0), ("a", step(2), None, "ZZZ9", 3.0), ("a", step(3), False, "abc1", 5.0),
        ("a", step(4), False, "ABC2", 9.0), ("a", step(5), True, "ABC2", 10.1), ("a", step(6), False, None, 10.0),
        ("b", step(0), False, "QQ", 4.0), ("b", step(4), False, "QQQ1", 6.0), ("b", step(9), True, "QQQ1", 10.0),
        ("c", step(0), True, None, 4.0), ("c", step(3), False, None, 5.1)])
    airports = spark.createDataFrame(PORTS, schemas.AIRPORTS)
    airlines = spark.createDataFrame([("ABC", "Abc Air")], schemas.AIRLINES)
    found = {tuple(r) for r in flights.flight_log(history, airports, airlines).collect()}
    assert found == {
        ("a", step(1), step(4), "abc1", "Abc Air", "AAA", 16, "BBB", 16), ("a", step(6), step(6), None, None, "BBB", 16, None, None),
        ("b", step(0), step(0), "QQ", None, None, None, None, None), ("b", step(4), step(4), "QQQ1", None, None, None, None, None),
        ("c", step(3), step(3), None, None, "AAA", 629, None, None)}
    moves = {(r.iata, r.arrivals, r.departures) for r in flights.airport_traffic(history, airports).collect()}
    assert moves == {("AAA", 0, 1), ("BBB", 1, 1)}
    alone = flights.flight_log(history, airports.limit(0), airlines)
    assert alone.count() == 5 and alone.where("origin IS NOT NULL OR destination_km IS NOT NULL").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_traffic_agrees_with_the_log(spark, data_root, name):
    log = jobs.flight_log(spark, f"{data_root}/{name}").selectExpr("count_if(destination_km <= 50)", "count_if(origin_km <= 50)").first()
    traffic = jobs.airport_traffic_history(spark, f"{data_root}/{name}").selectExpr("sum(arrivals)", "sum(departures)").first()
    assert tuple(log) == tuple(traffic) and min(log) > 0
