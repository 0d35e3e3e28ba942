"""The table of all trips and its questions against plain SQL."""

import pytest
from conftest import duck, normalized

from farebox import session
from farebox.plans import trip_table
from farebox.sources.dataset import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(trip_table.typical_route_fares_job, trip_table.TYPICAL_ROUTE_FARES_SQL),
                                      (trip_table.daily_zone_demand_job, trip_table.DAILY_ZONE_DEMAND_SQL)])
def test_questions_match_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert normalized(job(spark, data).collect()) == normalized(duck(data).execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trip_table_holds_every_trip_once(spark, request, folder):
    data = request.getfixturevalue(folder)
    table = trip_table.build_trip_table_job(spark, data)
    got = table.selectExpr("color", "pickup_zone").groupBy("color").agg({"*": "count", "pickup_zone": "count"}).select(
        "color", "count(1)", "count(pickup_zone)").collect()
    assert normalized(got) == normalized(duck(data).execute(trip_table.BUILD_TRIP_TABLE_COUNTS_SQL).fetchall())


def test_repeated_trips_are_found_in_more_tasks_for_more_rows(spark, sf001, monkeypatch):
    yellow, green = (read_table(spark, sf001, name) for name in ("yellow_trip_text", "green_trips"))
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    plan = trip_table.all_trips(yellow, green)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("\n") if "hashpartitioning(tpep_pickup_datetime" in line]
    assert shuffles and all(f", {-(-yellow.count() // 1000)})" in line for line in shuffles)
