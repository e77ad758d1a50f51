"""The demand model against plain counts, and on hidden quarters."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from tripflow.plans import forecast
from tripflow.plans.trip_reports import cleaned_trips

FIRST, DAYS = dt.date(2024, 2, 27), 20


def test_means_count_every_hour(spark):
    rng = random.Random(3)
    start = dt.datetime.combine(FIRST, dt.time())
    trips = {(c, start + dt.timedelta(hours=h)): rng.randint(1, 4) for c in (1, 2, None) for h in rng.sample(range(DAYS * 24), 60)}
    demand = spark.createDataFrame([(c, 0, t, n) for (c, t), n in trips.items()], "cell_lat long, cell_lon long, pickup_hour timestamp_ntz, trips long")
    hours = forecast.hours_of_cells(demand, demand.select("cell_lat", "cell_lon").distinct(), FIRST, DAYS)
    every = [(c, start + dt.timedelta(hours=h)) for c in (1, 2, None) for h in range(DAYS * 24)]
    count = lambda c, t: trips.get((c, t), 0)
    expected = Counter((c, t.weekday(), t.hour, count(c, t)) for c, t in every)
    found = forecast.with_means(hours, DAYS, True).collect()
    assert {(r["cell_lat"], r["day_of_week"], r["hour"], r["trips"]): r["hours"] for r in found} == expected
    busy = lambda d, h: sum(count(c, t) for c, t in every if (t.weekday(), t.hour) == (d, h)) / sum((t.weekday(), t.hour) == (d, h) for _, t in every)
    overall = sum(trips.values()) / len(every)
    for r in found[::25]:
        own = sum(count(c, t) for c, t in every if c == r["cell_lat"] and t.hour == r["hour"]) - r["trips"]
        cell = sum(count(c, t) for c, t in every if c == r["cell_lat"]) - r["trips"]
        assert math.isclose(r["own_mean"], own / (DAYS - 1))
        assert math.isclose(r["typical"], cell / (DAYS * 24 - 1) * busy(r["day_of_week"], r["hour"]) / overall)


def test_model_beats_the_plain_mean_on_hidden_quarters(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = sorted(forecast.demand_backtest(spark, folder).collect())
    trips = cleaned_trips(spark, folder).selectExpr(
        "floor(pickup_latitude * 100) AS lat", "floor(pickup_longitude * 100) AS lon", "date_trunc('hour', tpep_pickup_datetime) AS t"
    ).toPandas()
    assert len(rows) >= 4
    for r in rows:
        year, quarter = int(r["year_quarter"][:4]), int(r["year_quarter"][-1])
        assert r["model_rmse"] < r["mean_rmse"]
        period = trips["t"].dt.year * 4 + trips["t"].dt.quarter - year * 4 - quarter
        own, before = trips[period == 0], trips[period == -1]
        cells = len(trips[(period == 0) | (period == -1)][["lat", "lon"]].drop_duplicates())
        days = (dt.date(year + quarter // 4, quarter % 4 * 3 + 1, 1) - dt.date(year, quarter * 3 - 2, 1)).days
        assert (r["trips"], r["cell_hours"]) == (len(own), cells * days * 24)
        known = (dt.date(year, quarter * 3 - 2, 1) - (dt.date(year, quarter * 3 - 5, 1) if quarter > 1 else dt.date(year - 1, 10, 1))).days
        means = Counter(zip(before["lat"], before["lon"], before["t"].dt.hour))
        actual = Counter(zip(own["lat"], own["lon"], own["t"]))
        # All hours as if without trips, then those with trips put right.
        error = sum((n / known) ** 2 for n in means.values()) * days
        for (lat, lon, t), n in actual.items():
            mean = means[lat, lon, t.hour] / known
            error += (n - mean) ** 2 - mean**2
        assert math.isclose(r["mean_rmse"], math.sqrt(error / r["cell_hours"]), rel_tol=1e-9)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_forecast_follows_the_real_end_of_the_data(spark, data_root, table_set):
    found = forecast.demand_forecast(spark, str(data_root / table_set)).select("pickup_hour").distinct().collect()
    assert len(found) == 24 and {r["pickup_hour"].date() for r in found} <= {dt.date(2025, 3, 31), dt.date(2025, 4, 1)}
