"""Movement jobs on hand-built tracks, and against plain loops."""

import datetime as dt
import math
import random

from geotrail.operators import movement, trips

SCHEMA = "trajectory_id bigint, object_id bigint, x double, y double, ts timestamp_ntz"
START = dt.datetime(2008, 3, 9, 1, 0)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def plain_stays(rows, radius=100.0, least=300.0):
    found = []
    for obj in {r[1] for r in rows}:
        track = sorted({(r[4], r[2], r[3]) for r in rows if r[1] == obj})
        i = 0
        while i < len(track):
            j = i + 1
            while j < len(track) and math.dist(track[i][1:], track[j][1:]) <= radius:
                j += 1
            if (track[j - 1][0] - track[i][0]).total_seconds() >= least:
                run = track[i:j]
                found.append((obj, run[0][0], run[-1][0], j - i, round(sum(r[1] for r in run) / len(run), 6), round(sum(r[2] for r in run) / len(run), 6)))
                i = j
            else:
                i += 1
    return sorted(found)


def test_stays_equal_a_plain_loop(spark):
    rng = random.Random(3)
    rows = []
    for obj in range(4):
        x = y = t = 0.0
        for _ in range(400):
            jump = rng.random() < 0.05
            x += rng.uniform(-900, 900) if jump else rng.uniform(-25, 25)
            y += rng.uniform(-25, 25)
            t += rng.choice([0, 1, 15, 40, 200])
            rows.append((rng.randrange(3), obj, x, y, at(t)))
    rows += rows[:50]
    got = movement.stays(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r[0], r[1], r[2], r[3], round(r[4], 6), round(r[5], 6)) for r in got) == plain_stays(rows)
    assert len(got) > 10


def test_durations_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # New York's clocks skip an hour in this night; the times have no zone.
        df = spark.createDataFrame([(1, 1, 0.0, 0.0, at(0)), (1, 1, 3.0, 4.0, at(7200.25))], SCHEMA)
        row = trips.trip_summary(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.duration_s == 7200.25 and row.length == 5.0


def test_distance_belongs_to_the_day_a_step_ends_on(spark):
    midnight = 23 * 3600
    df = spark.createDataFrame([(1, 7, 0.0, 0.0, at(midnight - 60)), (1, 7, 0.0, 8.0, at(midnight + 60)), (2, 7, 9.0, 9.0, at(0))], SCHEMA)
    got = {str(r.day): r.distance for r in movement.daily_distance(df).collect()}
    assert got == {"2008-03-09": 0.0, "2008-03-10": 8.0}


def test_unfit_rows_keep_their_reason(spark):
    track = [(1, 1, float(i), 0.0, at(i)) for i in range(1, 6)]
    spike = (1, 1, 5000.0, 0.0, at(3.5))
    odd = [(1, 1, 0.0, 0.0, at(9)), (1, 1, None, None, at(9)), (1, 1, 1.0, 1.0, None), (1, 1, 1.0, 1.0, dt.datetime(1988, 1, 1))]
    df = spark.createDataFrame([*track, spike, *odd, track[0], track[0]], SCHEMA)
    rows = movement.without_spikes(df).collect()
    assert sorted(r.x for r in rows if r.reason is None) == [1.0, 2.0, 3.0, 4.0, 5.0]
    reasons = {}
    for r in rows:
        reasons[r.reason] = reasons.get(r.reason, 0) + r.n_rows
    assert reasons == {None: 5, "copy": 2, "spike": 1, "origin": 1, "position": 1, "time": 2}
