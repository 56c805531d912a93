"""Exact ranks and tiles on repeated values and tiny tables, and fresh layouts."""

import random

import pytest

from geotrail.operators import tiling
from geotrail.plans import jobs


def plain_tiles(points, sx=6, sy=5):
    n = len(points)
    slab = [sx * sum(p[0] < q[0] for p in points) // n for q in points]
    out = []
    for q, s in zip(points, slab):
        mine = [p for p, t in zip(points, slab) if t == s]
        out.append(s * sy + sy * sum(p[1] < q[1] for p in mine) // len(mine))
    return sorted(zip(points, out))


@pytest.mark.parametrize("n", [0, 1, 5, 20, 300])
def test_tiles_equal_their_definition(spark, n):
    rng = random.Random(n)
    points = [(float(rng.choice([0, 0, 0, *range(9)])), float(rng.randrange(12))) for _ in range(n)]
    got = tiling.spatial_tiles(spark.createDataFrame(points, "x double, y double"))
    assert sorted(((r.x, r.y), r.tile_id) for r in got.collect()) == plain_tiles(points)


@pytest.mark.parametrize("readable", [10, 1000, 100_000])
def test_rank_of_a_value_that_holds_half_of_all_rows(spark, monkeypatch, readable):
    monkeypatch.setattr(tiling, "READABLE", readable)
    df = spark.range(60_000).selectExpr("if(id % 2 = 0, 500.0D, cast(id as double)) as x").cache()
    values = sorted(r.x for r in df.collect())
    wanted = [(0, k) for k in (0, 499, 500, 10_000, 30_000, 30_400, 59_999)]
    assert tiling.exact_order_statistics(df, "x", wanted, accuracy=100) == {t: values[t[1]] for t in wanted}


def test_narrower_searches_do_not_read_all_rows_again(spark, monkeypatch):
    monkeypatch.setattr(tiling, "READABLE", 10)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    df = spark.range(60_000).selectExpr("double(id) AS x").mapInPandas(counted, "x double")
    assert tiling.exact_order_statistics(df, "x", [(0, 30_000)], accuracy=100, sizes={0: 60_000}) == {(0, 30_000): 30_000.0}
    # Once each for the sketch, the counts and the rows between two named values.
    assert read.value <= 3 * 60_000


def test_stored_layout_follows_its_table(spark, tmp_path, data_dir):
    fixes = spark.read.parquet(f"{data_dir}/sf0.001/fixes.parquet")
    table = str(tmp_path / "fixes.parquet")
    fixes.limit(500).write.parquet(table)
    before = jobs.tiled_circle_scan(spark, str(tmp_path)).count()
    fixes.write.mode("append").parquet(table)
    after = jobs.tiled_circle_scan(spark, str(tmp_path)).count()
    assert before < after == jobs.circle_range(spark, str(tmp_path)).count()


def test_all_questions_count_what_the_single_jobs_return(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = {r.result: r.n_rows for r in jobs.run_all_questions(spark, tables).collect()}
    assert rows["hourly_presence"] == jobs.hourly_presence(spark, tables).count() > 0
    assert rows["popular_pois"] == jobs.popular_pois(spark, tables).count()
    assert rows["hotspots"] == 20 and rows["quadrant_flow"] == 1
