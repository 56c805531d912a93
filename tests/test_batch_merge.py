"""Batches of raw files merged into one fix table."""

from geotrail.plans import jobs

GOOD = "1,2,3.5,4.5,2008-01-02 03:04:05"


def test_merging_a_file_twice_changes_nothing(spark, tmp_path):
    first = [("a.csv", 1, GOOD), ("a.csv", 2, GOOD.replace("3.5", "3.50")), ("a.csv", 3, "junk"), ("b.csv", 1, GOOD.replace("-01-", "-02-"))]
    later = [("c.csv", 1, GOOD), ("a.csv", 1, GOOD)]
    frame = lambda rows: spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    out = str(tmp_path / "merged")
    rows = lambda df: sorted((str(r.ts), r.first_file, r.n_copies) for r in df.collect())
    before = rows(jobs.merge_batch(spark, frame(first), out, 0))
    assert before == [("2008-01-02 03:04:05", "a.csv", 2), ("2008-02-02 03:04:05", "b.csv", 1)]
    assert rows(jobs.merge_batch(spark, frame(first), out, 1)) == before
    assert rows(jobs.merge_batch(spark, frame(later), out, 2)) == [("2008-01-02 03:04:05", "a.csv", 3), before[1]]
    # Only the month that the last batch touched has a new version.
    assert [p.name for p in (tmp_path / "merged/fixes/version=2").glob("month=*")] == ["month=2008-01"]
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in quarantine] == [("a.csv", 3, "field_count")]
