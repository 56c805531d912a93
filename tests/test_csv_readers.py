"""CSV files written and read back."""

from geotrail.sources.tables import POI_SCHEMA, read_pois_csv, read_trajectories_csv, write_pois_csv


def test_descriptions_survive_csv(spark, tmp_path):
    texts = [None, "", " padded ", 'say "hi", twice', "back\\slash\\", 'ends in \\"', "two\nlines", "cr\r\nlf", "naïve 食堂 Ｗ", "x," * 5000, "\t", "NULL", '""', "#no comment"]
    rows = [(i, t, float(i), -float(i)) for i, t in enumerate(texts)] + [(99, "nowhere", None, None), (98, "odd", float("inf"), 1.0), (1, "", 1.0, -1.0)]
    write_pois_csv(spark.createDataFrame(rows, POI_SCHEMA), str(tmp_path / "pois"))
    got = [tuple(r) for r in read_pois_csv(spark, str(tmp_path / "pois")).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_trajectory_files_keep_valid_lines_and_set_others_aside(spark, tmp_path):
    good = "1,2,3.5,4.5,2008-01-02 03:04:05"
    lines = ["trajectoryIdentification,objectIdentification,x,y,timeRead", good, good + "\r", " 1 , 2 ,3.5,4.5e0, 2008-01-02 03:04:05.250", good + "\r\r", "1,2,NA,4,2008-01-02 03:04:05", "", "1,2,3,4,2008-02-30 00:00:00"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes("\n".join(lines).encode() + b"\n")
    fixes = read_trajectories_csv(spark, str(tmp_path / "in"), str(tmp_path / "rejected"))
    assert sorted(r.ts.microsecond for r in fixes.collect()) == [0, 0, 250000]
    rejected = b"".join(p.read_bytes() for p in (tmp_path / "rejected").glob("part-*"))
    assert sorted(rejected.decode().split("\n")[:-1]) == sorted([lines[0], *lines[4:]])
