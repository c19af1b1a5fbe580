from pyspark.sql import functions as F

from tallyframe.__main__ import main

from .conftest import rows


def test_job_from_text_file_to_text_report(spark, tmp_path):
    # Invented rating lines, one of them bad.
    (tmp_path / "ratings.txt").write_text("1,10,5\n1,20,4\n2,10,3\nbad\n")
    main(["movie_average", f"{tmp_path}/ratings.txt", f"{tmp_path}/out", "--text"])
    report = spark.read.text(f"{tmp_path}/out/movie_average_report")
    assert sorted(r.value for r in report.collect()) == ["1 4.50", "2 3.00"]
    rejects = spark.read.parquet(f"{tmp_path}/out/rating_rejects")
    assert rejects.select(F.col("value")).collect() == [("bad",)]
