from tripline.__main__ import main


def test_cli_runs_a_pipeline_and_writes_its_result(spark, small_dir, scratch_dir):
    main(["ingest", "--data", small_dir, "--root", f"{scratch_dir}/root",
          "--start", "2019-01-01", "--end", "2019-03-01", "--out", f"{scratch_dir}/out"])
    rows = {(r.service, r.year_month): r.status for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert rows == {("yellow", "2019-01"): "loaded", ("yellow", "2019-02"): "loaded",
                    ("green", "2019-01"): "loaded", ("green", "2019-02"): "loaded"}
