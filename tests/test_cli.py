"""The command line runs any job over a raw folder."""

from __future__ import annotations

from playlake import jobs
from playlake.__main__ import job_names, main
from tests.conftest import data_dir


def test_every_job_is_offered():
    names = job_names()
    assert "market_games_overview" in names and "clean_reviews_l" in names
    assert "new_lake" not in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_job_writes_its_result(spark, tmp_path):
    out = tmp_path / "titles"
    main(["job", "shared_title_games", "--raw", data_dir("sf0.001"), "--out", str(out)])
    written = spark.read.parquet(str(out))
    expected = jobs.shared_title_games(spark, data_dir("sf0.001"))
    assert written.columns == expected.columns
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
