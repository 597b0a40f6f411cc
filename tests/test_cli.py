"""End-to-end CLI tests, from a raw export to printed recommendations."""

import pytest

from ratingflow import cli
from ratingflow.sources.models import load_model
from ratingflow.sources.tables import CATALOG, RAW_REVIEWS, REQUESTS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)

    def run_job(job, **options):
        cli.main(
            [
                job,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )
        return capsys.readouterr().out

    return run_job


def test_clean_train_and_serve(spark, run, tiny_dir, tmp_path):
    log_path = tmp_path / "log"
    model_path = tmp_path / "model"
    output_dir = tmp_path / "out"
    assert "has_text_ratings" in run(
        "clean-export", export=RAW_REVIEWS.path(tiny_dir), log=log_path
    )
    assert (
        run("train-model", log=log_path, out=model_path, rank=3, iterations=2, show=0)
        == ""
    )
    assert load_model(spark, str(model_path)).rank == 3
    requests_path = REQUESTS.path(tiny_dir)
    catalog_path = CATALOG.path(tiny_dir)
    run(
        "serve-from-model",
        requests=requests_path,
        catalog=catalog_path,
        model=model_path,
        out=output_dir,
        show=0,
    )
    assert "https://" in run("show-tables", folder=output_dir)


def test_queries_run_by_name(spark, run, tiny_dir, tmp_path):
    assert "out_of_range" in run(
        "run-query", name="rating_distribution", data_dir=tiny_dir, save_to=tmp_path
    )
    assert spark.read.parquet(f"{tmp_path}/rating_distribution.parquet").count() == 8
    with pytest.raises(ValueError, match="rating_distribution"):
        run("run-query", name="nonsense", data_dir=tiny_dir)


def test_parses_list_options_and_boolean_flags():
    parser = cli.build_parser()
    assert parser.parse_args(["tune-model", "--log=x", "--ranks", "2", "4"]).ranks == [
        2,
        4,
    ]
    assert (
        parser.parse_args(
            ["train-model", "--log=x", "--out=y", "--no-nonnegative"]
        ).nonnegative
        is False
    )


@pytest.mark.parametrize(
    "job", [[], *[[job.__name__.replace("_", "-")] for job in cli.JOBS]], ids=str
)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*job, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
