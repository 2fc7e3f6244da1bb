import pytest

from bazaarlens import cli
from tests.support import sample_dir


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_options(spark, capsys):
    run(spark, "segment_mix", sample_dir("sf0.001"), "--vip", "1e9", "--regular", "1e9")
    stdout = capsys.readouterr().out
    assert "Normal" in stdout and "100.0" in stdout and "VIP" not in stdout


def test_saves_result_as_parquet(spark, tmp_path):
    options = ["--n", "4", "--save", str(tmp_path), "--format", "parquet"]
    run(spark, "top_categories", sample_dir("sf0.001"), *options)
    assert spark.read.parquet(str(tmp_path / "top_categories")).count() == 4


def test_accepts_streaming_options_and_saves_arrays_as_json(spark, tmp_path):
    options = [
        "--checkpoint-dir",
        f"{tmp_path}/progress",
        "--output-dir",
        f"{tmp_path}/out",
    ]
    run(
        spark,
        "order_stream_job",
        sample_dir("sf0.001"),
        *options,
        "--save",
        str(tmp_path),
    )
    assert {path.name for path in (tmp_path / "progress").iterdir()} == {
        "archive",
        "metrics",
    }
    saved_df = spark.read.csv(
        str(tmp_path / "order_stream_job"), header=True, escape='"'
    )
    assert all(row.order_ids.startswith("[") for row in saved_df.collect())


def test_conf_option_requires_value(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_categories", "tables", "--conf", "spark.master"])
    assert "expected KEY=VALUE" in capsys.readouterr().err
