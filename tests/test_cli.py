"""CLI tests, run in-process against the test Spark session."""

import pytest

from modelyard.cli import main
from modelyard.sources.models import load_classifier
from modelyard.sources.storage import Folder


def run(*args):
    main([str(arg) for arg in args])


def test_classify_accepts_files_and_learner_settings(spark, tmp_path, capsys):
    csv_path = tmp_path / "digits.csv"
    csv_path.write_text("label,p0,p1\n" + "3,0,200\n8,200,0\n" * 5)
    settings = '{"hidden": [4], "solver": "gd", "step_size": 5.0, "max_iterations": 10}'
    options = [
        "--train",
        csv_path,
        "--test",
        csv_path,
        "--learner",
        settings,
        "--out",
        tmp_path / "out",
    ]
    run("classify", "binarized", *options)
    assert "100.0" in capsys.readouterr().out
    assert load_classifier(spark, tmp_path / "out/model").model.sizes == (2, 4, 10)


def test_cluster_accepts_points_of_any_dimension(spark, tmp_path, capsys):
    (tmp_path / "points.txt").write_text("0,0,0\n0,0,2\n9,9,9\nnoise\n")
    options = ["--k", 2, "--probe", 8, 8, 8, "--out", tmp_path / "out"]
    run("cluster", "--input", tmp_path / "points.txt", *options)
    assert "[0.0, 0.0, 2.0]" in capsys.readouterr().out
    assert sorted(Folder(spark, str(tmp_path / "out")).read("report").collect()) == [
        (0, [0, 0, 1], 2, 2, False, 3, 1),
        (1, [9, 9, 9], 1, 2, True, 3, 1),
    ]
    (tmp_path / "new.txt").write_text("9,9,7\n1,2\n")
    options = ["--model", tmp_path / "out/model", "--out", tmp_path / "new"]
    run("assign", "--input", tmp_path / "new.txt", *options)
    assignments_df = Folder(spark, str(tmp_path / "new")).read("assignments")
    assert assignments_df.collect() == [("new.txt", "9,9,7", 1, 4)]


def test_survival_prints_parameters_and_writes_predictions(
    spark, small_tables, tmp_path, capsys
):
    run("survival", "--input", f"{small_tables}/lifetimes.parquet", "--out", tmp_path)
    assert "coef_1" in capsys.readouterr().out
    assert (
        Folder(spark, str(tmp_path))
        .read("predictions")
        .filter("quantile_30 > 0")
        .count()
        > 0
    )


def test_run_exposes_job_parameters_as_flags(spark, awkward_tables, tmp_path):
    options = [
        "--model",
        '{"intercept": 0, "coefficients": [0, 0]}',
        "--probabilities",
        0.1,
        0.9,
    ]
    run(
        "run",
        "weibull_quantiles",
        "--data",
        awkward_tables,
        "--out",
        tmp_path,
        *options,
    )
    result_df = Folder(spark, str(tmp_path)).read("result").dropna()
    assert result_df.columns == [
        "subject_id",
        "prediction",
        "quantile_10",
        "quantile_90",
    ]
    assert result_df.first().prediction == 1


@pytest.mark.usefixtures("spark")
def test_output_dir_cannot_be_reused_by_different_command(awkward_tables, tmp_path):
    command = ["run", "digit_sample", "--data", awkward_tables, "--out", tmp_path]
    run(*command)
    run(*command, "--show", 1)
    with pytest.raises(SystemExit, match="another command"):
        run(*command, "--fraction", 0.5)
