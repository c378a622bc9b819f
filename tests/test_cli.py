"""Test that the CLI forwards its options to jobs."""

import pytest

from liftledger.catalog import BATCH_JOBS, STREAM_JOBS
from liftledger.cli import main
from tests.support.compare import collect_tuples


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert BATCH_JOBS.keys() | STREAM_JOBS.keys() <= set(
        capsys.readouterr().out.split()
    )


def test_report_applies_option_and_saves_output(spark, messy_dir, output_dir):
    main(["top_prescribed_exercises", messy_dir, "--places", "2", "--save", output_dir])
    assert collect_tuples(spark.read.parquet(output_dir), "place") == [(1,), (2,)]


def test_stream_processes_available_input_and_prints_result(
    spark, messy_dir, output_dir, capsys
):
    input_glob = f"{messy_dir}/sesion_entrenamiento.*"
    options = ["--output-dir", output_dir, "--run-date", "2036-07-06", "--show", "200"]
    main(["stream_inactivity_gaps", messy_dir, input_glob, *options])
    assert "|2026-07-06|       NULL|    3653|" in capsys.readouterr().out
