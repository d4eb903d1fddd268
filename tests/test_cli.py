"""The command-line runner knows every report and runs one."""

from thermocline import cli


def test_every_report_resolves():
    for names in cli.REPORT_MODULES.values():
        for name in names:
            assert callable(cli.report(name))


def test_run_writes_output(spark, data_dir, tmp_path):
    out = tmp_path / "top"
    cli.main(["run", "top_emitters", "--data", data_dir, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 10
