"""The command-line runner lists every job that takes (spark, data_dir)."""
from claimscope.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"abc_classes", "fraud_alerts", "load_claims", "route_dossier"} <= set(listed)
    assert listed == job_names()
