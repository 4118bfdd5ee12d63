"""The command-line runner."""

from __future__ import annotations

from kirana.__main__ import jobs, main


def test_lists_every_plan_job(capsys):
    names = set(jobs())
    assert {"sales_by_region", "catalog_cleaning", "entity_tables_rebuild", "catalog_export_ingest"} <= names
    main(["--list"])
    assert "customer_leaderboard" in capsys.readouterr().out.split()
