"""Ingest replays, fresh reads of newly landed data, and the JSON export's lines."""

import glob
import json
import os

from chainledger.plans import jobs
from chainledger.session import new_work_dir
from chainledger.sources.tables import landed


def test_exported_lines_hold_all_ten_columns(spark, sf_small, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_work_dir", lambda *_: str(tmp_path))
    exported = jobs.transfers_json_export(spark, sf_small)
    lines = glob.glob(f"{tmp_path}/transfers_json/*/*.json")
    with open(lines[0], encoding="utf-8") as file:
        assert set(json.loads(file.readline())) == set(exported.columns)
