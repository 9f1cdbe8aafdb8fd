"""The command line runs a job and the report, writing Parquet output."""

from __future__ import annotations

import json
import os

from roadstats.__main__ import main
from roadstats.sources.tables import TABLES, table_path


def test_job_and_report_from_the_command_line(spark, scratch, capsys):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    main(["list"])
    assert "speeding_makes" in capsys.readouterr().out.split()
    out = os.path.join(scratch, "male")
    main(["job", "male_fatalities", "--data", data_dir, "--out", out])
    assert spark.read.parquet(out).columns == ["n"]
    manifest = os.path.join(scratch, "manifest.yaml")
    with open(manifest, "w") as fh:
        json.dump({"tables": [{"name": t, "path": table_path(data_dir, t)} for t in TABLES]}, fh)
    report = os.path.join(scratch, "report")
    main(["report", "--manifest", manifest, "--work", os.path.join(scratch, "w"), "--out", report])
    assert spark.read.parquet(report).columns == ["analysis", "rnk", "grp", "item", "n"]
