"""The command-line entry point runs a job over a folder and stores its result."""

import os
import tempfile

from orderlens.__main__ import JOBS, main
from orderlens.plans import jobs


def test_cli_lists_jobs_and_stores_a_result(spark, root):
    assert {"top_categories", "rfm_segments", "dashboard_refresh", "data_quality_audit"} <= set(JOBS)
    out = os.path.join(tempfile.mkdtemp(prefix="orderlens-cli-"), "top")
    main(["top_categories", f"{root}/sf0.001", "--years", "2017", "--output", out])
    stored = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    direct = sorted(tuple(r) for r in jobs.top_categories(spark, f"{root}/sf0.001", years=(2017,)).collect())
    assert stored == direct and len(stored) > 0
