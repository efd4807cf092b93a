"""The command-line runner."""

from __future__ import annotations

import uuid

from lodgeflow.__main__ import main


def test_runner_writes_a_job_result(spark, tiny_dir, scratch):
    out = f"{scratch}/cli-{uuid.uuid4().hex[:6]}"
    main(["gold.top_neighbourhoods", tiny_dir, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["neighbourhood", "median_price", "avg_rating", "listing_count"]
    assert written.count() > 0
