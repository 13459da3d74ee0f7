"""Work folders and the command line."""

from __future__ import annotations

import os

from crewbooks.__main__ import query_names
from crewbooks.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b
    assert a.startswith(os.path.join(root, "crewbooks")) and b.startswith(os.path.join(root, "crewbooks"))


def test_command_line_knows_every_query():
    names = set(query_names())
    assert {"price_jobs", "job_overview", "close_month", "stream_price_jobs", "bulk_load_tables"} <= names
    assert not any(n.startswith("_") for n in names)
