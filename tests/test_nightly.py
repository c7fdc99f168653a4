"""The nightly run: what it stores, repeats and failures."""

from __future__ import annotations

import glob
from datetime import date
from threading import Barrier

import pytest

from shoplens.plans import nightly

TODAY = date(2024, 7, 1)


def test_the_six_analyses_run_side_by_side(spark, scratch_dir, monkeypatch):
    """Each waits until all have begun."""
    begun = Barrier(6, timeout=20)
    for plans, name in ((nightly.consumption, "consumption_report"), (nightly.overview, "daily_overview"), (nightly.profile, "customer_profile"),
                        (nightly.customers, "new_vs_returning"), (nightly.customers, "repurchase_analysis"), (nightly.rfm, "rfm_analysis")):
        monkeypatch.setattr(plans, f"run_{name}", lambda *args, **options: begun.wait())
    nightly.write_dashboards(spark, None, None, scratch_dir, TODAY)
