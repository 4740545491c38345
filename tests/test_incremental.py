"""Incremental Gold against a full backfill."""

import os

import pytest

from vellum.plans import gold as G
from vellum.plans.incremental import GoldState, default_cutoff, initial_state, registrations_between, update
from vellum.session import scratch_path
from vellum.sources.intake import Intake


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_an_update_equals_a_full_backfill(spark, data_dir, name):
    it = Intake(spark, os.path.join(data_dir, name))
    root = scratch_path(spark, "state")
    initial_state(it, default_cutoff(it)).write(root)
    state = update(GoldState.read(spark, root), it)
    full = G.backfill(registrations_between(it, None, None), G.Gold(dim_institution=it.institutions, dim_learner=it.learners), G.run_date_of(it.files))
    for table, want in full.tables().items():
        got = getattr(state.gold, table)
        if table == "dim_institution":  # ids depend on the order of updates, names don't
            assert got.join(it.institutions, ["institution_id", "institution_name"], "left_semi").count() == it.institutions.count()
            assert got.select("institution_id").distinct().count() == got.count()
            got, want = got.select("institution_name"), want.select("institution_name")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got.select(*want.columns)).isEmpty(), table
    # A second update has nothing left to read.
    assert registrations_between(it, state.cutoff, None).isEmpty()
