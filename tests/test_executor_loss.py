"""Tests that multi-step jobs return the same rows when executors are lost between steps."""

import pytest

from reelmart.plans.network import jobs
from reelmart.registry import get_equivalent_sql
from reelmart.sources.scratch import ScratchTable
from tests.support import to_multiset, simulate_executor_loss, run_sql


@pytest.mark.parametrize(
    "job", [jobs.anchor_separation, jobs.costar_components, jobs.costar_pairs]
)
def test_job_tolerates_executor_loss_after_each_step(
    spark, awkward_dir, monkeypatch, job
):
    original_init = ScratchTable.__init__

    def init_with_executor_loss(table, *args):
        original_init(table, *args)
        simulate_executor_loss(spark)

    monkeypatch.setattr(ScratchTable, "__init__", init_with_executor_loss)
    assert to_multiset(job(spark, awkward_dir)) == to_multiset(
        run_sql(get_equivalent_sql(job), awkward_dir)[1]
    )
