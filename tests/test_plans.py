"""Physical plans: pushdown, pruning, broadcast after a size check, no per-merchant task."""

from __future__ import annotations

from brandtrace.operators import splits
from brandtrace.plans import cleaning, sampling
from brandtrace.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, small_dir):
    plan = _plan(cleaning.clean_transactions_view(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "isnotnull(tr_merchant" in scan
    assert "tr_amount" not in scan and "tr_received" not in scan


def test_rate_lookup_is_broadcast(spark, small_dir):
    plan = _plan(sampling.sample_capped(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rank_window_is_split_by_chunk(spark, small_dir):
    feed = tables.transactions(spark, small_dir, with_row_key=True)
    plan = _plan(splits.class_percentile(feed, [tables.ROW_KEY], chunk_rows=100))
    window = next(line for line in plan.splitlines() if line.strip().startswith("+- Window")
                  or line.strip().startswith("Window"))
    assert "_chunk" in window
