"""Current-state upserts, status history and the incremental ledger load."""

import tempfile

import pytest

from ledgerline.plans import loads
from .reference import reference_sql
from ledgerline.sources.staging import StagedTables

from .conftest import assert_matches_sql, assert_same_rows, rows_of


@pytest.mark.parametrize("table,name", [("charges_view", "charges_upsert"), ("subscriptions", "subscriptions_upsert")])
def test_upsert_matches_reference_in_any_split(spark, odd, table, name):
    staged = StagedTables(spark, odd)[table]
    whole = loads.upsert_batches([staged], tempfile.mkdtemp(prefix="upsert-whole-") + "/t")
    assert_matches_sql(whole, odd, reference_sql(name))
    parts = staged.randomSplit([0.3, 0.3, 0.4], seed=7)
    # Later batches first, then one batch loaded again.
    split = loads.upsert_batches([parts[2], parts[0], parts[1], parts[0]],
                                 tempfile.mkdtemp(prefix="upsert-split-") + "/t")
    assert_same_rows(split.columns, rows_of(split), whole.columns, rows_of(whole))


def test_status_history_matches_reference(spark, odd):
    df = loads.subscription_status_history_job(spark, odd)
    assert_matches_sql(df, odd, reference_sql("subscription_status_history"))
    current = df.where("is_current").groupBy("subscription_id").count()
    assert current.where("count != 1").count() == 0


def test_incremental_ledger_load_resumes(spark, odd):
    root = tempfile.mkdtemp(prefix="ledger-load-")
    ledger = spark.read.parquet(f"{odd}/credit_histories.parquet")
    parts = ledger.randomSplit([0.5, 0.3, 0.2], seed=3)
    inbox = f"{root}/inbox"
    parts[0].write.mode("overwrite").parquet(f"{inbox}/part=0")
    parts[0].write.mode("overwrite").parquet(f"{inbox}/part=0_again")  # a re-delivered file
    target, checkpoint = f"{root}/table", f"{root}/checkpoint"
    first = loads.load_ledger_incrementally(spark, inbox, target, checkpoint)
    n_first = first.count()
    assert n_first == first.select("credit_history_id").distinct().count()
    # A later run picks up only the new files.
    parts[1].write.mode("overwrite").parquet(f"{inbox}/part=1")
    parts[2].write.mode("overwrite").parquet(f"{inbox}/part=2")
    loads.load_ledger_incrementally(spark, inbox, target, checkpoint)
    # Rerunning with nothing new changes nothing.
    final = loads.load_ledger_incrementally(spark, inbox, target, checkpoint)
    assert final.count() == ledger.select("id").distinct().count()
    assert final.count() == final.select("credit_history_id").distinct().count()


def test_ledger_job_matches_reference(spark, odd):
    df = loads.ledger_incremental_load_job(spark, odd)
    assert_matches_sql(df, odd, reference_sql("ledger_incremental_load"))
