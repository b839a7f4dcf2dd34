"""Tables that are built, stored in their layer and read back."""

from __future__ import annotations

from functools import partial

from loanstar.plans import refresh, reports, warehouse
from loanstar.sources.store import TableStore


def test_a_built_table_is_the_stored_one(spark, small_dir, scratch_dir):
    build = partial(warehouse.build_branch_dimension, strict=False)
    for make, layer, name in ((build, "transformed", "location"), (reports.validate_loan_records, "quarantine", "loans")):
        returned = refresh.store_result(spark, small_dir, make, layer, name, scratch_dir)
        stored = TableStore(spark, scratch_dir).read(layer, name)
        assert returned.columns == stored.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, make(spark, small_dir).collect()))
