"""Stored builds, incremental maintenance, entity resolution, the model and streaming jobs."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from loanstar.operators import changes, entities
from loanstar.plans import model, refresh, reports
from loanstar.plans.warehouse import report_mart
from loanstar.sources import staging
from loanstar.sources.store import TableStore

AS_OF = "2025-11-30"


def test_strict_transform_replaces_nothing(spark, small_dir, scratch_dir):
    refresh.transform_staging_folder(spark, small_dir, scratch_dir, as_of=AS_OF, strict=False)
    store = TableStore(spark, scratch_dir)
    before = {name: store.current_version(layer, name) for layer, name in refresh.WAREHOUSE_TABLES}
    try:
        refresh.transform_staging_folder(spark, small_dir, scratch_dir, as_of=AS_OF, strict=True)
    except Exception:
        pass
    after = {name: store.current_version(layer, name) for layer, name in refresh.WAREHOUSE_TABLES}
    assert before == after


def brute_force_entities(rows):
    """Union-find over borrower rows, for comparison."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, (key, name, dob) in enumerate(rows):
        node = ("row", i)
        find(node)
        if key:
            union(node, ("key", key))
        if name is not None and dob is not None:
            union(node, ("person", name.lower(), dob))
    groups = {}
    for i, (key, _, _) in enumerate(rows):
        if key:
            groups.setdefault(find(("row", i)), set()).add(key)
    return {k: min(g) for g in groups.values() for k in g}


def test_entities_match_union_find(spark):
    # Made-up borrower rows: A-B linked by name and birth date, B-C by key, D alone, E linked through a keyless row.
    raw = [("a1", "Ann Lee", "1990-01-01"), ("b2", "ann LEE", "1990-01-01"), ("b2", "Bo", None), ("c3", "Bo", "1980-05-05"),
           (" B2", None, None), ("d4", "Dee", "1970-01-01"), (None, "Eve", "1999-09-09"), ("e5", "eve", "1999-09-09"), ("", "x", "2000-01-01")]
    df = spark.createDataFrame(raw, "customer_id string, customer_name string, dob string")
    for c in ["gender", "marital_status", "employment_status", "income_bracket", "region", "credit_score"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r["customer_id"]: r["entity_id"] for r in entities.resolve_entities(df).collect()}
    cleaned = [((k or "").strip().upper(), (n or None) and n.strip().title(), d) for k, n, d in raw]
    assert got == brute_force_entities(cleaned)


def test_entities_on_staged_borrowers(spark, small_dir):
    got = {r["customer_id"]: r["entity_id"] for r in reports.resolve_borrower_entities(spark, small_dir).collect()}
    assert got and all(entity <= key for key, entity in got.items())


def test_model_ranks_better_than_chance(spark, medium_dir):
    result = model.evaluate_default_model(spark, medium_dir, as_of=AS_OF).first()
    assert result["rows"] >= 1000 and 0 < result["positives"] < result["rows"]
    assert result["auc"] > 0.55


def test_scores_are_probabilities(spark, small_dir):
    scored = model.score_inference_set(spark, small_dir, as_of=AS_OF)
    assert scored.count() == reports.build_inference_set(spark, small_dir).count()
    assert scored.where((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0


def _deliver(spark, small_dir, folder, part):
    rows = staging.read_loans(spark, small_dir)
    rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).write.parquet(os.path.join(folder, f"part-{part}"))


def test_saved_model_scores_like_the_fitted_one(spark, small_dir, scratch_dir):
    from loanstar.operators import datasets
    from loanstar.plans.warehouse import report_mart

    mart = report_mart(spark, small_dir)
    fitted = model.train(datasets.training_set(mart, AS_OF, drop_leaky=True))
    path = model.save(fitted, scratch_dir)
    rows = datasets.inference_set(mart)
    a = sorted(r[0] for r in model.score(fitted, rows).select("default_probability").collect())
    b = sorted(r[0] for r in model.score(model.load(path), rows).select("default_probability").collect())
    assert a == pytest.approx(b)


class _StoppingStore(TableStore):
    """A store whose writer stops after a number of table writes, as a killed job would."""

    def __init__(self, spark, root, writes_left):
        super().__init__(spark, root)
        self.writes_left = writes_left

    def stage(self, *args, **kwargs):
        if self.writes_left == 0:
            raise RuntimeError("stopped part-way")
        self.writes_left -= 1
        return super().stage(*args, **kwargs)


def test_a_delivery_with_few_rows_changes_nothing(spark, scratch_dir):
    def deliver(folder, loans):
        for name, header, rows in (("fact_db", "loan_id,days_past_due", loans), ("customer", "customer_id", 2), ("location", "branch_id", 2)):
            os.makedirs(os.path.join(scratch_dir, folder, name))
            with open(os.path.join(scratch_dir, folder, name, "a.csv"), "w", encoding="utf-8") as handle:
                handle.write("\n".join([header, *[f"K{i}" + ",1" * header.count(",") for i in range(rows)]]) + "\n")
        return os.path.join(scratch_dir, folder)

    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    first = refresh._stage_delivery(spark, deliver("night1", 10), store, "fail", ())
    refresh._publish_delivery(spark, store, first)
    version = store.current_version("staging", "loans")
    report = refresh.refresh_if_complete(spark, deliver("night2", 8), store, 0.9)
    assert [tuple(r) for r in report.collect()] == [("staging.loans", 8, False, 10), ("staging.customers", 2, False, 2), ("staging.location", 2, False, 2)]
    assert store.current_version("staging", "loans") == version and store.read("staging", "loans").count() == 10


def test_mart_changes_name_the_columns(spark, small_dir):
    mart = report_mart(spark, small_dir).checkpoint()
    loans = [r[0] for r in mart.groupBy("loan_id").count().where("count = 1").orderBy("loan_id").limit(4).select("loan_id").collect()]
    repeated = mart.where(F.col("loan_id") == loans[0])
    new = mart.where(F.col("loan_id") != loans[1]).unionByName(repeated)
    new = new.withColumn("region", F.when(F.col("loan_id") == loans[2], F.lit(None)).otherwise(F.col("region")))
    new = new.withColumn("loan_product", F.when(F.col("loan_id") == loans[2], F.lit("other")).otherwise(F.col("loan_product")))
    found = {r["loan_id"]: tuple(r)[1:] for r in changes.mart_changes(mart, new).collect()}
    assert found == {loans[0]: ("changed", 1, 2, []), loans[1]: ("removed", 1, 0, None), loans[2]: ("changed", 1, 1, ["region", "loan_product"])}
    assert {r["loan_id"]: r["change"] for r in changes.mart_changes(new, mart).collect()}[loans[1]] == "added"
    assert changes.mart_changes(mart, mart).isEmpty()
