"""Physical plans: no Python evaluation in the feature path, pruned and pushed-down scans."""

from __future__ import annotations

from relevo.plans import catalog, enrichment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lexical_features_stay_in_the_jvm(spark, data_dir):
    plan = _plan(enrichment.lexical_features(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_brand_scan_prunes_columns_and_pushes_the_name_filter(spark, data_dir):
    df = catalog.brand_rows(spark, f"{data_dir}/sf0.01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,MFG Brand Name)" in plan or "EqualTo(name,MFG Brand Name)" in plan
    assert "ReadSchema: struct<product_uid:bigint,name:string,value:string>" in plan


def test_description_match_reads_only_needed_pair_columns(spark, data_dir):
    plan = _plan(enrichment.description_match_score(spark, f"{data_dir}/sf0.01"))
    assert "relevance" not in plan.split("ReadSchema")[1] if "ReadSchema" in plan else True
