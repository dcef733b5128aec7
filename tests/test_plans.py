"""Physical-plan checks: pushdown, pruning, no cartesian joins, no Python, skew splits."""

import re

import pytest

from contactflow.plans import diagnostics, export, lines, protect, sketches, staged

BATCH_QUERIES = [
    export.export_flat, export.join_stage, export.join_unvalidated, export.first_profile_per_id,
    export.export_phone_records, export.recode_gender_query, export.nest_phones_query,
    lines.validate_identity_stage, lines.scan_identity_glob, lines.parse_identity, lines.parse_profile,
    lines.validate_email, lines.annotate_valid_lines, lines.profile_line_rejects,
    diagnostics.unmatched_identity_lines, diagnostics.orphan_profile_ids, diagnostics.shadowed_profile_lines,
    diagnostics.shared_identity_ids, diagnostics.top_profile_ids, diagnostics.join_match_summary,
    diagnostics.email_domain_counts, diagnostics.validation_counts_by_file, diagnostics.redelivered_files,
    diagnostics.cogroup_by_id, sketches.approx_distinct_valid_emails, sketches.approx_distinct_ids,
    sketches.approx_profiles_per_id_quantiles, sketches.approx_heavy_profile_ids, protect.export_protected,
    protect.encrypt_identity_emails, protect.verify_email_tokens, staged.parse_staged_joined,
    staged.resume_stopped_runs, staged.quarantine_staged_lines, staged.contacts_csv_from_staged,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_cartesian_or_python(spark, sf_small, query):
    plan = plan_text(query(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_export_scans_prune_and_push_down(spark, sf_small):
    plan = plan_text(export.export_flat(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    identity = [s for s in scans if "identity_lines" in s]
    assert identity and all("GreaterThan(line_no,0)" in s for s in identity)
    # Only the three columns the identity side needs are read.
    assert all(re.search(r"ReadSchema: struct<line_id:bigint,line_no:bigint,line:string>", s) for s in identity)


def test_staged_stage_filter_reaches_scan(spark, sf_small):
    plan = plan_text(staged.parse_staged_joined(spark, sf_small))
    assert "EqualTo(stage,joined)" in plan
    assert "written_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_export_join_salts_hot_ids(spark, sf_small):
    settings = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plan = executed_plan(export.join_stage(spark, sf_small))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    join_lines = [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftOuter" in line]
    assert join_lines and all("__salt" in line for line in join_lines)
    # The hot-id table reaches the join sides as a broadcast, never by shuffling them.
    assert "BroadcastHashJoin" in plan


def test_first_profile_is_partially_aggregated(spark, sf_small):
    plan = plan_text(export.first_profile_per_id(spark, sf_small))
    assert "partial_min" in plan
