"""Each query against an independent SQL statement of its result, on the landing tables."""

import os

import pytest

from contactflow.plans import diagnostics as D
from contactflow.plans import export as E
from contactflow.plans import history as H
from contactflow.plans import lines as L
from contactflow.plans import recovery as R
from tests.oracle import assert_same_rows

CASES = [
    (E.join_stage, E.JOINED_RECORDS_SQL),
    (E.export_flat, E.FLAT_CONTACTS_SQL),
    (E.export_phone_records, E.PHONE_RECORDS_SQL),
    (E.first_profile_per_id, E.FIRST_PROFILE_PER_ID_SQL),
    (E.recode_gender_query, E.RECODED_GENDER_SQL),
    (E.join_unvalidated, E.UNVALIDATED_JOIN_SQL),
    (E.nest_phones_query, E.NESTED_PHONES_SQL),
    (D.unmatched_identity_lines, D.UNMATCHED_IDENTITY_SQL),
    (D.orphan_profile_ids, D.ORPHAN_PROFILES_SQL),
    (D.shadowed_profile_lines, D.SHADOWED_PROFILES_SQL),
    (D.shared_identity_ids, D.SHARED_IDS_SQL),
    (D.top_profile_ids, D.TOP_PROFILE_IDS_SQL),
    (D.join_match_summary, D.MATCH_SUMMARY_SQL),
    (D.email_domain_counts, D.DOMAIN_COUNTS_SQL),
    (D.validation_counts_by_file, D.COUNTS_BY_FILE_SQL),
    (D.redelivered_files, D.REDELIVERED_FILES_SQL),
    (D.cogroup_by_id, D.COGROUP_BY_ID_SQL),
    (D.late_landed_files, D.LATE_LANDED_FILES_SQL),
    (L.scan_identity_lines, L.SCANNED_IDENTITY_SQL),
    (L.scan_profile_lines, L.SCANNED_PROFILE_SQL),
    (L.scan_identity_glob, L.SCANNED_IDENTITY_GLOB_SQL),
    (L.parse_identity, L.PARSED_IDENTITY_SQL),
    (L.parse_profile, L.PARSED_PROFILE_SQL),
    (L.validate_email, L.EMAIL_CHECKS_SQL),
    (L.validate_identity_stage, L.VALIDATION_SQL),
    (L.annotate_valid_lines, L.ANNOTATED_SQL),
    (L.profile_line_rejects, L.PROFILE_REJECTS_SQL),
    (H.cogroup_lines, H.COGROUPED_LINES_SQL),
    (H.profile_history, H.PROFILE_VERSIONS_SQL),
    (H.profile_arrival_lag, H.ARRIVAL_LAGS_SQL),
    (R.complete_unmatched_contacts, R.COMPLETED_CONTACTS_SQL),
    (R.recover_invalid_contacts, R.RECOVERED_CONTACTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_export_matches_sql_mid_scale(spark, sf_mid, query, sql):
    assert assert_same_rows(query(spark, sf_mid), sf_mid, sql) > 0
