"""Loading and feed jobs against their reference SQL (DuckDB) over the same tables."""

import pytest

from cellmix.plans import loading

from row_checks import assert_same_rows, duck_rows

CASES = [
    (loading.feed_typed_read, loading.FEED_TYPED_READ_SQL),
    (loading.quarantine_bad_rows, loading.QUARANTINE_BAD_ROWS_SQL),
    (loading.subject_first_rows, loading.SUBJECT_FIRST_ROWS_SQL),
    (loading.subject_conflicts, loading.SUBJECT_CONFLICTS_SQL),
    (loading.dense_surrogate_keys, loading.DENSE_SURROGATE_KEYS_SQL),
    (loading.normalize_load, loading.NORMALIZE_LOAD_SQL),
    (loading.load_if_absent, loading.LOAD_IF_ABSENT_SQL),
    (loading.quarantine_load, loading.QUARANTINE_LOAD_SQL),
    (loading.file_load_audit, loading.FILE_LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, sql))
