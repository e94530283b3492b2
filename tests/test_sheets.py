import pytest

from ledgerline.plans import sheets as plans
from ledgerline.plans import sheets_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.sheet_ingest, sql.SHEET_INGEST_SQL),
    (plans.sheet_ingest_report, sql.SHEET_REPORT_SQL),
    (plans.sheet_duplicate_groups, sql.SHEET_DUPLICATE_GROUPS_SQL),
    (plans.sheet_orphan_provinces, sql.SHEET_ORPHANS_SQL),
    (plans.sheet_entity_classes, sql.SHEET_ENTITY_CLASSES_SQL),
    (plans.sheet_unparsed_cells, sql.SHEET_UNPARSED_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_sheet_query_matches_sql(spark, data_root, query, statement):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        assert_same_rows(query(spark, folder), duck(folder), statement)
