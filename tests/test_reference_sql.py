"""Control-table queries against their reference SQL, run by DuckDB on the same tables."""

import duckdb
import pytest

from periodlake.plans import views
from tests.conftest import data_dir

TABLES = ["families", "catalog_entries", "source_files", "digest_registry", "manifest_entries", "build_records",
          "lake_files"]

CASES = [
    (views.read_manifest, views.MANIFEST_AS_READ_SQL),
    (views.read_build_index, views.BUILD_INDEX_AS_READ_SQL),
    (views.list_published, views.PUBLISHED_MONTH_FILES_SQL),
    (views.partition_keys, views.LAKE_PATH_KEYS_SQL),
    (views.cache_usage, views.BUILD_CACHE_USAGE_SQL),
    (views.recipe_census, views.RECIPE_CENSUS_SQL),
    (views.lake_bytes_by_family, views.LAKE_BYTES_BY_FAMILY_SQL),
    (views.stale_manifest_claims, views.STALE_MANIFEST_CLAIMS_SQL),
    (views.published_families, views.PUBLISHED_FAMILIES_SQL),
    (views.find_orphans, views.ORPHANED_MONTHS_SQL),
    (views.prune_candidates, views.PRUNABLE_BUILDS_SQL),
    (views.prune_build_cache_report, views.PRUNE_TOTALS_SQL),
    (views.upsert_builds_into_manifest, views.MANIFEST_WITH_CURRENT_BUILDS_SQL),
]


def _norm(rows):
    return sorted(tuple(None if v is None else (list(v) if isinstance(v, (list, tuple)) else v) for v in r)
                  for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert _norm(got) == _norm(want)
