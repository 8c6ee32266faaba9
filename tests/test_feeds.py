import os

import pytest

from strata.plans import feeds
from tests.oracle import assert_same

CASES = [
    (feeds.flight_states_ingest_job, feeds.FLIGHT_STATES_SQL),
    (feeds.bird_sightings_query, feeds.BIRD_SIGHTINGS_SQL),
    (feeds.bird_observations_job, feeds.BIRD_OBSERVATIONS_SQL),
    (feeds.bird_photos_job, feeds.BIRD_PHOTOS_SQL),
    (feeds.protected_sites_query, feeds.PROTECTED_SITES_SQL),
    (feeds.postcodes_ingest_job, feeds.POSTCODE_RECORDS_SQL),
    (feeds.airports_ingest_job, feeds.AIRPORTS_SQL),
    (feeds.nw_companies_query, feeds.NW_COMPANIES_SQL),
    (feeds.business_jets_query, feeds.BUSINESS_JETS_SQL),
    (feeds.runways_frequencies_query, feeds.AIRPORT_RECORDS_SQL),
    (feeds.private_jet_ingest_job, feeds.PRIVATE_JET_LOAD_SQL),
    (feeds.site_features_upsert_job, feeds.SITE_FEATURES_UPSERT_SQL),
    (feeds.load_manifest_job, feeds.LOAD_MANIFEST_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)
