import os

import pytest

from strata.plans import feeds, lakehouse
from tests.oracle import assert_same

CASES = [
    (feeds.weather_grid_query, lakehouse.WEATHER_GRID_SQL),
    (feeds.weather_grid_ingest_job, lakehouse.WEATHER_GRID_SQL),
    (lakehouse.weather_fact_dedup_job, lakehouse.WEATHER_FACT_DEDUP_SQL),
    (lakehouse.station_daily_rollup_query, lakehouse.STATION_DAILY_ROLLUP_SQL),
    (feeds.wind_grid_ingest_job, lakehouse.WIND_GRID_SQL),
    (lakehouse.fact_wind_measurement_query, lakehouse.FACT_WIND_SQL),
    (lakehouse.fact_weather_observation_job, lakehouse.FACT_WEATHER_OBSERVATION_SQL),
    (lakehouse.envelope_field_average_query, lakehouse.ENVELOPE_FIELD_AVERAGE_SQL),
    (lakehouse.dim_weather_station_query, lakehouse.DIM_WEATHER_STATION_SQL),
    (lakehouse.dim_species_query, lakehouse.DIM_SPECIES_SQL),
    (lakehouse.species_habitat_map_query, lakehouse.SPECIES_HABITAT_MAP_SQL),
    (lakehouse.dim_location_job, lakehouse.DIM_LOCATION_SQL),
    (lakehouse.postcode_location_map_query, lakehouse.POSTCODE_LOCATION_MAP_SQL),
    (lakehouse.station_nearest_postcode_query, lakehouse.STATION_NEAREST_POSTCODE_SQL),
    (lakehouse.geography_hierarchy_query, lakehouse.GEOGRAPHY_HIERARCHY_SQL),
    (lakehouse.weather_with_station_keys_query, lakehouse.WEATHER_WITH_STATION_KEYS_SQL),
    (lakehouse.latest_station_observations_query, lakehouse.LATEST_STATION_OBSERVATIONS_SQL),
    (lakehouse.fact_flight_movement_query, lakehouse.FACT_FLIGHT_MOVEMENT_SQL),
    (lakehouse.top_sectors_query, feeds.TOP_SECTORS_SQL),
    (lakehouse.fact_company_filing_query, lakehouse.FACT_COMPANY_FILING_SQL),
    (lakehouse.company_postcode_map_query, lakehouse.COMPANY_POSTCODE_MAP_SQL),
    (lakehouse.dim_airport_query, lakehouse.DIM_AIRPORT_SQL),
    (lakehouse.airport_nearest_postcode_query, lakehouse.AIRPORT_NEAREST_POSTCODE_SQL),
    (lakehouse.owner_company_match_query, lakehouse.OWNER_COMPANY_MATCH_SQL),
    (lakehouse.dim_habitat_query, lakehouse.DIM_HABITAT_SQL),
    (lakehouse.dim_company_history_query, lakehouse.DIM_COMPANY_HISTORY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)
