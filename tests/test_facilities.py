"""Tests for resolving the plant IDs referenced by facilities."""

import pytest
from pyspark.errors import PySparkException

from docloom.plans import facilities, facilities_sql
from tests.support.compare import assert_same_rows, only
from tests.support.odd_tables import object_id
from tests.support.tables import run_duckdb_query, write_tables

JOBS_WITH_SQL = {
    facilities.facility_plant_map: facilities_sql.PLANT_MAP,
    facilities.facility_first_plant: facilities_sql.FIRST_PLANT,
    facilities.facility_plant_documents: facilities_sql.NESTED_PLANTS,
    facilities.unwind_plant_ids: facilities_sql.PLANT_ID_VALIDATION_RESULTS,
    facilities.plant_facility_sets: facilities_sql.FACILITY_SETS,
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_malformed_ids_are_reported_and_raise_in_strict_mode(spark, odd_dir):
    with pytest.raises(PySparkException, match="malformed object id"):
        facilities.facility_plant_map(spark, odd_dir, strict=True).collect()
    malformed = [
        row
        for row in run_duckdb_query(odd_dir, facilities_sql.PLANT_ID_VALIDATION_RESULTS)
        if row["verdict"] == "malformed"
    ]
    assert_same_rows(
        spark.table(facilities.MALFORMED_VIEW),
        only(malformed, "facility_id", "position", "piece"),
    )


def test_view_reflects_newly_added_plant(spark, tmp_path):
    meta = {"hierarchy": {"parents": {"loc_plants": object_id(2)}}}
    facility = {"_id": object_id(1), "kind": "facility", "meta": meta}
    source = write_tables(tmp_path, locations=[facility])
    assert only(
        facilities.facility_plant_map(spark, source, view="sites", strict=True), "plant"
    ) == [{"plant": None}]
    write_tables(
        source, locations=[{"_id": object_id(2), "kind": "plant", "name": "North"}]
    )
    assert only(spark.table("sites"), "plant") == [{"plant": "North"}]
