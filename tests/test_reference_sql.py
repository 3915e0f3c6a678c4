"""Each query that has reference SQL matches DuckDB on the odd and sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from roadspark.plans import audit, changesets, checks, features, network
from tests.compare import duck, rows_equal
from tests.conftest import data_root

CASES = {
    "scan_features": (features.scan_features, features.SCAN_FEATURES_SQL),
    "location_lists": (features.location_lists, features.LOCATION_LISTS_SQL),
    "road_reference_summary": (features.road_reference_summary, features.ROAD_REFERENCE_SUMMARY_SQL),
    "placement_summary": (features.placement_summary, features.PLACEMENT_SUMMARY_SQL),
    "road_reference_flags": (features.road_reference_flags, features.ROAD_REFERENCE_FLAGS_SQL),
    "accept_pages": (features.accept_pages, features.ACCEPT_PAGES_SQL),
    "filter_feature_type": (features.filter_feature_type, features.FILTER_FEATURE_TYPE_SQL),
    "feature_snapshot_at": (features.feature_snapshot_at, features.FEATURE_SNAPSHOT_AT_SQL),
    "features_by_county": (features.features_by_county, features.FEATURES_BY_COUNTY_SQL),
    "features_by_municipality": (features.features_by_municipality, features.FEATURES_BY_MUNICIPALITY_SQL),
    "latest_versions": (features.latest_versions, features.LATEST_VERSIONS_SQL),
    "feature_versions": (features.feature_versions, features.FEATURE_VERSIONS_SQL),
    "catalogue_attributes": (features.catalogue_attributes, features.CATALOGUE_ATTRIBUTES_SQL),
    "catalogue_relationships": (features.catalogue_relationships, features.CATALOGUE_RELATIONSHIPS_SQL),
    "fetched_totals": (audit.fetched_totals, audit.FETCHED_TOTALS_SQL),
    "fetch_audit": (audit.fetch_audit, audit.FETCH_AUDIT_SQL),
    "scan_segments": (network.scan_segments, network.SCAN_SEGMENTS_SQL),
    "flatten_records": (network.flatten_records, network.FLATTEN_RECORDS_SQL),
    "road_network_extract": (network.road_network_extract, network.ROAD_NETWORK_EXTRACT_SQL),
    "union_pages": (network.union_pages, network.UNION_PAGES_SQL),
    "county_network_at_date": (network.county_network_at_date, network.COUNTY_NETWORK_AT_DATE_SQL),
    "segments_by_road_reference": (network.segments_by_road_reference, network.SEGMENTS_BY_ROAD_REFERENCE_SQL),
    "features_by_road_reference": (features.features_by_road_reference, features.FEATURES_BY_ROAD_REFERENCE_SQL),
    "drop_test_roads": (network.drop_test_roads, network.DROP_TEST_ROADS_SQL),
    "drivable_roads": (network.drivable_roads, network.DRIVABLE_ROADS_SQL),
    "segments_by_county": (network.segments_by_county, network.SEGMENTS_BY_COUNTY_SQL),
    "segments_by_municipality": (network.segments_by_municipality, network.SEGMENTS_BY_MUNICIPALITY_SQL),
    "segment_snapshot_at": (network.segment_snapshot_at, network.SEGMENT_SNAPSHOT_AT_SQL),
    "segments_by_link_type": (network.segments_by_link_type, network.SEGMENTS_BY_LINK_TYPE_SQL),
    "segments_by_detail_level": (network.segments_by_detail_level, network.SEGMENTS_BY_DETAIL_LEVEL_SQL),
    "close_entries": (changesets.close_entries, changesets.CLOSE_ENTRIES_SQL),
    "close_features_in_area": (changesets.close_features_in_area, changesets.CLOSE_FEATURES_IN_AREA_SQL),
    "restore_entries": (changesets.restore_entries, changesets.RESTORE_ENTRIES_SQL),
    "remove_entries": (changesets.remove_entries, changesets.REMOVE_ENTRIES_SQL),
    "duplicate_object_violations": (changesets.duplicate_object_violations, changesets.DUPLICATE_OBJECT_VIOLATIONS_SQL),
    "change_request_targets": (checks.change_request_targets, checks.CHANGE_REQUEST_TARGETS_SQL),
    "segment_length_by_county": (network.segment_length_by_county, network.SEGMENT_LENGTH_BY_COUNTY_SQL),
    "network_extract_filtered": (network.network_extract_filtered, network.NETWORK_EXTRACT_FILTERED_SQL),
    "dedup_object_versions": (changesets.dedup_object_versions, changesets.DEDUP_OBJECT_VERSIONS_SQL),
}


SCALES = ["odd", "sf0.01"] + (["sf0.1"] if os.environ.get("ROADSPARK_LARGE_TESTS") else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.sql(sql)
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    ok, msg = rows_equal(got, want)
    assert ok, msg
