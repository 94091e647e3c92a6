"""DuckDB reference queries for the facility jobs."""

_WITH_LINKS = """
    WITH facilities AS (
        SELECT _id AS facility_id, name AS facility, meta.mapping.atlas AS facility_atlas,
               string_split(meta.hierarchy.parents.loc_plants, ',') AS listed
        FROM locations WHERE kind = 'facility'
    ), plants AS (
        SELECT _id AS plant_id, name AS plant, meta.mapping.atlas AS plant_atlas, meta.mapping.sap AS plant_sap
        FROM locations WHERE kind = 'plant'
    ), pieces AS (
        SELECT *, CASE WHEN regexp_full_match(piece, '[0-9a-fA-F]{24}') THEN lower(piece) END AS object_id
        FROM (SELECT facility_id, generate_subscripts(listed, 1)::INT AS position, unnest(listed) AS piece
              FROM facilities)
    ), links AS (
        SELECT DISTINCT facility_id, plant_id FROM pieces JOIN plants ON object_id = plant_id
    )
"""

PLANT_MAP = f"""{_WITH_LINKS}
    SELECT facility_id, plant_id, facility, facility_atlas, plant, plant_atlas, plant_sap
    FROM facilities LEFT JOIN links USING (facility_id) LEFT JOIN plants USING (plant_id)
"""

FIRST_PLANT = f"""{_WITH_LINKS}
    SELECT facility_id, facility, facility_atlas, coalesce(ids, []) AS plant_ids, plant, plant_atlas, plant_sap
    FROM facilities
    LEFT JOIN (SELECT facility_id, list_sort(list(plant_id)) AS ids FROM links GROUP BY ALL) USING (facility_id)
    LEFT JOIN plants ON plant_id = ids[1]
"""

NESTED_PLANTS = f"""{_WITH_LINKS}
    SELECT facility_id, facility, facility_atlas,
           coalesce(list(p ORDER BY plant_id) FILTER (plant_id IS NOT NULL), []) AS plants
    FROM facilities LEFT JOIN links USING (facility_id) LEFT JOIN plants p USING (plant_id)
    GROUP BY facility_id, facility, facility_atlas
"""

PLANT_ID_VALIDATION_RESULTS = f"""{_WITH_LINKS}
    SELECT pieces.*,
           CASE WHEN object_id IS NULL THEN 'malformed' WHEN plant_id IS NULL THEN 'unknown' ELSE 'matched' END
               AS verdict
    FROM pieces LEFT JOIN plants ON object_id = plant_id
    UNION ALL
    SELECT facility_id, 0, NULL, NULL, 'no_list' FROM facilities WHERE listed IS NULL
"""

FACILITY_SETS = f"""{_WITH_LINKS}
    SELECT plant_id, plant, plant_sap, count(facility_id) AS facility_count,
           list_sort(list_distinct(list(facility_id))) AS facility_ids,
           list_sort(list_distinct(list(facility))) AS facility_names
    FROM plants LEFT JOIN links USING (plant_id) LEFT JOIN facilities USING (facility_id) GROUP BY ALL
"""
