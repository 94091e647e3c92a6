"""Jobs that resolve the comma-separated plant ids of each facility.

Facilities and plants are the two kinds of ``locations``. A token in the list is a valid plant id if it is exactly 24
hex digits (case-insensitive); any other token is malformed and matches no plant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.values import OBJECT_ID, object_id, split_list, try_object_id
from docloom.operators.lookup import join_on_key, join_on_array_keys, lookup_any
from docloom.operators.stages import unwind
from docloom.sources.tables import read_table

MALFORMED_VIEW = "malformed_plant_ids"

# Define the views in SQL over the table path, which Spark resolves on each read. A DataFrame would cache its file list.
_VIEW_SOURCE_CTES = """
    WITH facilities AS (
        SELECT _id AS facility_id, name AS facility, meta.mapping.atlas AS facility_atlas,
               split(meta.hierarchy.parents.loc_plants, ',') AS pieces
        FROM {locations} WHERE kind = 'facility'
    ), plants AS (
        SELECT _id AS plant_id, name AS plant, meta.mapping.atlas AS plant_atlas, meta.mapping.sap AS plant_sap
        FROM {locations} WHERE kind = 'plant'
    ), listed AS (
        SELECT *, explode_outer(array_distinct(
            transform(pieces, piece -> IF(piece RLIKE r'{object_id}', lower(piece), {if_malformed}))
        )) AS listed_id
        FROM facilities
    ), pairs AS (SELECT * FROM listed LEFT JOIN plants ON listed_id <=> plant_id)"""
_PLANT_MAP = """
    SELECT facility_id, plant_id, facility, facility_atlas, plant, plant_atlas, plant_sap
    FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY plant_id NULLS LAST) AS place FROM pairs)
    WHERE plant_id IS NOT NULL OR place = 1"""
_FIRST_PLANT = """
    SELECT facility_id, facility, facility_atlas, sort_array(collect_list(plant_id)) AS plant_ids,
           min_by(plant, plant_id) AS plant, min_by(plant_atlas, plant_id) AS plant_atlas,
           min_by(plant_sap, plant_id) AS plant_sap
    FROM pairs GROUP BY facility_id, facility, facility_atlas"""
_MALFORMED_IDS = """
    SELECT facility_id, place + 1 AS position, piece
    FROM facilities LATERAL VIEW posexplode(pieces) AS place, piece WHERE piece NOT RLIKE r'{object_id}'"""


def _select_facilities(locations: DataFrame) -> DataFrame:
    return locations.filter("kind = 'facility'").select(
        F.col("_id").alias("facility_id"),
        F.col("name").alias("facility"),
        F.col("meta.mapping.atlas").alias("facility_atlas"),
        split_list(F.col("meta.hierarchy.parents.loc_plants")).alias("pieces"),
    )


def _select_plants(locations: DataFrame) -> DataFrame:
    return locations.filter("kind = 'plant'").selectExpr(
        "_id AS plant_id",
        "name AS plant",
        "meta.mapping.atlas AS plant_atlas",
        "meta.mapping.sap AS plant_sap",
    )


def _pieces(locations: DataFrame) -> DataFrame:
    return unwind(
        _select_facilities(locations), "pieces", keep_empty=True, index="index"
    ).select(
        "facility_id",
        F.zeroifnull(F.col("index") + 1).alias("position"),
        F.col("pieces").alias("piece"),
        try_object_id(F.col("pieces")).alias("object_id"),
    )


def _register_views(
    spark: SparkSession, data_dir: str, view: str, query: str, strict: bool
) -> DataFrame:
    """Register ``view`` and the malformed id report as temporary views."""
    template_params = {
        "locations": f"parquet.`{data_dir.replace('`', '``')}/locations.parquet`",
        "object_id": OBJECT_ID,
        "if_malformed": (
            "raise_error('malformed object id: ' || piece)" if strict else "NULL"
        ),
    }
    for name, select_sql in ((MALFORMED_VIEW, _MALFORMED_IDS), (view, query)):
        definition = (_VIEW_SOURCE_CTES + select_sql).format(**template_params)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name.replace('`', '``')}` AS {definition}"
        )
    return spark.table(view)


def facility_plant_map(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "facility_plant_map",
    strict: bool = False,
) -> DataFrame:
    """Register a view with one row per facility-plant pair; a facility with no matching plant still gets one row.

    The view is not materialized, so each read reflects the current table. The ``malformed_plant_ids`` view reports
    malformed ids. With ``strict``, a malformed id fails the read instead.
    """
    return _register_views(spark, data_dir, view, _PLANT_MAP, strict)


def facility_first_plant(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "facility_first_plant",
    strict: bool = False,
) -> DataFrame:
    """Register a view with one row per facility: its plant ids and the codes of the plant with the smallest id."""
    return _register_views(spark, data_dir, view, _FIRST_PLANT, strict)


def facility_plant_documents(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return one document per facility with its plants and their codes nested in an array, ordered by plant id."""
    locations = read_table(spark, data_dir, "locations")
    plant_ids = F.transform("pieces", object_id if strict else try_object_id)
    facility_docs = lookup_any(
        _select_facilities(locations),
        "facility_id",
        plant_ids,
        _select_plants(locations),
        "plant_id",
        "plants",
    )
    return facility_docs.drop("pieces")


def unwind_plant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the plant id lists and classify each row as ``matched``, ``unknown``, ``malformed`` or ``no_list``."""
    locations = read_table(spark, data_dir, "locations")
    known_plants = _select_plants(locations).select(
        "plant_id", F.lit(True).alias("known")
    )
    match_status = (
        F.when(F.col("piece").isNull(), "no_list")
        .when(F.col("object_id").isNull(), "malformed")
        .when(F.col("known"), "matched")
        .otherwise("unknown")
    )
    return (
        join_on_key(_pieces(locations), known_plants, "object_id", "plant_id")
        .withColumn("verdict", match_status)
        .drop("known")
    )


def plant_facility_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant with the ids and distinct names of its facilities.

    All of a plant's facilities are collected into a single row; ``facility_plant_map`` has the same data as flat rows.
    """
    locations = read_table(spark, data_dir, "locations")
    plants = _select_plants(locations)
    facilities_by_plant = (
        join_on_array_keys(
            _select_facilities(locations),
            F.transform("pieces", try_object_id),
            plants.select("plant_id"),
            "plant_id",
        )
        .groupBy("plant_id")
        .agg(
            F.count("*").alias("count"),
            F.collect_list("facility_id").alias("ids"),
            F.collect_set("facility").alias("names"),
        )
    )
    return plants.join(facilities_by_plant, "plant_id", "left").select(
        "plant_id",
        "plant",
        "plant_sap",
        F.zeroifnull("count").alias("facility_count"),
        F.sort_array(F.coalesce("ids", F.array())).alias("facility_ids"),
        F.sort_array(F.coalesce("names", F.array())).alias("facility_names"),
    )
