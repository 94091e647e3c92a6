"""Input tables and their explicit schemas. No job relies on schema inference."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docloom.sources.files import Folder

SCHEMAS = {
    "order_docs": """
        _id string, pk bigint, order_number string, category string,
        value struct<product_id: string, region: string>,
        dependencies struct<
            products_v1: array<struct<value: struct<product_id: string, description: string>>>,
            warehouses_v1: array<struct<value: struct<region: string, warehouse: string>>>>""",
    "products": "_id string, name string, category string, value struct<product_id: string, description: string>",
    "warehouses": "_id string, value struct<region: string, warehouse: string>",
    "locations": """
        _id string, kind string, name string,
        meta struct<
            mapping: struct<atlas: string, sap: string>,
            hierarchy: struct<parents: struct<loc_plants: string>>>""",
    "offers": """
        _id struct<offer_id: string, widget_type: string, target_country: string>,
        range_from_time timestamp_ntz, range_to_time timestamp_ntz""",
    "offer_events": """
        _id struct<offer_id: string, widget_type: string, target_country: string, ifa: string>,
        event_time timestamp_ntz, weight double,
        offer_group_id string, agency_id string, advertiser_id string, demand_deal_id string""",
    "accounts": "_id string, owner string, balance decimal(18,2)",
    "transfers": """
        _id string, from_account string, to_account string, amount decimal(18,2), created_at timestamp_ntz,
        decision string, decided_at timestamp_ntz, note string""",
    "dump_lines": "line_id bigint, backup_run string, db string, coll string, doc string",
    "change_events": """
        change_id bigint, operation_type string, ns struct<db: string, coll: string>,
        document_key struct<_id: string>, full_document string, full_document_before_change string,
        update_description struct<updated_fields: string, removed_fields: array<string>>,
        cluster_time timestamp_ntz""",
    "movies": """
        _id string, title string, year int, genres array<string>, plot string, fullplot string,
        plot_embedding array<float>""",
    "search_requests": """
        request_id bigint, kind string, query_text string, search_path string, match_criteria string,
        fuzzy boolean, query_vector string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    metadata_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    return "{} files, {}".format(
        *files.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream a table, reading at most ``batch_bytes`` per micro-batch. Files added later arrive as new rows."""
    if not data_dir or not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"no table {name} to stream in {data_dir!r}")
    # The file source accepts a single file only when the path is a glob pattern, hence the braces.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
