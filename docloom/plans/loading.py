"""Jobs that load JSON into collections."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import json_read
from docloom.functions.shop import ORDERS, SHOP, order_fields
from docloom.functions.times import utc_now
from docloom.operators.documents import deduplicate_documents, validate_lines, with_body
from docloom.operators.stages import with_computed
from docloom.session import run_concurrently
from docloom.sources.dumps import LATEST_RUN, read_collection_lines
from docloom.sources.json_files import read_json
from docloom.sources.store import Store
from docloom.sources.tables import SCHEMAS

ORDER_COLLECTIONS = ("order_docs", "products", "warehouses")
# Defaults for empty order form fields, and the order number prefix.
DEFAULT_CUSTOMER = "Demo Customer"
DEFAULT_STATUS = "NEW"
ORDER_PREFIX = "ORD-"


class LoadError(RuntimeError):
    """Raised when a load fails row count reconciliation. Nothing is published."""


def load_order_files(
    spark: SparkSession,
    files_dir: str,
    *,
    collections: Sequence[str] = ORDER_COLLECTIONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite each collection from the JSON Lines files in ``files_dir/<collection>`` and return document counts."""
    with Store(spark, out_dir).publish() as draft:

        def load_collection(name: str) -> DataFrame:
            return draft.replace(
                name, read_json(spark, f"{files_dir}/{name}", SCHEMAS[name])
            ).agg(
                F.lit(name).alias("collection"),
                F.count("*").alias("documents"),
                F.count("value").alias("documents_with_value"),
            )

        return reduce(
            DataFrame.union, run_concurrently(spark, load_collection, collections)
        )


def load_movie_files(
    spark: SparkSession,
    files_dir: str,
    *,
    form: str = "lines",
    expected: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``movies`` from JSON files in ``lines`` or ``array`` format and return a summary row per movie.

    If ``expected`` is set and the row count differs, the load fails and the existing collection is preserved.
    """
    with Store(spark, out_dir).publish() as draft:
        movies = draft.replace(
            "movies", read_json(spark, files_dir, SCHEMAS["movies"], form)
        )
        if expected is not None and (loaded_count := movies.count()) != expected:
            raise LoadError(
                f"{files_dir} holds {loaded_count} movies instead of {expected}"
            )
    return movies.select(
        F.lit(form).alias("file_form"),
        F.col("_id").alias("movie_id"),
        "title",
        "year",
        "genres",
        F.octet_length("plot").alias("plot_bytes"),
        F.octet_length("fullplot").alias("fullplot_bytes"),
        F.array_size("plot_embedding").alias("dimensions"),
    )


def load_json_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Load raw order lines into a typed table, quarantine invalid and duplicate lines, and return each line's status."""
    lines = read_collection_lines(spark, data_dir, run, SHOP, ORDERS)
    order_id = F.col("document_id").alias("order_id")
    parsed_orders = with_body(deduplicate_documents(lines)).select(
        "line_id", order_id, *order_fields(F.col("body"), "customer", "status", "total")
    )
    with Store(spark, out_dir).publish() as draft:
        loaded = draft.replace(ORDERS, parsed_orders)
        rejected = validate_lines(lines.join(loaded, "line_id", "anti"))
        reason = F.coalesce("fault", F.lit("duplicate")).alias("verdict")
        quarantined = draft.replace(
            "quarantine", rejected.select("line_id", reason, order_id, "doc")
        ).drop("doc")
        results = quarantined.unionByName(
            loaded.withColumn("verdict", F.lit("loaded")), allowMissingColumns=True
        )
        if (output_count := results.count()) != (input_count := lines.count()):
            raise LoadError(
                f"{input_count} lines were delivered, but {output_count} were loaded or quarantined"
            )
    return results


def order_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse order form submissions into orders and append those not already stored.

    Empty fields get defaults, except the total, which is never imputed. Invalid lines go to a quarantine table.
    """
    lines = read_collection_lines(spark, data_dir, run, SHOP, "order_requests")
    requests = deduplicate_documents(lines).withColumnRenamed(
        "document_id", "request_id"
    )
    with Store(spark, out_dir).publish() as draft:
        if draft.has(ORDERS):
            requests = requests.join(draft.read(ORDERS), "request_id", "anti")
        draft.append(ORDERS, _parse_order_requests(requests))
        draft.replace(
            "unreadable",
            validate_lines(lines)
            .filter("document_id IS NULL")
            .select("line_id", "fault", "doc"),
        )
    return draft.read(ORDERS)


def _parse_order_requests(requests: DataFrame) -> DataFrame:
    body = F.col("body")

    def get_nonzero_number(field: str) -> Column:
        return F.nullifzero(json_read.number_only(body, f"$.body.{field}"))

    def get_string_or_default(field: str, default: str) -> Column:
        string_value = F.nullif(
            json_read.string_only(body, f"$.body.{field}"), F.lit("")
        )
        raw_number = json_read.string_only(F.col("as_written"), f"$.body.{field}")
        return F.coalesce(
            string_value,
            F.when(get_nonzero_number(field).isNotNull(), raw_number),
            F.lit(default),
        ).alias(field)

    total = F.coalesce(
        get_nonzero_number("total"),
        json_read.parse_number(json_read.string_only(body, "$.body.total")),
    )
    return with_computed(
        with_body(requests), "as_written", json_read.parse_numbers_as_strings("doc")
    ).select(
        "request_id",
        get_string_or_default("customer", DEFAULT_CUSTOMER),
        get_string_or_default("status", DEFAULT_STATUS),
        total.alias("total"),
        F.concat(F.lit(ORDER_PREFIX), "request_id").alias("order_number"),
        utc_now().alias("created_at"),
    )
