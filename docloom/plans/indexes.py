"""Jobs that list a store's search indexes and migrate a collection together with its indexes."""

import json
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import vectors
from docloom.operators.text_index import build_text_index, extract_field_texts
from docloom.operators.vector_index import build_vector_index
from docloom.plans.text_search import text_index_build
from docloom.plans.vector_search import PLOT_INDEX_DEFINITION, vector_index_train
from docloom.session import resolve_output_folder
from docloom.sources import archives
from docloom.sources.files import Folder
from docloom.sources.store import Draft, Store
from docloom.sources.tables import read_table, create_small_df

READY = "READY"
SKIPPED = "SKIPPED"
FAILED = "FAILED"
MOVIE_INDEX_DEFINITIONS = {
    "title_idx": {"kind": "text", "dynamic": True},
    "plot_vec_idx": PLOT_INDEX_DEFINITION,
}
DEFINITIONS_FILE = "movies.indexes.json"

# Maps each index kind to its entry table and that table's document id column.
_ENTRY_TABLES_BY_KIND = {
    "text": ("postings", "doc_id"),
    "vector": ("vectors", "item_id"),
}
_SUMMARY_SCHEMA = "index_name string, status string, restored_documents bigint, indexed_documents bigint, entries bigint"

log = logging.getLogger(__name__)


def list_search_indexes(spark: SparkSession, index_dir: str) -> DataFrame:
    """List a store's fully built indexes, each with its size and the JSON definition needed to rebuild it."""
    version = Store(spark, index_dir).current()
    index_stats = [
        create_small_df(
            spark,
            [],
            "name string, kind string, definition string, documents long, entries long",
        )
    ]
    for name, definition in version.notes.get("indexes", {}).items():
        table, id_col = _ENTRY_TABLES_BY_KIND[definition["kind"]]
        metadata_cols = map(F.lit, (name, definition["kind"], json.dumps(definition)))
        index_stats.append(
            version.read(f"{name}.{table}").agg(
                *metadata_cols, F.count_distinct(id_col), F.count("*")
            )
        )
    return reduce(DataFrame.union, index_stats)


def search_index_catalog(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Build and list the text and vector indexes for the movies."""
    folder = resolve_output_folder(spark, index_dir)
    text_index_build(spark, data_dir, index_dir=folder)
    vector_index_train(spark, data_dir, cells=None, index_dir=folder)
    return list_search_indexes(spark, folder)


def backup_with_indexes(
    spark: SparkSession,
    data_dir: str,
    backup_dir: str,
    *,
    index_dir: str | None = None,
    definitions: Mapping[str, dict] = MOVIE_INDEX_DEFINITIONS,
) -> DataFrame:
    """Archive the movies and their index definitions, excluding index data, and return the definitions.

    If ``index_dir`` is set, the definitions are read from the indexes stored there.
    """
    if index_dir:
        definitions = Store(spark, index_dir).current().notes.get("indexes", {})
    archives.write_table_archive(
        read_table(spark, data_dir, "movies"), backup_dir, "movies"
    )
    Folder(spark, backup_dir).create_text(
        DEFINITIONS_FILE, json.dumps(definitions, indent=2)
    )
    rows = [(name, json.dumps(definition)) for name, definition in definitions.items()]
    return create_small_df(spark, rows, "index_name string, definition string")


def restore_with_indexes(
    spark: SparkSession, backup_dir: str, out_dir: str, *, skip_indexes: bool = False
) -> DataFrame:
    """Restore the movies from a backup and build the indexes it defines, unless ``skip_indexes`` is set.

    The documents are committed first, so an index build failure does not roll them back. A failed index is logged and
    reported as ``FAILED``. The returned summary is computed from the target store and also written there as a file.
    """
    with Store(spark, out_dir).publish() as draft:
        draft.replace(
            "movies", archives.read_table_archive(spark, backup_dir, "movies")
        )
        draft.notes.update(
            indexes={},
            wanted_indexes=json.loads(
                Folder(spark, backup_dir).read_text(DEFINITIONS_FILE)
            ),
        )
    return (
        _summarize_indexes(Store(spark, out_dir), SKIPPED)
        if skip_indexes
        else build_restored_indexes(spark, out_dir)
    )


def build_restored_indexes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Build the indexes a restore skipped or failed to build, using the target store's documents and definitions."""
    store = Store(spark, out_dir)
    metadata = store.current().notes
    for name in sorted(metadata["wanted_indexes"].keys() - metadata["indexes"].keys()):
        try:
            with store.publish() as draft:
                _build_index(
                    draft, name, draft.read("movies"), metadata["wanted_indexes"][name]
                )
        except (KeyError, TypeError, ValueError, *archives.READ_ERRORS) as error:
            log.error("the index %s cannot be built: %r", name, error)
    return _summarize_indexes(store, FAILED)


def restore_search_indexes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run a trial migration: back up the movies, then restore them once with and once without their indexes."""
    folder = f"{resolve_output_folder(spark, out_dir)}/{archives.generate_run_name()}"
    backup_with_indexes(spark, data_dir, f"{folder}/backup")

    def run_restore(target: str, skip: bool) -> DataFrame:
        summary = restore_with_indexes(
            spark, f"{folder}/backup", f"{folder}/{target}", skip_indexes=skip
        )
        return summary.select(F.lit(skip).alias("skip_indexes"), "*")

    return run_restore("indexed", skip=False).union(run_restore("plain", skip=True))


def _build_index(
    draft: Draft, name: str, documents: DataFrame, definition: dict
) -> None:
    """Build a text or vector index. A dynamic text index covers all string and string array columns except ``_id``."""
    if definition["kind"] == "text":
        text_cols = [
            column
            for column, dtype in documents.drop("_id").dtypes
            if dtype in ("string", "array<string>")
        ]
        fields = text_cols if definition.get("dynamic") else definition["fields"]
        build_text_index(
            draft, name, extract_field_texts(documents, fields), definition
        )
    elif (definition["kind"], definition.get("similarity")) == ("vector", "cosine"):
        items = documents.select(
            F.col("_id").alias("item_id"), F.col(definition["path"]).alias("vector")
        )
        valid_items = items.filter(
            vectors.is_valid_vector(F.col("vector"), definition["dimensions"])
        )
        build_vector_index(draft, name, valid_items, definition)
    else:
        raise ValueError(f"there is no such kind of index: {json.dumps(definition)}")


def _summarize_indexes(store: Store, status_if_absent: str) -> DataFrame:
    version = store.current()
    index_stats = {
        row.name: (row.documents, row.entries)
        for row in list_search_indexes(store.spark, store.path).collect()
    }
    document_count = version.read("movies").count()
    rows = [
        (
            name,
            READY if name in index_stats else status_if_absent,
            document_count,
            *index_stats.get(name, (None, None)),
        )
        for name in version.notes["wanted_indexes"]
    ]
    summary = create_small_df(store.spark, rows, _SUMMARY_SCHEMA)
    summary_json = json.dumps(
        [dict(zip(summary.columns, row)) for row in rows], indent=2
    )
    Folder(store.spark, store.path).create_text(
        f"summary-{archives.generate_run_name()}.json", summary_json
    )
    return summary
