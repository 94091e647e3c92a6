"""Pure-Python, row-by-row reference implementation of document parsing and change replay, used to verify the jobs."""

import json
import re
from dataclasses import dataclass

from tests.support.compare import normalize_json
from tests.support.odd_tables import NEW_RUN
from tests.support.tables import read_table_rows

MISSING = object()
SYSTEM_DATABASES = ("admin", "local", "config")
OPERATIONS = ("insert", "replace", "update", "delete")


@dataclass(frozen=True)
class Number:
    spelling: str


def parse(text):
    try:
        return json.loads(text, parse_int=Number, parse_float=Number)
    except (TypeError, ValueError):
        return MISSING


def write(value):
    if value is MISSING:
        return None
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{write(member)}" for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(write, value)) + "]"
    return value.spelling if isinstance(value, Number) else json.dumps(value)


def same(left, right):
    return normalize_json(write(left)) == normalize_json(write(right))


def get_at_path(value, *path):
    for segment in path:
        if isinstance(segment, int):
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else MISSING
            )
        else:
            value = value.get(segment, MISSING) if isinstance(value, dict) else MISSING
    return value


def string(value):
    return value if isinstance(value, str) else None


def number(value):
    return float(value.spelling) if isinstance(value, Number) else None


def parse_numeric_string(value):
    is_numeric = isinstance(value, str) and re.fullmatch(r" *[-+.0-9eE]+ *", value)
    return number(parse(value)) if is_numeric else None


def fields(document, *names):
    field_values = {
        "customer": string(get_at_path(document, "customer")),
        "status": string(get_at_path(document, "status")),
        "total": number(get_at_path(document, "total")),
        "city": string(get_at_path(document, "shipping", "address", "city")),
    }
    return {name: field_values[name] for name in names}


def walk(value, path=None, enter_arrays=True):
    """Recursively yield ``(path, is_object_member, value)`` for each nested value."""
    if isinstance(value, dict):
        for name, member in value.items():
            child_path = name if path is None else f"{path}.{name}"
            yield child_path, True, member
            yield from walk(member, child_path, enter_arrays)
    elif isinstance(value, list) and enter_arrays:
        for element in value:
            yield f"{path}[]", False, element
            yield from walk(element, f"{path}[]")


def lines(data_dir, run=NEW_RUN):
    rows = sorted(
        read_table_rows(data_dir, "dump_lines"), key=lambda row: row["line_id"]
    )
    parsed = [
        row | {"body": parse(row["doc"])} for row in rows if row["backup_run"] == run
    ]
    return [row | {"id": string(get_at_path(row["body"], "_id"))} for row in parsed]


def deduplicate_dump_lines(data_dir, run=NEW_RUN):
    first_line_by_key = {}
    for line in lines(data_dir, run):
        if line["id"] is not None:
            first_line_by_key.setdefault((line["db"], line["coll"], line["id"]), line)
    return first_line_by_key


def collection(data_dir, coll="orders", db="shop"):
    """Return a collection's documents keyed by ID, in dump line order."""
    return {
        key[2]: line["body"]
        for key, line in deduplicate_dump_lines(data_dir).items()
        if key[:2] == (db, coll)
    }


def replay(data_dir, predicate):
    """Apply events matching ``predicate``. Return the documents and each event with its key and before/after images."""
    documents = {
        key: line["body"] for key, line in deduplicate_dump_lines(data_dir).items()
    }
    events = {
        event["change_id"]: event
        for event in read_table_rows(data_dir, "change_events")
    }
    applied_events = []
    for _, event in sorted(events.items()):
        key = (
            get_at_path(event, "ns", "db"),
            get_at_path(event, "ns", "coll"),
            get_at_path(event, "document_key", "_id"),
        )
        operation = event["operation_type"]
        if (
            None in map(string, key)
            or operation not in OPERATIONS
            or not predicate(key, event)
        ):
            continue
        before = documents.pop(key, MISSING)
        if operation == "update":
            description = event["update_description"] or {}
            base_document = {"_id": key[2]} if before is MISSING else before
            merged = base_document | parse(description.get("updated_fields") or "{}")
            removed_fields = description.get("removed_fields") or []
            documents[key] = {
                name: value
                for name, value in merged.items()
                if name not in removed_fields
            }
        elif operation != "delete":
            documents[key] = parse(event["full_document"] or "{}")
        applied_events.append(
            event | {"key": key, "before": before, "after": documents.get(key, MISSING)}
        )
    return documents, applied_events


def replay_order_changes(data_dir):
    documents, applied_events = replay(
        data_dir, lambda key, _: key[:2] == ("shop", "orders")
    )
    return {
        key[2]: body for key, body in documents.items() if key[:2] == ("shop", "orders")
    }, applied_events
