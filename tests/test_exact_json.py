"""Tests that updates preserve deeply nested documents and values that VARIANT cannot represent."""

import json
from datetime import datetime

import pytest

from docloom.plans import changes, json_updates, loading
from docloom.sources.store import Store
from tests.support.compare import normalize_json
from tests.support.odd_tables import NEW_RUN, OLD_RUN
from tests.support.tables import write_tables

LONG_DIGITS = "12345678901234567890123456789012345678901"
EDGE_CASE_JSON_MEMBERS = (
    f'"long":{LONG_DIGITS},"fine":[1.2345678901234567890123e5,-1e999,1E-999,0.{LONG_DIGITS}],"half":"\\ud800 \\uDC00\\\\ud800",'
    '"\\ud801":"\\ud83d\\ude00","imitation":["﷐#1e5","\\uFDD0u0041","1e5]"],'
    f'"deep":{"{\"n\":" * 600}1e400{"}" * 600}'
)


def order(extra_members: str) -> str:
    return f'{{"_id":"1",{EDGE_CASE_JSON_MEMBERS},{extra_members}}}'


def lines(*docs: tuple) -> list[dict]:
    return [
        {"line_id": line_id, "backup_run": run, "db": "shop", "coll": coll, "doc": doc}
        for line_id, (run, coll, doc) in enumerate(docs)
    ]


def update(
    change_id: int, updated_fields: str, removed_fields: list[str], before: str
) -> dict:
    return {
        "change_id": change_id,
        "operation_type": "update",
        "ns": {"db": "shop", "coll": "orders"},
        "document_key": {"_id": "1"},
        "full_document_before_change": before,
        "update_description": {
            "updated_fields": updated_fields,
            "removed_fields": removed_fields,
        },
        "cluster_time": datetime(2024, 6, 1),
    }


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    stored_doc = order('"customer":"c","status":"NEW","total":1')
    patch = (
        f'{{"_id":"1","total":{LONG_DIGITS}2,"deep":{"{\"n\":" * 600}1e400{"}" * 600}}}'
    )
    events = [
        update(
            1,
            f'{{"total":{LONG_DIGITS}2,"﷐":1}}',
            ["status"],
            before=stored_doc.replace("1e999", "10.0e+998"),
        ),
        update(
            2,
            f'{{"total":{LONG_DIGITS}3}}',
            ["﷐"],
            before=order(f'"customer":"c","total":{LONG_DIGITS}4,"﷐":1'),
        ),
    ]
    dump = lines((NEW_RUN, "orders", stored_doc), (NEW_RUN, "order_patches", patch))
    return write_tables(
        tmp_path_factory.mktemp("fragile"), dump_lines=dump, change_events=events
    )


@pytest.mark.parametrize(
    ("job", "rest"),
    [
        (json_updates.update_orders_where, '"status":"NEW","total":101'),
        (json_updates.merge_into_orders, f'"status":"NEW","total":{LONG_DIGITS}2'),
        (json_updates.json_merge_patch, f'"status":"NEW","total":{LONG_DIGITS}2'),
        (
            json_updates.reshape_orders,
            '"status":"NEW","total":1,"meta":{"delivery":{"city":"unknown"}}',
        ),
        (changes.cdc_apply, f'"total":{LONG_DIGITS}3'),
    ],
)
def test_update_preserves_other_fields(spark, source, job, rest):
    assert normalize_json(job(spark, source).first().document) == normalize_json(
        order(f'"customer":"c",{rest}')
    )


def test_first_match_update_preserves_other_fields(spark, source, out_dir):
    json_updates.update_one_per_customer(spark, source, out_dir=out_dir)
    stored_doc = Store(spark, out_dir).read("orders").first().doc
    assert normalize_json(stored_doc) == normalize_json(
        order('"customer":"c","status":"paid","total":1')
    )


def test_last_post_image_matches_cdc_apply_result(spark, source):
    last_image = changes.cdc_post_images(spark, source).filter("change_id = 2").first()
    assert normalize_json(last_image.document) == normalize_json(
        changes.cdc_apply(spark, source).first().document
    )


def test_audits_compare_numbers_by_exact_value(spark, source):
    assert [
        row.change_id for row in changes.cdc_gap_check(spark, source).collect()
    ] == [2]
    audit = {
        row.field: row[-3:]
        for row in changes.cdc_field_audit(spark, source)
        .filter("change_id = 2")
        .collect()
    }
    assert audit == {
        "total": (True, f"{LONG_DIGITS}4", f"{LONG_DIGITS}3"),
        "﷐": (True, "1", None),
    }


def test_snapshot_diff_compares_by_exact_value(spark, tmp_path):
    equal = [
        (LONG_DIGITS, f"0.{LONG_DIGITS}0e41"),
        ("0", "-0e5"),
        ("1.50", "15e-1"),
        ('"\\ud800"', '"\\uD800"'),
        ("1.0", "1"),
    ]
    unequal = [
        (f"{LONG_DIGITS}1", f"{LONG_DIGITS}2"),
        ("1e999", "1e998"),
        ("1e5", '"1e5"'),
        ('"\\ud800"', '"?"'),
        ("1e1", "-10"),
    ]
    docs = [
        (run, "orders", f'{{"_id":{json.dumps(str(pair))},"x":[{value}]}}')
        for pair in equal + unequal
        for run, value in zip((OLD_RUN, NEW_RUN), pair)
    ]
    result = changes.snapshot_diff(
        spark, write_tables(tmp_path, dump_lines=lines(*docs))
    )
    assert {row.document_id for row in result.collect()} == set(map(str, unequal))


def test_line_with_forged_terminator_is_malformed(spark, tmp_path):
    # These lines are corrupted on purpose for the test.
    forged_lines = [
        '{"_id":"x"},"end of line"',
        '{"_id":"y"},"end of line"] junk',
        '{"_id":"z"}]',
    ]
    source = write_tables(
        tmp_path, dump_lines=lines(*((NEW_RUN, "orders", doc) for doc in forged_lines))
    )
    assert all(
        "malformed" in list(row)
        for row in loading.load_json_orders(spark, source).collect()
    )
