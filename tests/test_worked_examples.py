"""Small scenarios whose results can be checked by hand, using the standard sample data for these jobs."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from docloom.plans import facilities, offers, orders, transfers
from tests.support.compare import collect_rows
from tests.support.odd_tables import object_id
from tests.support.tables import write_tables


def june_datetime(day, hour=0, minute=0):
    return datetime(2024, 5, 31, hour, minute) + timedelta(days=day)


def test_duplicate_load_duplicates_dependencies_for_each_order(spark, tmp_path):
    order = {"pk": 12345, "value": {"product_id": "P42", "region": "WEST"}}
    product = {"value": {"product_id": "P42", "description": "Test Product"}}
    warehouse = {"value": {"region": "WEST", "warehouse": "Main West Warehouse"}}
    tables = {"order_docs": order, "products": product, "warehouses": warehouse}
    source = write_tables(
        tmp_path,
        **{
            name: [row | {"_id": "1"}, row | {"_id": "2"}]
            for name, row in tables.items()
        },
    )
    dependencies = {"products_v1": [product] * 2, "warehouses_v1": [warehouse] * 2}
    exported = [
        json.loads(row["document"])
        for row in collect_rows(orders.enrich_orders_json(spark, source))
    ]
    assert (
        exported
        == [{"__pk": 12345, "value": order["value"], "dependencies": dependencies}] * 2
    )


def test_orders_match_widget_products_by_category(spark, tmp_path):
    catalog = {
        "electronics": ["WidgetMaster 3000", "widget Lite", "Gadget Pro"],
        "toys": ["WidgetToy", "GameConsole"],
    }
    products = [
        {"_id": name, "name": name, "category": key}
        for key, names in catalog.items()
        for name in names
    ]
    source = write_tables(
        tmp_path,
        products=products,
        order_docs=[{"_id": key, "category": key} for key in catalog],
    )
    matches_df = orders.orders_matching_products(spark, source).select(
        "category", "matching_products.name"
    )
    assert dict(matches_df.collect()) == {
        "electronics": ["WidgetMaster 3000", "widget Lite"],
        "toys": ["WidgetToy"],
    }


def test_facility_views_differ_only_in_second_plant(spark, tmp_path):
    plant_ids_by_facility = {
        "1": f"{object_id(1)},{object_id(2)}",
        "2": object_id(3),
        "3": object_id(255),
    }
    facility_rows = [
        {
            "_id": name,
            "kind": "facility",
            "name": name,
            "meta": {"hierarchy": {"parents": {"loc_plants": plant_ids}}},
        }
        for name, plant_ids in plant_ids_by_facility.items()
    ]
    plant_rows = [
        {"_id": object_id(i), "kind": "plant", "name": name}
        for i, name in enumerate("ABC", start=1)
    ]
    source = write_tables(tmp_path, locations=facility_rows + plant_rows)
    all_plants, first_plants = (
        sorted(view(spark, source).select("facility", "plant").collect())
        for view in (facilities.facility_plant_map, facilities.facility_first_plant)
    )
    assert all_plants == [("1", "A"), ("1", "B"), ("2", "C"), ("3", None)]
    assert first_plants == [("1", "A"), ("2", "C"), ("3", None)]


@pytest.mark.parametrize(
    ("job", "second_offer"),
    [
        (offers.offer_summary, (june_datetime(5, 22, 10), 5.5, 2.75, 3.3)),
        (offers.offer_summary_own_range, (june_datetime(6, 3, 45), 7.2, 2.4, 3.3)),
    ],
)
def test_offer_summary_when_range_extends_past_cutoff(
    spark, tmp_path, job, second_offer
):
    ranges = {
        "OFF1001": (june_datetime(1), june_datetime(6)),
        "OFF2002": (june_datetime(2), june_datetime(7)),
    }
    weights = {
        "OFF1001": {
            june_datetime(1, 10): 1.2,
            june_datetime(2, 15, 10): 2,
            june_datetime(2, 18): 1,
            june_datetime(5, 8, 30): 0.8,
            june_datetime(0, 22, 59): 1.5,
        },
        "OFF2002": {
            june_datetime(3, 9): 2.2,
            june_datetime(5, 22, 10): 3.3,
            june_datetime(6, 3, 45): 1.7,
            june_datetime(7, 1): 2.8,
        },
        "OFF9999": {june_datetime(4, 11, 11): 0.7},
    }
    placement = {"widget_type": "banner", "target_country": "US"}
    source = write_tables(
        tmp_path,
        offers=[
            {
                "_id": {"offer_id": offer_id, **placement},
                "range_from_time": start,
                "range_to_time": end,
            }
            for offer_id, (start, end) in ranges.items()
        ],
        offer_events=[
            {
                "_id": {"offer_id": offer_id, **placement, "ifa": str(time)},
                "event_time": time,
                "weight": weight,
            }
            for offer_id, events in weights.items()
            for time, weight in events.items()
        ],
    )
    summary_df = job(spark, source).orderBy("offer_id")
    assert summary_df.selectExpr(
        "max_time", "round(reach, 9)", "round(avg_event_weight, 9)", "max_event_weight"
    ).collect() == [(june_datetime(5, 8, 30), 5.0, 1.25, 2.0), second_offer]


def test_transfer_outcomes_and_closing_balances(spark, tmp_path):
    cases = [
        ("acct-200", 100, "N", "not_approved"),
        ("acct-200", 100, None, "timed_out"),
        ("acct-200", 600, "Y", "insufficient_funds"),
        ("acct-999", 100, "Y", "account_not_found"),
        ("acct-200", 100, "Y", "committed"),
        ("acct-200", 400, "Y", "committed"),
    ]
    request = {
        "from_account": "acct-100",
        "created_at": june_datetime(1),
        "decided_at": june_datetime(1, 0, 1),
    }
    source = write_tables(
        tmp_path,
        accounts=[
            {"_id": "acct-100", "balance": Decimal(500)},
            {"_id": "acct-200", "balance": Decimal(100)},
        ],
        transfers=[
            request
            | {
                "_id": str(i),
                "to_account": payee,
                "amount": Decimal(amount),
                "decision": decision,
            }
            for i, (payee, amount, decision, _) in enumerate(cases)
        ],
    )
    outcomes = sorted(transfers.transfer_outcomes(spark, source).collect())
    assert [row.outcome for row in outcomes] == [outcome for *_, outcome in cases]
    balances_df = transfers.transfer_apply(spark, source).select(
        "account_id", "balance"
    )
    assert dict(balances_df.collect()) == {"acct-100": 0, "acct-200": 600}
