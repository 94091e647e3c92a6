"""DuckDB reference queries for the offer jobs."""

_OFFER_KEY = "offer_id, widget_type, target_country"
_CUTOFF = "TIMESTAMP '2024-06-06'"
_WEIGHT_AGGREGATES = "sum(avg_weight) AS reach, avg(avg_weight) AS avg_event_weight, max(avg_weight) AS max_event_weight"
_TIME_SPAN_AGGREGATES = "min(min_time) AS min_time, max(max_time) AS max_time"

_EVENTS_WITH_OFFER = """
    SELECT e._id.offer_id, e._id.widget_type, e._id.target_country, e._id.ifa, e.* EXCLUDE (_id),
           o._id IS NOT NULL AS has_offer, range_from_time, range_to_time
    FROM offer_events e LEFT JOIN offers o
      ON e._id.offer_id = o._id.offer_id
     AND e._id.widget_type = o._id.widget_type
     AND e._id.target_country = o._id.target_country
"""


def _device_rollup_sql(cutoff: str) -> str:
    return f"""
        SELECT {_OFFER_KEY}, range_from_time, range_to_time, ifa, count(*) AS events,
               min(event_time) AS min_time, max(event_time) AS max_time,
               avg(weight) AS avg_weight, sum(weight) AS total_weight,
               min(offer_group_id) AS offer_group_id, min(agency_id) AS agency_id,
               min(advertiser_id) AS advertiser_id, min(demand_deal_id) AS demand_deal_id
        FROM ({_EVENTS_WITH_OFFER}) WHERE event_time >= range_from_time AND event_time < {cutoff} GROUP BY ALL
    """


SUMMARY = f"""
    SELECT {_OFFER_KEY}, range_from_time, range_to_time, {_CUTOFF} - INTERVAL 1 DAY AS agg_date, {_TIME_SPAN_AGGREGATES}, {_WEIGHT_AGGREGATES},
           min(offer_group_id) AS offer_group_id, min(agency_id) AS agency_id,
           min(advertiser_id) AS advertiser_id, min(demand_deal_id) AS demand_deal_id
    FROM ({_device_rollup_sql(_CUTOFF)}) GROUP BY ALL
"""

SUMMARY_IN_OWN_RANGE = f"""
    SELECT {_OFFER_KEY}, {_TIME_SPAN_AGGREGATES}, sum(events)::BIGINT AS events, count(*) AS devices, {_WEIGHT_AGGREGATES}
    FROM ({_device_rollup_sql("range_to_time")}) GROUP BY ALL
"""

DEVICE_ROLLUP = f"""
    SELECT {_OFFER_KEY}, ifa, events, min_time, max_time, avg_weight, total_weight, offer_group_id FROM ({_device_rollup_sql(_CUTOFF)})
"""

DAILY_SUMMARIES = " UNION ALL ".join(f"""
    SELECT {_CUTOFF} - INTERVAL {days + 1} DAY AS agg_date, {_OFFER_KEY}, {_TIME_SPAN_AGGREGATES}, {_WEIGHT_AGGREGATES}
    FROM ({_device_rollup_sql(f"{_CUTOFF} - INTERVAL {days} DAY")}) GROUP BY ALL
    """ for days in range(7))

REFRESHED_SUMMARY = f"""
    SELECT {_OFFER_KEY},
           CASE WHEN min(min_time) >= {_CUTOFF} - INTERVAL 1 DAY THEN 'inserted'
                WHEN max(max_time) >= {_CUTOFF} - INTERVAL 1 DAY THEN 'updated'
                ELSE 'unchanged' END AS action,
           {_WEIGHT_AGGREGATES}
    FROM ({_device_rollup_sql(_CUTOFF)}) GROUP BY ALL
"""

METRICS = f"SELECT {_OFFER_KEY}, {_TIME_SPAN_AGGREGATES}, {_WEIGHT_AGGREGATES} FROM ({_device_rollup_sql(_CUTOFF)}) GROUP BY ALL"

PATCHED_OFFERS = f"""
    SELECT struct_pack({_OFFER_KEY}) AS _id, range_from_time, range_to_time,
           [struct_pack(agg_date, min_time, max_time, reach, avg_event_weight, max_event_weight)] AS replacement
    FROM ({SUMMARY})
"""

UNMATCHED_EVENTS = f"""
    SELECT {_OFFER_KEY},
           CASE WHEN NOT has_offer THEN 'no_offer'
                WHEN event_time IS NULL OR range_from_time IS NULL THEN 'no_time'
                WHEN event_time < range_from_time THEN 'before_range'
                WHEN event_time >= {_CUTOFF} THEN 'after_bound' END AS reason,
           count(*) AS events, sum(weight) AS total_weight
    FROM ({_EVENTS_WITH_OFFER}) WHERE reason IS NOT NULL GROUP BY ALL
"""

EXACT_DEVICE_COUNTS = f"""
    WITH devices AS ({_device_rollup_sql(_CUTOFF)})
    SELECT 'placement' AS level, {_OFFER_KEY}, sum(events)::BIGINT AS events, count(ifa) AS devices FROM devices GROUP BY ALL
    UNION ALL
    SELECT 'offer', offer_id, NULL, NULL, sum(events)::BIGINT, count(DISTINCT ifa) FROM devices GROUP BY offer_id
"""
