"""Declared schemas of the stored tables and raw extracts.

Times are local wall-clock values (`timestamp_ntz`); money is decimal(24,6).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(24, 6)
DBL = T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_UTM12 = [
    ("channel_type", S), ("channel_name", S), ("channel_medium", S), ("utm_source", S), ("utm_medium", S),
    ("utm_campaign", S), ("utm_content", S), ("utm_term", S), ("utm_keyword", S), ("utm_campaign_id", S),
    ("utm_ad_id", S), ("utm_phrase_id", S),
]
_TOUCH_CARRIED = [
    ("utm_block", S), ("utm_position_type", S), ("utm_position", S), ("yandex_cid", S), ("google_cid", S),
    ("roistat_cid", S), ("calltracking_vendor_name", S), ("calltracking_vendor_id", S), ("jivosite_cid", S),
    ("carrotquest_cid", S), ("facebook_id", S),
]

TOUCHES = _struct(("id", L), ("estate_buy_id", L), ("date_added", TS), ("updated_at", TS), *_UTM12, *_TOUCH_CARRIED)

_LEAD_HEAD = [("estate_buy_id", L), ("created_at", TS)]
_LEAD_STATUS = [("status_name", S), ("custom_status_name", S), ("deal_id", L)]
_LEAD_UTM = [
    ("channel_type", S), ("channel_name", S), ("channel_medium", S), ("utm_source", S), ("utm_medium", S),
    ("utm_campaign", S), ("utm_content", S),
]
_LEAD_PERSON = [
    ("contacts_buy_dob", D), ("contacts_buy_marital_status", S), ("contacts_buy_geo_country_name", S),
    ("contacts_buy_geo_city_name", S), ("contacts_buy_geo_region_name", S), ("manager_id", L),
    ("call_center_manager_id", L), ("agent_name", S), ("agency_name", S), ("category", S),
]
_LEAD_TAIL = [("deal_date", D), ("deal_program_name", S), ("estate_sell_id", L)]

CRM_LEADS = _struct(
    *_LEAD_HEAD, ("date_modified", L), *_LEAD_STATUS, ("deal_sum", DBL), *_LEAD_UTM, ("contacts_id", L),
    *_LEAD_PERSON, ("deal_price", DBL), *_LEAD_TAIL, ("extracted_at", TS),
)

LEAD_STORE = _struct(
    *_LEAD_HEAD, ("date_modified", TS), ("updated_at", TS), *_LEAD_STATUS, ("deal_sum", MONEY), *_LEAD_UTM,
    ("contacts_id", L), ("contacts_buy_phones", S), ("contacts_buy_emails", S), *_LEAD_PERSON,
    ("deal_price", MONEY), *_LEAD_TAIL,
)

CRM_CONTACTS = _struct(("contacts_id", L), ("contacts_buy_phones", S), ("contacts_buy_emails", S))

CAMPAIGNS = _struct(
    ("campaign_id", L), ("campaign_name", S), ("ad_network_type", S), ("cabinet_id", S), ("updated_at", TS)
)
CABINETS = _struct(("cabinet_id", S), ("cabinet_name", S))
PROJECT_MAP = _struct(("project_key", S), ("project_name", S), ("cabinet_id", S), ("cabinet_name", S))
AD_ACCOUNTS = _struct(("login", S), ("cabinet_id", S))
AD_REPORTS = _struct(
    ("file_path", S), ("kind", S), ("cabinet_id", S), ("report_day", D), ("landed_at", TS), ("body", S)
)

CAMPAIGN_FACTS = _struct(
    ("date", D), ("cabinet_id", S), ("campaign_id", L), ("campaign_name", S), ("campaign_type", S),
    ("impressions", L), ("clicks", L), ("cost", MONEY),
)
PLACEMENT_FACTS = _struct(
    ("date", D), ("cabinet_id", S), ("campaign_id", L), ("placement", S), ("campaign_name", S),
    ("campaign_type", S), ("impressions", L), ("clicks", L), ("cost", MONEY), ("bounces", L),
)
CRITERION_FACTS = _struct(
    ("date", D), ("cabinet_id", S), ("campaign_id", L), ("ad_group_id", L), ("criterion_id", L), ("device", S),
    ("campaign_name", S), ("campaign_type", S), ("ad_group_name", S), ("criterion", S), ("impressions", L),
    ("clicks", L), ("cost", MONEY),
)
