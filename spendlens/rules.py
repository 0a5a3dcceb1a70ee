"""Business constants of the attribution workload.

Every value here must stay exactly as written: the Cyrillic statuses and
labels are what the CRM and the BI layer store and compare against.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# utm_source values (trimmed, lower-cased) that mark a paid-search touch.
AD_SOURCES = ("yandex", "ya.direct", "yandex_context", "yandex_apartments", "ya_apartments", "realtyyandex")

# utm_medium values (normalised) that, together with an ad source, mark a paid click.
AD_MEDIUMS = ("cpc", "cpc_search", "cpc_mk", "context", "контекст")

# Normalised CRM statuses that make a lead a target (qualified) lead.
TARGET_STATUSES = ("подбор", "бронь", "сделка в работе", "сделка проведена", "сделка совершена")

# Normalised CRM statuses of a closed deal.
CLOSED_STATUSES = ("сделка проведена", "сделка совершена")

# Normalised CRM status of a deleted lead; such leads stay out of both marts.
DELETED_STATUS = "удалено"

# Status picked as a mart row's representative status, highest priority first.
STATUS_PRIORITY = ("сделка проведена", "сделка совершена", "бронь", "сделка в работе", "подбор")

# Tracking tokens searched in the pipe-joined UTM text.
CANDIDATE_TOKENS = ("cid:", "gid:", "phid:", "aid:")
TIER_ONE_TOKENS = ("cid:", "gid:")

# Display labels written into the marts.
LABEL_UNRESOLVED = "Yandex / без распознанной кампании"
LABEL_GROUP_NOT_IN_COSTS = "Группа не найдена в расходах"
LABEL_CRITERION_NOT_IN_COSTS = "Criterion не найден в расходах"
LABEL_NO_GROUP = "CRM-лиды без распознанной группы"
LABEL_NO_CRITERION = "CRM-лиды без распознанного criterion"
LABEL_GAP = "Расход без детализации группы / criterion"
LABEL_NO_CABINET = "Без ЖК"

# Name of the touch table recorded on every matched lead.
UTM_SOURCE_TABLE = "macro_estate_buys_utm"

# Money: report costs arrive in micro-units net of VAT.
MICROS_PER_UNIT = 1_000_000
VAT_FACTOR = Decimal("1.22")
MONEY = "decimal(24,6)"

# Calendar: history start and the local zone of CRM wall-clock times.
HISTORY_START = dt.date(2026, 1, 1)
LOCAL_ZONE = "Asia/Yekaterinburg"

# Report kinds and the report columns each fact table needs.
REPORT_KINDS = ("campaign", "placement", "criterion")
CAMPAIGN_COLUMNS = ("Date", "CampaignId", "CampaignName", "CampaignType", "Impressions", "Clicks", "Cost")
REQUIRED_COLUMNS = {
    "campaign": CAMPAIGN_COLUMNS,
    "placement": CAMPAIGN_COLUMNS + ("Placement",),
    "criterion": CAMPAIGN_COLUMNS + ("AdGroupId", "AdGroupName", "CriterionId", "Criterion", "Device"),
}

# Report lines dropped before the header search.
REPORT_NOISE_PREFIXES = ("Total rows", "Report name", "Report type", "Date range")

# Match outcome labels of the matched-leads table.
MATCHED = ("matched_campaign", "campaign_id_from_utm_tokens")
CABINET_ONLY = ("unresolved_campaign_cabinet_matched", "campaign_not_resolved / cabinet_by_project_key")
UNRESOLVED = ("unresolved_campaign", "campaign_not_resolved / cabinet_not_resolved")
