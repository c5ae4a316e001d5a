"""Distinguish foreign keys to users, subscriptions and ledger entries from other ID columns."""

from collections.abc import Collection

from subledger.maintenance.references import (
    TABLES_WITHOUT_FOREIGN_KEYS,
    get_foreign_keys,
)
from subledger.storage.snapshots import PENDING

# IDs of catalog entries, external systems and individual records.
# A new ID column must be listed here or declared as a foreign key.
OTHER_IDS = set("""
    activation_id batch_id button_id callback_id campaign_id card_id channel_id client_id code_id contest_id discord_id
    event_id external_id first_campaign_id google_id landing_id last_campaign_id offer_id payment_id poll_id
    primary_group_id prize_id promo_group_id promocode_id purchase_id record_id request_id role_id round_id row_id
    squad_id tariff_id telegram_id tier_group_id vk_id yandex_id attempt_id
    ad_conversion_upload.source_id ad_conversions.source_id dump_manifest.max_id dump_manifest.min_id
    exported_conversions.source_id granted_rewards.source_id imported_subscriptions.owner_id imported_tariffs.target_id
    legacy_tariffs_map.target_id legacy_tickets_map.target_id panel_listing_counts.without_chat_id
    reward_decisions.source_id
""".split())


def find_undeclared_ids(table: str, columns: Collection[str]) -> list[str]:
    if table in TABLES_WITHOUT_FOREIGN_KEYS or table.endswith(("_json", PENDING)):
        return []
    declared_ids = OTHER_IDS | {
        foreign_key.column for foreign_key in get_foreign_keys(table, columns)
    }
    candidates = (
        f"{table}.{column}"
        for column in columns
        if column.endswith("_id") and column not in declared_ids
    )
    return [name for name in candidates if name not in declared_ids]
