"""Schemas for all input tables. Amounts are in kopeks, timestamps are UTC, and a GB is 2^30 bytes."""

from functools import cache

from pyspark.sql.types import StructType

TABLES = {
    "app_users": """
        id bigint, telegram_id bigint, auth_type string, username string, first_name string, last_name string,
        email string, email_verified boolean, google_id string, yandex_id string, discord_id string, vk_id bigint,
        status string, partner_status string, balance_kopeks bigint, referred_by_id bigint, referral_code string,
        referral_commission_percent int, has_made_first_topup boolean, has_had_paid_subscription boolean,
        promo_group_id bigint, promo_offer_discount_percent int, promo_offer_discount_expires_at timestamp,
        notification_settings string, panel_uuid string, created_at timestamp, last_activity timestamp""",
    "subscriptions": """
        id bigint, user_id bigint, tariff_id bigint, status string, is_trial boolean, start_date timestamp,
        end_date timestamp, traffic_limit_gb int, traffic_used_gb double, purchased_traffic_gb int, device_limit int,
        connected_squads array<string>, autopay_enabled boolean, autopay_days_before int, is_daily_paused boolean,
        last_daily_charge_at timestamp, last_webhook_update_at timestamp, panel_uuid string, created_at timestamp,
        updated_at timestamp""",
    "ledger_entries": """
        id bigint, user_id bigint, entry_type string, amount_kopeks bigint, description string,
        payment_method string, external_id string, is_completed boolean, receipt_uuid string, created_at timestamp,
        completed_at timestamp""",
    "referral_earnings": """
        id bigint, user_id bigint, referral_id bigint, amount_kopeks bigint, reason string, campaign_id bigint,
        created_at timestamp""",
    "campaign_registrations": """
        id bigint, campaign_id bigint, user_id bigint, bonus_type string, balance_bonus_kopeks bigint,
        created_at timestamp""",
    "payment_callbacks": """
        callback_id bigint, payment_method string, external_id string, user_id bigint, amount_kopeks bigint,
        paid_amount string, currency string, status string, is_paid boolean, metadata_json string,
        event_at timestamp""",
    "panel_feed": "seq bigint, event_name string, sent_at timestamp, payload string",
    "traffic_samples": "panel_uuid string, metric string, ts timestamp, node_uuid string, byte_count bigint",
    "text_lines": "line_no bigint, file_kind string, file_name string, line_text string",
    "legacy_rows": "source_pk string, source_table string, row_data string",
    "backup_rows": "row_id bigint, table_name string, user_id bigint, subscription_id bigint, row_json string",
    "promo_code_terms": """
        id bigint, code string, code_type string, bonus_days int, tariff_id bigint, promo_group_id bigint,
        discount_percent int, discount_hours int""",
    "promo_activations": "id bigint, user_id bigint, code_id bigint, activated_at timestamp",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "shop_catalog": """
        id bigint, kind string, title string, is_active boolean, partner_user_id bigint,
        tariff struct<
            period_prices string, traffic_limit_gb int, device_limit int, device_price_kopeks bigint,
            is_daily boolean, daily_price_kopeks bigint, pack_prices string, allowed_squads array<string>,
            external_squad_uuid string, allowed_groups array<bigint>>,
        promo_group struct<
            priority int, server_percent int, traffic_percent int, device_percent int, period_discounts string,
            spend_threshold_kopeks bigint, applies_to_addons boolean>,
        squad struct<uuid string, price_kopeks bigint, max_users int, current_users int, allowed_groups array<bigint>>,
        node struct<uuid string, is_connected boolean>,
        campaign struct<bonus_type string, bonus_kopeks bigint, bonus_days int>,
        contest struct<contest_type string, start_at timestamp, end_at timestamp>,
        promocode struct<
            bonus_kopeks bigint, max_uses int, valid_from timestamp, valid_until timestamp,
            first_purchase_only boolean>,
        landing struct<
            allowed_tariffs array<bigint>, discount_percent int, discount_overrides string, sale_from timestamp,
            sale_until timestamp>,
        prize struct<value_kopeks bigint, manual_probability double>,
        channel struct<disable_trial_on_leave boolean, disable_paid_on_leave boolean>,
        admin_role struct<role_level int, permissions array<string>>,
        poll struct<option_ids array<bigint>, reward_kopeks bigint>,
        game_round struct<solution string, max_winners int>,
        usd_rate struct<fetched_at timestamp, rate decimal(12,4)>""",
}

# Defaults for columns missing from the source when an import or restore creates a user.
NEW_USER_DEFAULTS = {
    "status": "active",
    "partner_status": "none",
    "email_verified": False,
    "has_made_first_topup": False,
    "has_had_paid_subscription": False,
    "promo_offer_discount_percent": 0,
}

# Catalog fields that hold a JSON-encoded integer-to-integer map, by kind.
CATALOG_NUMBER_MAPS = {
    "tariff": ("period_prices", "pack_prices"),
    "promo_group": ("period_discounts",),
    "landing": ("discount_overrides",),
}

# Field types of the record tables: smaller tables stored as JSON records in backup_rows.
RECORD_TABLES = {
    "ad_client_ids": {"client_id": "string"},
    "audit_log": {
        "action": "string",
        "status": "string",
        "request_path": "string",
        "user_agent": "string",
        "created_at": "timestamp",
    },
    "channel_members": {"channel_id": "bigint", "is_member": "boolean"},
    "conversions": {
        "converted_at": "timestamp",
        "trial_duration_days": "int",
        "first_payment_amount_kopeks": "bigint",
    },
    "discount_offers": {
        "notification_type": "string",
        "discount_percent": "int",
        "is_active": "boolean",
        "expires_at": "timestamp",
        "claimed_at": "timestamp",
    },
    "group_members": {"promo_group_id": "bigint", "assigned_by": "string"},
    "guest_purchases": {
        "token": "string",
        "landing_id": "bigint",
        "tariff_id": "bigint",
        "period_days": "int",
        "amount_kopeks": "bigint",
        "payment_method": "string",
        "status": "string",
        "is_gift": "boolean",
        "gift_recipient_type": "string",
        "retry_count": "int",
        "created_at": "timestamp",
        "paid_at": "timestamp",
    },
    "poll_responses": {
        "poll_id": "bigint",
        "option_ids": "array<bigint>",
        "completed_at": "timestamp",
        "reward_given": "boolean",
    },
    "promo_attempts": {"promocode_id": "bigint", "attempted_at": "timestamp"},
    "round_attempts": {
        "round_id": "bigint",
        "answer": "string",
        "created_at": "timestamp",
    },
    "saved_cards": {"is_active": "boolean"},
    "sent_notifications": {"notification_type": "string", "days_before": "int"},
    "tickets": {
        "subject": "string",
        "status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "last_sla_reminder_at": "timestamp",
    },
    "traffic_packs": {
        "traffic_gb": "int",
        "expires_at": "timestamp",
        "created_at": "timestamp",
    },
    "user_roles": {
        "role_id": "bigint",
        "is_active": "boolean",
        "expires_at": "timestamp",
    },
    "wheel_spins": {
        "prize_id": "bigint",
        "payment_type": "string",
        "payment_value_kopeks": "bigint",
        "prize_value_kopeks": "bigint",
        "created_at": "timestamp",
    },
    "withdrawals": {
        "amount_kopeks": "bigint",
        "status": "string",
        "created_at": "timestamp",
    },
}


@cache
def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLES[name])
