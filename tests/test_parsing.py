"""Tests for parsing logs, lists and names. All lines, names and addresses are synthetic."""

from subledger.panel.scrapes import server_status_scrapes
from subledger.sources.logs import (
    logged_payments,
    parse_referral_clicks,
    parse_start_commands,
)
from subledger.sources.shop import Shop
from tests.tables import row_multiset, collect_by_key, text_file

LOG_PREFIX = "2024-01-05 10:00:00,999 - shop.bot - INFO - "


def test_bot_logs_require_valid_timestamp_after_optional_short_prefix(spark, shop_dir):
    start_template = "📩 Сообщение от ID:{}: /start{}"
    lines_df = Shop.open(
        spark,
        shop_dir(
            text_lines=text_file(
                "bot",
                [
                    f"  bot_1  | {LOG_PREFIX}{start_template.format(1, ' ref_refA1')} ",
                    f"{'x' * 48} | {LOG_PREFIX}{start_template.format(2, '')}",
                    f"2024-02-30 10:00:00,000 - {start_template.format(3, '')}",
                    f"{LOG_PREFIX}{start_template.format(4, 'over')}",
                    f"{LOG_PREFIX}{start_template.format(5, ' REFx')}",
                    f"{LOG_PREFIX}💾 Сохранен start payload 'refЖ_2' для пользователя 6",
                ],
            )
        ),
    ).table("text_lines")
    assert sorted(row_multiset(parse_start_commands(lines_df), "telegram_id")) == [
        (1,),
        (5,),
    ]
    assert collect_by_key(
        parse_referral_clicks(lines_df), "telegram_id", "referral_code"
    ) == {1: "refA1", 6: "refЖ_2"}


def test_logged_amounts_parse_exactly_and_truncate_to_kopeks(spark, shop_dir):
    amounts = {"a1": "4.35", "b-2": "19.999", "c3": "7"}
    lines = text_file(
        "payments",
        (
            f"{LOG_PREFIX}Успешно обработан платеж YooKassa {payment_id} на {amount}₽"
            for payment_id, amount in amounts.items()
        ),
    )
    payments_df = logged_payments(
        Shop.open(spark, shop_dir(text_lines=lines)).table("text_lines")
    )
    assert collect_by_key(payments_df, "payment_id", "amount_kopeks") == {
        "a1": 435,
        "b-2": 1_999,
        "c3": 700,
    }


def test_parses_metric_labels_with_quotes_commas_and_braces(spark, shop_dir):
    labels = r'name="🇽🇦 Gate \"3\", {east}",address="e1"'
    data_dir = shop_dir(
        text_lines=text_file(
            "metrics",
            [
                f"xray_proxy_latency_ms{{{labels}}} 99",
                f"xray_proxy_latency_ms{{{labels}}} 52.5",
                f"xray_proxy_status{{{labels}}} NaN",
                '# xray_proxy_status{address="e9"} 1',
                'xray_proxy_status{hostname="other",address="e2"} 1',
            ],
        )
    )
    assert collect_by_key(
        server_status_scrapes(spark, data_dir),
        "address",
        "flag",
        "display_name",
        "latency_ms",
        "is_online",
    ) == {"e1": ("🇽🇦", 'Gate "3", {east}', 52, False), "e2": ("", "e2", None, True)}
