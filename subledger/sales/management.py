"""Daily, weekly and monthly management reports."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from subledger.functions.columns import ColumnOrLiteral, alias_columns, indicator
from subledger.functions.ledger import (
    is_deposit,
    is_purchase,
    absolute_amount,
    is_income_gateway,
)
from subledger.functions.numbers import percent
from subledger.functions.subscriptions import is_live
from subledger.functions.text import contains_any_ignore_case
from subledger.functions.times import local_date
from subledger.operators.merging import union_and_sum
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes, Export

REPORT_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}
REPORT_COLUMNS = [
    "report_date",
    "report_kind",
    "new_users",
    "new_trials",
    "conversions",
    "new_paid",
    "conversion_percent",
    "purchases",
    "spend_kopeks",
    "deposits",
    "deposit_kopeks",
    "new_tickets",
]

# A deposit whose description contains one of these keywords is a referral bonus, not a customer payment.
REFERRAL_KEYWORDS = ("реферал", "referral")


@dataclass(frozen=True)
class PeriodReport(Step):
    """Compute rolling 1-, 7- and 30-day totals for each local date with a new user, subscription or ledger entry.

    ``usage_counts`` counts users with a live paid subscription, and users with any subscription that has no squad.
    """

    zone: str
    decisions_table = "period_reports"

    def decide(self, shop: Shop) -> DataFrame:
        report_periods = array(
            *(
                struct(*alias_columns(report_kind=lit(kind), days=days))
                for kind, days in REPORT_DAYS.items()
            )
        )
        exploded_metrics = (
            self._daily_figures(shop)
            .select("*", inline(report_periods))
            .withColumn(
                "report_date", expr("explode(sequence(day, date_add(day, days - 1)))")
            )
            .withColumn("business", expr("IF(report_date = day, business, 0)"))
            .drop("day", "days")
        )
        return (
            union_and_sum(exploded_metrics, by=["report_date", "report_kind"])
            .filter("business > 0")
            .withColumns(
                {
                    "new_paid": col("sold") + col("conversions"),
                    "conversion_percent": percent("conversions", "new_trials"),
                }
            )
            .select(REPORT_COLUMNS)
        )

    def layout(self, decisions: DataFrame) -> Export:
        return Export(
            decisions.sortWithinPartitions("report_kind", "report_date"),
            partition_by=["report_kind"],
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        user_flags = shop.subscriptions.groupBy("user_id").agg(
            *alias_columns(
                paying_users=F.max(
                    indicator(is_live(shop.settings) & ~col("is_trial"))
                ),
                never_connected_users=F.max(
                    indicator(expr("coalesce(array_size(connected_squads), 0) = 0"))
                ),
            )
        )
        return {"usage_counts": union_and_sum(user_flags.drop("user_id"))}

    def _daily_figures(self, shop: Shop) -> DataFrame:
        def select_metrics(
            df: DataFrame, timestamp_col: str, **metrics: ColumnOrLiteral
        ) -> DataFrame:
            return df.filter(col(timestamp_col).isNotNull()).select(
                *alias_columns(day=local_date(timestamp_col, self.zone), **metrics)
            )

        is_trial = col("is_trial")
        is_topup = (
            is_deposit()
            & is_income_gateway(shop.settings)
            & ~contains_any_ignore_case("description", REFERRAL_KEYWORDS)
        )
        return union_and_sum(
            select_metrics(shop.users, "created_at", business=1, new_users=1),
            select_metrics(
                shop.subscriptions,
                "created_at",
                business=1,
                new_trials=indicator(is_trial),
                sold=indicator(~is_trial),
            ),
            select_metrics(
                shop.ledger,
                "created_at",
                business=1,
                purchases=indicator(is_purchase()),
                spend_kopeks=when(is_purchase(), absolute_amount()),
                deposits=indicator(is_topup),
                deposit_kopeks=when(is_topup, absolute_amount()),
            ),
            select_metrics(shop.table("conversions"), "converted_at", conversions=1),
            select_metrics(shop.table("tickets"), "created_at", new_tickets=1),
            by=["day"],
        )


def period_report(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = "Europe/Moscow",
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Write the daily, weekly and monthly management report for every local date."""
    return PeriodReport(zone).run(spark, data_dir, **options).select(REPORT_COLUMNS)
