"""The hourly monitoring cycle, run as a single restartable pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subledger.billing.autopay import Autopay, CardTopups
from subledger.functions.columns import alias_columns, or_else
from subledger.lifecycle.channels import ChannelCompliance
from subledger.lifecycle.expiry import ExpirySweep, OfferCleanup
from subledger.lifecycle.notices import ExpiryReminders, NewUsageWarnings, Winback
from subledger.maintenance.integrity import Erasure
from subledger.operators.merging import union_and_sum
from subledger.panel.sync import SyncByAccount
from subledger.payments.guests import GuestRecovery
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop


class Stage(NamedTuple):
    """A pipeline step whose decisions are aggregated in the run log by grouping on ``outcome`` and summing ``amount``."""

    name: str
    step: Step
    outcome: str | Column
    amount: str | None = None


EXTRA_STAGES = ("channels", "guest_purchases", "erasure", "panel_sync")


@dataclass(frozen=True)
class MonitoringCycle(Step):
    """Runs the stages and logs their outcomes. A stage with no decisions is logged as ``nothing_due``."""

    with_classic: bool = False
    extra_stages: tuple[str, ...] = ()
    decisions_table = "monitoring_log"

    def __post_init__(self) -> None:
        if unknown := set(self.extra_stages) - set(EXTRA_STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; choose from {', '.join(EXTRA_STAGES)}"
            )

    @property
    def stages(self) -> list[Stage]:
        """The enabled stages, in execution order.

        Offer cleanup runs first so that expired offers do not discount renewals, and autopay must run before expiry.
        """
        all_stages = (
            Stage("offer_cleanup", OfferCleanup(), "action"),
            Stage(
                "autopay",
                Autopay(with_notices=True, with_classic=self.with_classic),
                "outcome",
                "price_kopeks",
            ),
            Stage(
                "card_topups",
                CardTopups(with_classic=self.with_classic),
                "outcome",
                "topup_kopeks",
            ),
            Stage("expiry", ExpirySweep(), "outcome"),
            Stage("reminders", ExpiryReminders(), "notification_type"),
            Stage("channels", ChannelCompliance(), "action"),
            Stage("winback", Winback(), "notification_type"),
            Stage("warnings", NewUsageWarnings(), "warning"),
            Stage("guest_purchases", GuestRecovery(), "action"),
            Stage("erasure", Erasure(), lit("erased")),
            Stage("panel_sync", SyncByAccount(), "action"),
        )
        return [
            stage
            for stage in all_stages
            if stage.name not in EXTRA_STAGES or stage.name in self.extra_stages
        ]

    def earlier_steps(self) -> Sequence[Step]:
        return [stage.step for stage in self.stages]

    def decide(self, shop: Shop) -> DataFrame:
        # Erasure also affects the decisions of earlier stages, so read each stage from its own snapshot.
        stage_logs = []
        for stage in reversed(self.stages):
            stage_logs.append(
                shop.table(stage.step.decisions_table).select(
                    *alias_columns(
                        stage=lit(stage.name),
                        outcome=stage.outcome,
                        records=1,
                        amount_kopeks=stage.amount or 0,
                    )
                )
            )
            shop = shop.before()
        outcomes = union_and_sum(*stage_logs, by=["stage", "outcome"])
        stages = shop.spark.tvf.posexplode(
            lit([stage.name for stage in self.stages])
        ).toDF("position", "stage")
        return stages.join(outcomes, "stage", "left").select(
            *alias_columns(
                stage_number=col("position") + 1,
                stage="stage",
                outcome=or_else("outcome", "nothing_due"),
                records=or_else("records", 0),
                amount_kopeks=or_else("amount_kopeks", 0),
                ran_as_of=shop.settings.as_of,
            )
        )


def monitoring_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    with_classic: bool = False,
    extra_stages: tuple[str, ...] = (),
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Run offer cleanup, autopay, card top-ups, expiry, reminders, win-back and warnings, and return the run log.

    ``with_classic`` also renews classic plans. ``extra_stages`` enables any of channels, guest_purchases, erasure
    and panel_sync, each of which runs at a fixed position in the pipeline.
    """
    return MonitoringCycle(with_classic, tuple(extra_stages)).run(
        spark, data_dir, **options
    )
