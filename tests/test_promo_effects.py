"""Test promo code effects (days, trials, groups and discounts) against a sequential reference implementation."""

import random

from subledger.marketing.promo_effects import promo_code_effects
from subledger.sources.shop import Shop
from tests.tables import (
    NOW,
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    catalog_entry,
    record,
    subscription,
    user,
)

CATALOG = [
    catalog_entry(
        "tariff", 1, traffic_limit_gb=50, device_limit=2, allowed_squads=["s"]
    ),
    catalog_entry("tariff", 2),
    catalog_entry("promo_group", 1, priority=5),
    catalog_entry("promo_group", 2, priority=1),
]
KNOWN_IDS = (1, 2)


def code(code_id, code_type, **terms):
    return {"id": code_id, "code": f"C{code_id}", "code_type": code_type, **terms}


def applied(terms, state):
    """Apply one activation and return its result.

    Mutates ``state``, which holds the user's offer, current subscription, groups and used codes.
    """
    code_type = terms["code_type"]
    days = max(terms["bonus_days"] or 0, 0)
    plan = state["plan"]
    tariff_id = terms["tariff_id"] if terms["tariff_id"] in KNOWN_IDS else None
    outcome, details = "no_change", (None,) * 4
    if terms["id"] in state["codes"]:
        return "already_used", False, *details
    if code_type == "discount" and state["has_offer"]:
        return "has_discount", False, *details
    if code_type == "subscription_days" and days and not plan:
        return "no_subscription", False, *details
    if code_type == "discount":
        percent = terms["discount_percent"] or 0
        hours = terms["discount_hours"] or 0
        outcome = "discounted"
        details = (None, None, percent, ahead(hours=hours) if hours > 0 else None)
        state["has_offer"] = percent > 0
    elif code_type == "trial_subscription" and not plan:
        outcome, state["plan"] = "trial_created", {
            "end_date": NOW,
            "is_trial": True,
            "tariff_id": tariff_id,
        }
    elif (
        code_type == "trial_subscription"
        and tariff_id
        and plan["tariff_id"] == tariff_id
    ):
        outcome = "extended"
    elif code_type == "subscription_days" and days:
        outcome, plan["is_trial"] = "extended", False
    if outcome in ("extended", "trial_created"):
        plan = state["plan"]
        plan["end_date"] = max(plan["end_date"], NOW) + (ahead(days=days or 3) - NOW)
        details = plan["end_date"], plan["is_trial"], None, None
    joins_group = (
        terms["promo_group_id"] in KNOWN_IDS
        and terms["promo_group_id"] not in state["groups"]
    )
    state["groups"].add(terms["promo_group_id"])
    state["codes"].add(terms["id"])
    return outcome, joins_group, *details


def test_effects_match_sequential_reference(as_if_large, shop_dir):
    rng = random.Random(1)
    choice = rng.choice
    codes = {
        n: code(
            n,
            [
                "discount",
                "subscription_days",
                "trial_subscription",
                choice(["promo_group", None]),
            ][n % 4],
            bonus_days=choice([None, 0, -1, 5, 9]),
            tariff_id=choice([None, 1, 1, 2, 404]),
            promo_group_id=choice([None, 1, 2, 404]),
            discount_percent=choice([None, 0, 15]),
            discount_hours=choice([None, 0, 6]),
        )
        for n in range(24)
    }
    offers = {
        n: (choice([0, 0, 10]), choice([None, NOW, ahead(hours=1)])) for n in range(60)
    }
    plans = {
        n: subscription(
            n,
            n,
            tariff_id=choice([None, 1, 404]),
            is_trial=choice([True, False, None]),
            end_date=ahead(days=n - 20),
        )
        for n in range(1, 60, 2)
    }
    activations = [
        {
            "id": n,
            "user_id": choice([0, None, *range(62)]),
            "code_id": choice([None, *range(25)]),
            "activated_at": ts,
        }
        for n, ts in enumerate(
            choice([None, *(ago(minutes=minutes) for minutes in range(9))])
            for _ in range(1500)
        )
    ]
    data_dir = shop_dir(
        app_users=[
            user(
                n,
                promo_offer_discount_percent=percent,
                promo_offer_discount_expires_at=expiry,
            )
            for n, (percent, expiry) in offers.items()
        ],
        subscriptions=[
            *plans.values(),
            *(
                subscription(100 + n, n, status="expired", end_date=ahead(days=99))
                for n in plans
            ),
        ],
        backup_rows=[
            record(n, "group_members", n, promo_group_id=n % 3) for n in range(60)
        ],
        shop_catalog=CATALOG,
        promo_code_terms=codes.values(),
        promo_activations=activations,
    )
    user_states = {
        n: {
            "has_offer": percent > 0 and expiry != NOW,
            "plan": plans.get(n),
            "groups": {n % 3},
            "codes": set(),
        }
        for n, (percent, expiry) in offers.items()
    }
    expected = {}
    for row in sorted(
        activations, key=lambda row: (row["activated_at"] or ahead(days=1), row["id"])
    ):
        terms = codes.get(row["code_id"])
        state = user_states.get(row["user_id"])
        expected[row["id"]] = (
            applied(terms, state)
            if terms and state
            else ("unknown", False, None, None, None, None)
        )
    actual_df = promo_code_effects(as_if_large, data_dir, preview=True)
    assert (
        collect_by_key(actual_df, "activation_id", *actual_df.columns[2:]) == expected
    )
    assert len({outcome for outcome, *_ in expected.values()}) == 8


def test_effects_update_all_tables_and_are_idempotent(spark, shop_dir, out):
    activations = [(1, 1), (1, 2), (1, 1), (2, 1), (2, 3), (3, 1), (4, 2)]
    promo_code_effects(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[user(1), user(2), user(3, promo_group_id=7), user(4)],
            subscriptions=[
                subscription(5, 2, status="expired", end_date=ago(days=4)),
                subscription(6, 3, status="pending"),
            ],
            backup_rows=[
                record(1, "group_members", 2, promo_group_id=1, assigned_by="admin")
            ],
            shop_catalog=CATALOG,
            promo_code_terms=[
                code(1, "subscription_days", bonus_days=10),
                code(2, "trial_subscription", tariff_id=1),
                code(
                    3,
                    "discount",
                    discount_percent=20,
                    discount_hours=2,
                    promo_group_id=2,
                ),
                code(4, "promo_group"),
            ],
            promo_activations=[
                {"id": n, "user_id": user_id, "code_id": code_id}
                for n, (user_id, code_id) in enumerate(activations)
            ],
        ),
    )
    after = Shop.open(spark, out)
    assert collect_by_key(
        after.subscriptions,
        "user_id",
        "id",
        "status",
        "is_trial",
        "end_date",
        "traffic_limit_gb",
        "connected_squads",
    ) == {
        1: (7, "active", False, ahead(days=13), 50, ("s",)),
        2: (5, "active", False, ahead(days=10), None, None),
        3: (6, "pending", False, ahead(days=30), None, None),
        4: (8, "active", True, ahead(days=3), 50, ("s",)),
    }
    assert collect_by_key(
        after.users,
        "id",
        "has_had_paid_subscription",
        "promo_offer_discount_percent",
        "promo_group_id",
    ) == {
        1: (True, 0, None),
        2: (True, 20, 1),
        3: (True, 0, 7),
        4: (False, 0, None),
    }
    assert collect_by_key(
        after.table("group_members"), "promo_group_id", "assigned_by"
    ) == {1: "admin", 2: "promocode"}
    assert collect_by_key(after.table("promo_code_use_counts"), "code_id", "uses") == {
        1: 3,
        2: 2,
        3: 1,
        4: 0,
    }
    assert set(row_multiset(after.table("promo_code_uses"), "activation_id")) == {
        (n,) for n in range(1, 7)
    }
    assert promo_code_effects(spark, out, preview=True).isEmpty()
