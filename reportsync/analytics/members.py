"""Member purchase profiles and card cohort analysis across the cinema chain."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import number, total
from reportsync.functions.times import timestamp_literal, month_start
from reportsync.operators.changes import union_all
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import first_per_group, with_exclusive_running_sum
from reportsync.operators.selection import timed
from reportsync.scratch import materialize
from reportsync.sources.exports import ExportArchive, in_categories
from reportsync.specs import CARD_ISSUES, GOODS, RECHARGES, SPENDING, TICKETS


def member_profiles(
    tickets: DataFrame, goods: DataFrame, recharges: DataFrame
) -> DataFrame:
    """Compute each member's recency, frequency, monetary value, main cinema and rank by ticket and goods spend.

    Records are scanned once and pre-aggregated by member, cinema and date. The rank comes from a distributed
    running sum over the distinct spend values, which avoids sorting all members in a single task.
    """
    sources = {
        "ticket_amount": (TICKETS, tickets),
        "goods_amount": (GOODS, goods),
        "recharged": (RECHARGES, recharges),
    }
    transactions = union_all(
        timed(df.filter(F.col("member_no").isNotNull()), spec).select(
            "member_no",
            "cinema_id",
            "event_time",
            F.lit(name).alias("kind"),
            number(spec.amount_cell).alias("amount"),
        )
        for name, (spec, df) in sources.items()
    )
    visits = materialize(
        transactions.groupBy(
            "member_no", "cinema_id", F.col("event_time").cast("date").alias("day")
        ).agg(
            F.count("*").alias("records"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            *(
                total(F.when(F.col("kind") == name, F.col("amount"))).alias(name)
                for name in sources
            ),
        )
    )
    main_cinemas = (
        visits.groupBy("member_no", "cinema_id")
        .agg(F.sum("records").alias("records"))
        .groupBy("member_no")
        .agg(
            F.min_by("cinema_id", F.struct(-F.col("records"), "cinema_id")).alias(
                "main_cinema_id"
            )
        )
    )
    totals = visits.groupBy("member_no").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count_distinct("day").alias("active_days"),
        *(total(name).alias(name) for name in sources),
    )
    spend = F.col("ticket_amount") + F.col("goods_amount")
    members = materialize(
        totals.join(main_cinemas, "member_no").withColumn("spend", spend)
    )
    ranks = with_exclusive_running_sum(
        members.groupBy("spend").count(), [], [F.desc("spend")], F.col("count"), "ahead"
    )
    return skew_join(
        members, materialize(ranks), ["spend"], spread_by="member_no"
    ).select(
        *(
            "member_no",
            "first_at",
            "last_at",
            "active_days",
            "main_cinema_id",
            *sources,
        ),
        (F.col("ahead") + 1).alias("spend_rank"),
    )


def card_cohorts(
    archive: ExportArchive, spending: DataFrame, recharges: DataFrame, now: datetime
) -> DataFrame:
    """Compute monthly active cards, spending and recharges per cohort (issuing cinema and issue month).

    Cards are deduplicated to their earliest issue in the current exports, since daily and monthly exports can overlap.
    Activity at any cinema counts from the issue time until ``now``. Months with no activity are included.
    """
    cohort_key = ["cinema_id", "cohort_month"]
    as_of_filter = F.col("event_time") <= timestamp_literal(now)
    issue_rows = archive.rows(
        archive.current(in_categories([CARD_ISSUES]), now)
    ).filter(as_of_filter)
    valid_issues = issue_rows.select(
        *CARD_ISSUES.pick("card_no"), F.col("event_time").alias("issued"), "cinema_id"
    ).dropna()
    first_issues = first_per_group(valid_issues, ["card_no"], ["issued", "cinema_id"])
    cards = materialize(first_issues.withColumn("cohort_month", month_start("issued")))

    sources = {"spent": (SPENDING, spending), "recharged": (RECHARGES, recharges)}
    activity = union_all(
        timed(df, spec).select(
            *("card_no", "event_time", "record_id"),
            *(
                F.when(F.lit(name == source_name), number(spec.amount_cell)).alias(name)
                for name in sources
            ),
        )
        for source_name, (spec, df) in sources.items()
    )
    cohort_activity = (
        skew_join(
            activity.filter(as_of_filter).dropna(subset="card_no"),
            cards,
            ["card_no"],
            spread_by="record_id",
        )
        .filter(F.col("event_time") >= F.col("issued"))
        .select(
            *cohort_key,
            month_start("event_time").alias("month_start"),
            "card_no",
            *sources,
        )
    )
    age_months = (
        12 * (now.year - F.year("cohort_month")) + now.month - F.month("cohort_month")
    )
    months = F.transform(
        F.sequence(F.lit(0), age_months),
        lambda offset: F.add_months("cohort_month", offset),
    )
    month_spine = (
        cards.groupBy(*cohort_key).count().withColumn("month_start", F.explode(months))
    )
    return (
        month_spine.unionByName(cohort_activity, allowMissingColumns=True)
        .groupBy(*cohort_key, "month_start")
        .agg(
            F.max("count").alias("cards"),
            F.count_distinct("card_no").alias("active_cards"),
            *(total(name).alias(name) for name in sources),
        )
    )
