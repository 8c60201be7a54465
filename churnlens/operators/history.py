"""Contract history: what every field of a customer's contract was, and from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.updates import DATE_FIELDS, UPDATE_FIELDS, distinct_updates, parsed_value

_FIELD = ["id", "field"]
_DAY = [*_FIELD, "_day"]


def contract_states(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """(id, field, valid_from, value): the starting value of each field (no time) and what every update sets it to.

    Replays count once, and of updates at the same instant the one with the greatest key. Updates of unknown customers and
    other fields are left out; an update that clears its field or does not parse sets NULL.
    """
    text = [F.date_format(c, "yyyy-MM-dd").alias(c) if c in DATE_FIELDS else F.col(c).cast("string").alias(c) for c in UPDATE_FIELDS]
    start = customers.select("id", *text).unpivot(["id"], UPDATE_FIELDS, "field", "value").withColumn("valid_from", F.lit(None).cast("timestamp"))
    known = distinct_updates(updates).where(F.col("field").isin(UPDATE_FIELDS)).join(customers.select("id"), "id", "left_semi")
    changes = known.groupBy(*_FIELD, F.col("changed_at").alias("valid_from")).agg(
        F.max_by(parsed_value(F.col("field"), F.col("new_value")), "update_id").alias("value")
    )
    return start.unionByName(changes)


def contract_periods(states: DataFrame) -> DataFrame:
    """Periods of equal value per customer and field, numbered from 1 in time order, each valid until the next begins.

    Some accounts have very many updates, so no task sorts a whole field. Rows are ordered within days, and one summary row
    per day links each day to those before and after it.
    """
    first_day = F.lit("0001-01-01").cast("date")
    states = states.withColumn("_day", F.coalesce(F.to_date("valid_from"), first_day)).withColumn("_state", F.struct("value"))
    within, days = Window.partitionBy(*_DAY).orderBy("valid_from"), Window.partitionBy(*_FIELD).orderBy("_day")

    ends = states.groupBy(*_DAY).agg(F.max(F.struct("valid_from", "_state"))["_state"].alias("_end"))
    before = ends.select(*_DAY, F.lag("_end").over(days).alias("_before"))
    previous = F.coalesce(F.lag("_state").over(within), "_before")
    compared = states.join(before, _DAY).withColumn("_previous", previous)
    # No state before: the start. Otherwise a new value, NULL being one of its own.
    begins = compared.where(F.col("_previous").isNull() | ~F.col("_previous.value").eqNullSafe(F.col("value")))

    sizes = begins.groupBy(*_DAY).agg(F.count("*").alias("_rows"), F.min("valid_from").alias("_first"))
    around = sizes.select(*_DAY, (F.sum("_rows").over(days) - F.col("_rows")).alias("_earlier"), F.lead("_first").over(days).alias("_next"))
    return begins.join(around, _DAY).select(
        *_FIELD,
        (F.col("_earlier") + F.row_number().over(within)).cast("int").alias("period"),
        "value",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(within), "_next").alias("valid_to"),
    )


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def notice_after_price_change(monthly: DataFrame, updates: DataFrame, months: int = 3) -> DataFrame:
    """How many customers give notice after their off-peak price rose, fell or stayed the same.

    ``monthly`` holds one price per customer and date. Each but a customer's earliest is a case; it is noticed when the feed
    reports churn in the price's calendar month or the ``months`` - 1 after it, in UTC. A customer has at most one row per
    month with a notice, whatever the number of messages.
    """
    in_time = Window.partitionBy("id").orderBy("price_date")
    change = F.col("price_off_peak_var") - F.lag("price_off_peak_var").over(in_time)
    cases = monthly.where("price_off_peak_var IS NOT NULL").withColumn("_change", change).where("_change IS NOT NULL")
    direction = F.when(F.col("_change") > 1e-9, "rise").when(F.col("_change") < -1e-9, "fall").otherwise("same")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))
    notices = updates.where("field = 'churn' AND new_value = '1'").groupBy("id").agg(F.collect_set(_month(utc_day)).alias("_notices"))
    soon = F.exists("_notices", lambda m: m.between(_month(F.col("price_date")), _month(F.col("price_date")) + months - 1))
    followed = cases.join(notices, "id", "left").select("price_date", direction.alias("direction"), F.coalesce(soon, F.lit(False)).cast("long").alias("_noticed"))
    return followed.groupBy("price_date", "direction").agg(
        F.count("*").alias("customers"), F.sum("_noticed").alias("noticed"), F.avg("_noticed").alias("notice_rate")
    )
