"""Bag-handling reports over the ``bag_events`` feed.

The feed holds one row per handling record: outbound stages ``checkin``,
``sorting`` and ``loading``, arriving stages ``inbound`` and ``unclaimed``.
``op`` is ``I`` for an added record and ``D`` for a delete request.

Reports that look for bags missing a stage anti-join on ``luggage_id``; the
records of one bag meet in one partition, and the de-duplication that follows
on (``luggage_id``, ...) reuses that partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.functions.scalar import DEPARTING, flight_direction, mask_digits, minutes_between
from tallyhub.operators.ranking import dense_rank_by_value, global_top_k_with_ties

OUTBOUND = ["checkin", "sorting", "loading"]


def checkins(events: DataFrame) -> DataFrame:
    """Check-in records that were added (not delete requests)."""
    return events.where((F.col("stage") == "checkin") & (F.col("op") == "I"))


def lost_checkins(events: DataFrame) -> DataFrame:
    """Check-in records of bags that have no loading record at all."""
    loaded = events.where(F.col("stage") == "loading").select("luggage_id")
    return checkins(events).join(loaded, "luggage_id", "left_anti")


def lost_luggage(
    events: DataFrame, tickets: DataFrame, passengers: DataFrame, flights: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Bags checked in but never loaded, with passenger, flight, airline and agent.

    One row per distinct (bag, ticket, agent) of a lost bag's check-in
    records; rows whose ticket, passenger, flight or agent is unknown are
    dropped.
    """
    lost = lost_checkins(events).select("luggage_id", "ticket_id", "staff_id").dropDuplicates()
    return (
        lost.join(tickets.select("ticket_id", "passenger_id", "flight_id"), "ticket_id", "inner")
        .join(
            passengers.select(
                "passenger_id",
                F.col("first_name").alias("passenger_first_name"),
                F.col("contact_no").alias("passenger_contact_no"),
                F.col("email").alias("passenger_email"),
            ),
            "passenger_id",
            "inner",
        )
        .join(flights.select("flight_id", "airline_name"), "flight_id", "inner")
        .join(
            staff.select(
                "staff_id",
                F.col("first_name").alias("staff_first_name"),
                F.col("contact_no").alias("staff_contact_no"),
                F.col("email").alias("staff_email"),
            ),
            "staff_id",
            "inner",
        )
        .select(
            "luggage_id", "ticket_id", "flight_id", "airline_name", "passenger_id",
            "passenger_first_name", "passenger_contact_no", "passenger_email", "staff_id",
            "staff_first_name", "staff_contact_no", "staff_email",
        )
    )


def lost_luggage_by_stage(
    events: DataFrame, tickets: DataFrame, staff: DataFrame, passengers: DataFrame | None = None
) -> DataFrame:
    """Checked bags missing a sorting or a loading record, by ticket, agent and flight.

    The bag id is not shown, so identical rows are expected and kept.  With
    ``passengers``, the ticket holder's name, phone and address are added
    (tickets whose passenger is unknown are then dropped).
    """
    complete = (
        events.where(F.col("stage").isin("sorting", "loading"))
        .groupBy("luggage_id")
        .agg(
            F.max(F.col("stage") == "sorting").alias("_sorted"),
            F.max(F.col("stage") == "loading").alias("_loaded"),
        )
        .where(F.col("_sorted") & F.col("_loaded"))
        .select("luggage_id")
    )
    qualifying = (
        checkins(events)
        .join(complete, "luggage_id", "left_anti")
        .select("luggage_id", "ticket_id", "staff_id")
        .dropDuplicates()
    )
    out = (
        qualifying.join(tickets.select("ticket_id", "flight_id", "passenger_id"), "ticket_id", "inner")
        .join(
            staff.select(
                "staff_id",
                F.col("first_name").alias("staff_first_name"),
                F.col("last_name").alias("staff_last_name"),
                F.col("contact_no").alias("staff_contact_no"),
            ),
            "staff_id",
            "inner",
        )
    )
    cols = ["ticket_id", "staff_id", "flight_id", "staff_first_name", "staff_last_name",
            "staff_contact_no"]
    if passengers is None:
        return out.select(*cols)
    owners = passengers.select(
        "passenger_id",
        F.col("first_name").alias("passenger_first_name"),
        F.col("last_name").alias("passenger_last_name"),
        F.col("contact_no").alias("passenger_contact_no"),
        F.col("address").alias("passenger_address"),
    )
    return out.join(owners, "passenger_id", "inner").select(
        *cols, "passenger_first_name", "passenger_last_name", "passenger_contact_no",
        "passenger_address",
    )


def unclaimed_luggage(events: DataFrame, tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Unclaimed arriving bags with the owner's contact details and address.

    The owner comes from the bag's inbound record, not from the ticket on the
    unclaimed record.  Delete requests on unclaimed bags are ignored.
    """
    unclaimed = events.where(
        (F.col("stage") == "unclaimed") & (F.col("op") == "I")
    ).select("luggage_id")
    inbound = (
        events.where(F.col("stage") == "inbound")
        .select("luggage_id", "ticket_id")
        .join(unclaimed, "luggage_id", "left_semi")
        .dropDuplicates()
    )
    owners = passengers.where(F.col("address").isNotNull()).select(
        "passenger_id", "first_name", "last_name", "contact_no", "email",
        F.col("address.apt").alias("apt"),
        F.col("address.street").alias("street"),
        F.col("address.city").alias("city"),
        F.col("address.state").alias("state"),
    )
    return (
        inbound.join(tickets.select("ticket_id", "flight_id", "passenger_id"), "ticket_id", "inner")
        .join(owners, "passenger_id", "inner")
        .select(
            "luggage_id", "flight_id", "ticket_id", "first_name", "last_name", "contact_no",
            "email", "apt", "street", "city", "state",
        )
    )


def bag_journey(events: DataFrame) -> DataFrame:
    """One row per outbound bag with the first time it reached each stage."""
    def first(stage):
        return F.min(F.when(F.col("stage") == stage, F.col("event_time")))

    per_bag = (
        events.where(F.col("stage").isin(*OUTBOUND))
        .groupBy("luggage_id")
        .agg(
            first("checkin").alias("checked_at"),
            first("sorting").alias("sorted_at"),
            first("loading").alias("loaded_at"),
        )
    )
    stages = sum(
        F.col(c).isNotNull().cast("int") for c in ("checked_at", "sorted_at", "loaded_at")
    )
    return per_bag.withColumn("stages", stages.cast("int"))


def flight_bag_weight(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Checked bags and their total weight per flight.

    A check-in record sent again with a new time counts once: weights are
    summed over distinct (bag, weight) pairs of the flight.
    """
    records = checkins(events).select("luggage_id", "ticket_id", "weight").dropDuplicates()
    per_flight = (
        records.join(tickets.select("ticket_id", "flight_id"), "ticket_id", "inner")
        .select("flight_id", "luggage_id", "weight")
        .dropDuplicates()
    )
    return per_flight.groupBy("flight_id").agg(
        F.count_distinct("luggage_id").alias("bags"),
        F.sum("weight").cast("decimal(18,2)").alias("total_weight"),
    )


def agent_lost_bag_counts(events: DataFrame, staff: DataFrame) -> DataFrame:
    """Lost bags per check-in agent, dense-ranked over all agents (1 = most).

    The global rank is taken over the distinct counts, never over all agents
    in one task.
    """
    per_agent = (
        lost_checkins(events)
        .where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(F.count_distinct("luggage_id").alias("lost_bags"))
    )
    named = per_agent.join(
        staff.select("staff_id", "first_name", "last_name"), "staff_id", "inner"
    )
    ranked = dense_rank_by_value(named, [], "lost_bags", descending=True)
    return ranked.select(
        "staff_id", "first_name", "last_name", "lost_bags", F.col("rank").cast("int").alias("rank")
    )


def flights_most_lost_bags(events: DataFrame, tickets: DataFrame, k: int = 10) -> DataFrame:
    """Flights in the top ``k`` dense ranks by number of lost bags, ties kept."""
    per_flight = (
        lost_checkins(events)
        .select("luggage_id", "ticket_id")
        .join(tickets.select("ticket_id", "flight_id"), "ticket_id", "inner")
        .groupBy("flight_id")
        .agg(F.count_distinct("luggage_id").alias("lost_bags"))
    )
    top = global_top_k_with_ties(per_flight, "lost_bags", k)
    return top.select("flight_id", "lost_bags", F.col("rank").cast("int").alias("rank"))


def checkin_to_loading_minutes(
    events: DataFrame, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Average minutes from first check-in to first loading, per airline.

    Bags whose check-in records name more than one ticket are left out.
    """
    per_bag = (
        events.where(
            ((F.col("stage") == "checkin") & (F.col("op") == "I")) | (F.col("stage") == "loading")
        )
        .groupBy("luggage_id")
        .agg(
            F.min(F.when(F.col("stage") == "checkin", F.col("event_time"))).alias("checked_at"),
            F.min(F.when(F.col("stage") == "loading", F.col("event_time"))).alias("loaded_at"),
            F.min(F.when(F.col("stage") == "checkin", F.col("ticket_id"))).alias("ticket_id"),
            F.max(F.when(F.col("stage") == "checkin", F.col("ticket_id"))).alias("_last_ticket"),
        )
        .where(
            F.col("checked_at").isNotNull()
            & F.col("loaded_at").isNotNull()
            & (F.col("ticket_id") == F.col("_last_ticket"))
        )
    )
    with_airline = per_bag.join(
        tickets.select("ticket_id", "flight_id"), "ticket_id", "inner"
    ).join(flights.select("flight_id", "airline_id"), "flight_id", "inner")
    return with_airline.groupBy("airline_id").agg(
        F.count(F.lit(1)).alias("bags"),
        F.avg(minutes_between("checked_at", "loaded_at")).cast("double").alias("avg_minutes"),
    )


def missing_bag_contacts(events: DataFrame, tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passengers with missing bags, how to reach them, and how far the bags got.

    A checked bag without any sorting record is not sorted; one that was sorted
    but has no loading record is not loaded.  A bag counts once for every
    passenger that its check-in tickets lead to.
    """
    def seen(stage: str):
        return F.bool_or(F.col("stage") == stage).alias(stage)

    handled = events.where(F.col("stage").isin("sorting", "loading")).groupBy("luggage_id").agg(seen("sorting"), seen("loading"))
    owned = checkins(events).select("luggage_id", "ticket_id").dropDuplicates()
    owned = owned.join(tickets.select("ticket_id", "passenger_id"), "ticket_id").select("luggage_id", "passenger_id").dropDuplicates()
    bags = owned.join(handled, "luggage_id", "left")
    is_sorted, is_loaded = F.coalesce("sorting", F.lit(False)), F.coalesce("loading", F.lit(False))
    missing = bags.groupBy("passenger_id").agg(
        F.count_if(~is_sorted).alias("not_sorted"), F.count_if(is_sorted & ~is_loaded).alias("not_loaded")
    )
    return missing.where("not_sorted + not_loaded > 0").join(passengers, "passenger_id").select(
        "passenger_id", "first_name", "last_name", "contact_no", "address.*", "not_sorted", "not_loaded"
    )


def flight_manifest(tickets: DataFrame, flights: DataFrame, passengers: DataFrame, events: DataFrame) -> DataFrame:
    """Every ticketed passenger of every flight with their number of checked bags.

    Made to be handed to airlines: phone numbers show only their last four digits.
    """
    bags = checkins(events).groupBy("ticket_id").agg(F.count_distinct("luggage_id").alias("bags"))
    people = passengers.select("passenger_id", "first_name", "last_name", mask_digits("contact_no").alias("contact_masked"))
    return (
        tickets.join(flights.select("flight_id", "flight_no", "schedule_date"), "flight_id")
        .join(people, "passenger_id")
        .join(bags, "ticket_id", "left")
        .select(
            "flight_id", "flight_no", "schedule_date", "ticket_id", "passenger_id", "first_name", "last_name", "class",
            "contact_masked", F.coalesce("bags", F.lit(0)).alias("bags"),
        )
    )


def hub_daily_report(flights: DataFrame, tickets: DataFrame, events: DataFrame, home: str = "JFK") -> DataFrame:
    """One row per day of the schedule: flights, tickets and bags of the hub.

    Bags belong to the day of the flight that their record's ticket is for, and
    count once on each such day.
    """
    departing = flight_direction("origin", home) == DEPARTING
    daily = flights.groupBy("schedule_date").agg(
        F.count_if(departing).alias("departing"), F.count_if(~departing).alias("arriving"),
        F.count_if(F.col("actual_time") > F.col("schedule_time")).alias("late"),
    )
    booked = tickets.join(flights.select("flight_id", "schedule_date"), "flight_id").select("ticket_id", "schedule_date")
    sold = booked.groupBy("schedule_date").agg(F.count("*").alias("tickets"))

    added = F.col("op") == "I"
    loading, unclaimed = F.col("stage") == "loading", (F.col("stage") == "unclaimed") & added
    later = events.where(loading | unclaimed).groupBy("luggage_id").agg(F.bool_or(loading).alias("loaded"), F.bool_or(unclaimed).alias("left"))
    checkin, inbound = (F.col("stage") == "checkin") & added, F.col("stage") == "inbound"
    bags = events.where(checkin | inbound).join(booked, "ticket_id").groupBy("schedule_date", "luggage_id")
    bags = bags.agg(F.bool_or(checkin).alias("checked"), F.bool_or(inbound).alias("inbound")).join(later, "luggage_id", "left")
    handled = bags.groupBy("schedule_date").agg(
        F.count_if("checked").alias("checked_bags"), F.count_if(F.col("checked") & ~F.coalesce("loaded", F.lit(False))).alias("lost_bags"),
        F.count_if("inbound").alias("inbound_bags"), F.count_if(F.col("inbound") & F.col("left")).alias("unclaimed_bags"),
    )
    counts = ["tickets", "checked_bags", "lost_bags", "inbound_bags", "unclaimed_bags"]
    report = daily.join(sold, "schedule_date", "left").join(handled, "schedule_date", "left")
    return report.select("schedule_date", "departing", "arriving", "late", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
