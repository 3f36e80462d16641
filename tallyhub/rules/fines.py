"""Enrollment gate: students with unpaid fines may not enroll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhub.functions.scalar import BLANK_DATE, parse_typed_date


def unpaid_fine_gate(
    enrollments: DataFrame, fines: DataFrame, null_is_unpaid: bool = False
) -> DataFrame:
    """Each enrollment with its student's unpaid fine count and ``rejected``.

    A fine is unpaid when its paid date is blank (stored as 1900-01-01).  A
    NULL paid date does not block unless ``null_is_unpaid``.  Text paid dates
    are parsed as typed-in dates first.
    """
    paid = F.col("paid_date")
    if isinstance(fines.schema["paid_date"].dataType, StringType):
        paid = parse_typed_date(paid)
    unpaid_cond = paid == F.lit(BLANK_DATE).cast("date")
    if null_is_unpaid:
        unpaid_cond = unpaid_cond | paid.isNull()
    unpaid = (
        fines.where(unpaid_cond)
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("unpaid_fines"))
    )
    return (
        enrollments.join(unpaid, "student_id", "left")
        .withColumn("unpaid_fines", F.coalesce(F.col("unpaid_fines"), F.lit(0)).cast("long"))
        .withColumn("rejected", F.col("unpaid_fines") > 0)
    )


def student_account_holds(fines: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Students with unpaid fines: what they owe, since when, and how many courses it blocks.

    A fine is unpaid while its paid date is empty or blank; NULL counts as paid.
    Repeated records of a fine count once.
    """
    unpaid = fines.where(F.trim("paid_date") == "").dropDuplicates()
    owed = unpaid.groupBy("student_id").agg(
        F.count("*").alias("unpaid_fines"),
        F.sum("amount").cast("decimal(38,4)").alias("amount_owed"),
        F.min("issue_date").alias("oldest_issue"),
    )
    courses = enrollments.groupBy("student_id").agg(F.count_distinct("course_id").alias("held_enrollments"))
    return owed.join(courses, "student_id", "left").withColumn("held_enrollments", F.coalesce("held_enrollments", F.lit(0)))
