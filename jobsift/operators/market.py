"""What the postings say about the job market: pay and demand by skill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators import postings, skills

#: Demand is compared between the latest so many days and those before.
DEMAND_DAYS = 28


def salary_midpoint(low: str = "salary_min", high: str = "salary_max") -> Column:
    """The whole middle of a posting's salary range, or the one bound that it gives."""
    return F.coalesce(F.expr(f"(cast({low} as bigint) + {high}) div 2").cast("int"), low, high)


def unique_postings(bronze: DataFrame, terms: list[str]) -> DataFrame:
    """``found, salary, posted_date`` of the first stored posting of each duplicate key."""
    parsed = skills.with_found_terms(postings.with_dedup_keys(postings.parsed_postings(bronze)), terms)
    first = F.min(F.struct(
        F.col("ingested_at").isNull().alias("undated"), "ingested_at", "bronze_id", F.col("found_terms").alias("found"),
        salary_midpoint().alias("salary"), "posted_date")).alias("first")
    return parsed.groupBy("dedup_hash").agg(first).select("first.found", "first.salary", "first.posted_date")


def medians(paid: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, median_salary, median_other``: exact medians of the postings with and without each term.

    ``paid`` has ``found`` and ``salary``. Both medians are read from running counts of the distinct
    salaries, so no group's postings are gathered: those without a term are all less those with it.
    """
    everyone = paid.groupBy("salary").agg(F.count("*").alias("all"))
    naming = paid.select("salary", F.explode("found").alias("term")).groupBy("salary", "term").agg(F.count("*").alias("own"))
    each = everyone.withColumn("term", F.explode(F.lit([row.term for row in terms.collect()]).cast("array<string>")))
    upward = Window.partitionBy("term").orderBy("salary")
    counts = each.join(naming, ["salary", "term"], "left").withColumn("own", F.coalesce("own", F.lit(0)))
    counts = counts.select("term", "salary", F.sum("own").over(upward).alias("own"), F.sum(F.col("all") - F.col("own")).over(upward).alias("other"))
    totals = counts.groupBy("term").agg(F.max("own").alias("own_total"), F.max("other").alias("other_total"))

    def middle(side: str) -> Column:
        total = F.col(f"{side}_total")
        at = lambda place: F.min(F.when((F.col(side) >= place) & (total > 0), F.col("salary")))
        return (at(F.floor((total + 1) / 2)) + at(F.floor(total / 2) + 1)) / 2.0

    return counts.join(totals, "term").groupBy("term").agg(middle("own").alias("median_salary"), middle("other").alias("median_other"))


def skill_salaries(bronze: DataFrame, terms: list[str], as_of: datetime) -> DataFrame:
    """For each term: unique postings naming it, their median salary and that of all others, and recent demand."""
    spark = bronze.sparkSession
    wanted = spark.createDataFrame([(term,) for term in sorted(set(terms))], "term string")
    rows = unique_postings(bronze, sorted(set(terms)))
    age = F.datediff(F.lit(as_of.date()), "posted_date")
    demand = rows.select("salary", age.alias("age"), F.explode("found").alias("term")).groupBy("term").agg(
        F.count("*").alias("postings"), F.count("salary").alias("paid"),
        F.count_if(F.col("age").between(0, DEMAND_DAYS - 1)).alias("recent"),
        F.count_if(F.col("age").between(DEMAND_DAYS, 2 * DEMAND_DAYS - 1)).alias("previous"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return wanted.join(demand, "term", "left").join(medians(rows.where("salary is not null"), wanted), "term", "left").select(
        "term", count("postings"), count("paid"), "median_salary", "median_other", count("recent"), count("previous"))
