"""Reading stored payloads into clean posting fields (bronze to postings).

The two feed shapes share one declared JSON schema, so each payload is parsed once; every
field then takes the nested key, else the flat key, else a default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import text as T
from jobsift.functions.partitioning import spread
from jobsift.session import written_once

#: Union of the nested and the flat item shapes. Scalars are read as text so that numbers,
#: numeric text and junk can be told apart later; a JSON null reads as NULL (absent).
ITEM_SCHEMA = (
    "id string, title string, company struct<display_name:string>, "
    "location struct<display_name:string>, description string, redirect_url string, "
    "salary_min string, salary_max string, created string, contract_type string, "
    "jobId string, jobTitle string, employerName string, locationName string, "
    "jobDescription string, jobUrl string, minimumSalary string, maximumSalary string, "
    "date string, contractType string"
)

#: Only the nested shape's paths, with salaries read as decimals, for the staging view.
NESTED_SCHEMA = (
    "title string, company struct<display_name:string>, location struct<display_name:string>, "
    "description string, redirect_url string, salary_min string, salary_max string"
)
#: A JSON number after any other tokens; strings are passed over whole, so digits in them don't count.
JSON_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=[\s,}\]]|$)'
)


def _job_id_text(col) -> F.Column:
    """A flat-shape numeric id written without decimals (``7.0`` -> ``7``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^-?\d+\.0*$"), F.regexp_replace(c, r"\.0*$", "")).otherwise(c)


def parse_items(df: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """Add the common posting fields parsed from a column holding one feed item.

    Adds ``source_job_id, title, company, location, description_clean, url, salary_min_num,
    salary_max_num, posted_text, posted_date, contract_nested, contract_flat``. Salaries are
    kept as written (doubles) so scorers can use them untruncated.
    """
    j = F.from_json(F.col(json_col), ITEM_SCHEMA)
    parsed = df.withColumn("_j", j)

    def g(name: str) -> F.Column:
        return F.col(f"_j.{name}")

    posted_text = F.coalesce(g("created"), g("date"))
    return parsed.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(g("id"), _job_id_text(g("jobId"))).alias("source_job_id_item"),
        F.coalesce(g("title"), g("jobTitle"), F.lit("")).alias("title"),
        F.coalesce(g("company.display_name"), g("employerName"), F.lit("Unknown")).alias("company"),
        F.coalesce(g("location.display_name"), g("locationName"), F.lit("")).alias("location"),
        T.clean_description(F.coalesce(g("description"), g("jobDescription"))).alias("description_clean"),
        F.coalesce(g("redirect_url"), g("jobUrl"), F.lit("")).alias("url"),
        F.coalesce(g("salary_min"), g("minimumSalary")).alias("salary_min_text"),
        F.coalesce(g("salary_max"), g("maximumSalary")).alias("salary_max_text"),
        T.parse_posted_date(posted_text).alias("posted_date"),
        g("contract_type").alias("contract_nested"),
        g("contractType").alias("contract_flat"),
    ).withColumns({
        "salary_min_num": T.number("salary_min_text"),
        "salary_max_num": T.number("salary_max_text"),
    })


def parsed_postings(bronze: DataFrame) -> DataFrame:
    """Bronze rows with parsed fields (internal form shared by the scorers)."""
    cols = spread(bronze.select(
        F.col("id").alias("bronze_id"), "source", "source_job_id", "raw_json", "ingested_at"
    ))
    return parse_items(cols).withColumns(whole_salaries())


def whole_salaries() -> dict[str, Column]:
    """``salary_min`` and ``salary_max`` of parsed items, truncated toward zero; 0 is missing."""
    return {name: T.salary_int(f"{name}_text", zero_is_null=True) for name in ("salary_min", "salary_max")}


def normalize_postings(bronze: DataFrame) -> DataFrame:
    """One clean posting per bronze row, whichever feed shape its payload has.

    Columns: bronze_id, source, title, company, location, description_clean, url,
    salary_min, salary_max (truncated toward zero; junk and 0 give NULL), posted_date.
    """
    return parsed_postings(bronze).select(
        "bronze_id", "source", "title", "company", "location", "description_clean", "url",
        "salary_min", "salary_max", "posted_date",
    )


def stage_raw_postings(bronze: DataFrame) -> DataFrame:
    """The staging view: seven raw columns read by the nested shape's paths only.

    Flat-shape payloads give NULL in all seven; salaries become ``decimal(18,2)``. A number in the
    place of a text stays as it is written: Spark's reader would turn ``1.50`` into ``1.5``, so such
    a payload is read again with its numbers as texts.
    """
    j = F.from_json(F.col("raw_json"), NESTED_SCHEMA)
    as_written = F.from_json(F.regexp_replace("raw_json", JSON_NUMBER, '$1"$2"'), NESTED_SCHEMA)

    def text(path: str) -> Column:
        value, written = F.col(f"_j.{path}"), as_written
        for name in path.split("."):
            written = written[name]
        return F.when(value.rlike(r"^-?[0-9.]+([eE][+-]?[0-9]+)?$"), written).otherwise(value)

    return bronze.withColumn("_j", j).select(
        "id", "source", "source_job_id", "content_hash",
        text("title").alias("title_raw"),
        text("company.display_name").alias("company_raw"),
        text("location.display_name").alias("location_raw"),
        text("description").alias("description_raw"),
        text("redirect_url").alias("url_raw"),
        F.expr("try_cast(_j.salary_min as decimal(18,2))").alias("salary_min_raw"),
        F.expr("try_cast(_j.salary_max as decimal(18,2))").alias("salary_max_raw"),
        "ingested_at",
    )


STAGE_RAW_POSTINGS_SQL = """
WITH j AS (SELECT *, try_cast(raw_json AS JSON) AS js FROM bronze_postings)
SELECT id, source, source_job_id, content_hash,
  json_extract_string(js, '$.title') AS title_raw,
  json_extract_string(js, '$.company.display_name') AS company_raw,
  json_extract_string(js, '$.location.display_name') AS location_raw,
  json_extract_string(js, '$.description') AS description_raw,
  json_extract_string(js, '$.redirect_url') AS url_raw,
  try_cast(json_extract_string(js, '$.salary_min') AS DECIMAL(18,2)) AS salary_min_raw,
  try_cast(json_extract_string(js, '$.salary_max') AS DECIMAL(18,2)) AS salary_max_raw,
  ingested_at
FROM j
"""


def with_dedup_keys(postings: DataFrame) -> DataFrame:
    """Add ``title_key``, ``company_key`` and ``dedup_hash`` to postings with title and company."""
    return postings.withColumns({
        "title_key": T.dedup_norm("title"),
        "company_key": T.dedup_norm("company"),
    }).withColumn("dedup_hash", T.dedup_hash(F.col("title_key"), F.col("company_key")))


def dedup_keys(bronze: DataFrame) -> DataFrame:
    """The cross-source duplicate key of every posting."""
    return with_dedup_keys(normalize_postings(bronze)).select(
        "bronze_id", "title_key", "company_key", "dedup_hash"
    )


def without_stored_rows(bronze: DataFrame, classified: DataFrame) -> DataFrame:
    """Bronze rows with no classified row.

    They are found by their ids alone, which are written once. So Spark knows how few they are, and
    moves no payloads to pick them unless the backlog is large.
    """
    stored = classified.select(F.col("bronze_id").alias("waiting")).where(F.col("waiting").isNotNull())
    waiting = written_once(bronze.select(F.col("id").alias("waiting")).join(stored, "waiting", "left_anti"), bronze.sparkSession)
    return bronze.join(waiting, F.col("id").eqNullSafe(F.col("waiting")), "left_semi")


def unclassified_backlog(bronze: DataFrame, classified: DataFrame, limit: int | None = None) -> DataFrame:
    """Bronze rows with no classified row, numbered newest first.

    ``seq`` orders by ingested_at descending (NULL last), then id descending. Without a
    limit the numbering is computed with a distributed sort (no single-task window).
    """
    from jobsift.functions.ordering import global_row_number

    backlog = without_stored_rows(bronze.select("id", "source", "source_job_id", "raw_json", "ingested_at"), classified)
    order = [F.col("ingested_at").desc_nulls_last(), F.col("id").desc()]
    return global_row_number(backlog, order, "seq", limit=limit)


UNCLASSIFIED_BACKLOG_SQL = """
SELECT id, source, source_job_id, raw_json, ingested_at,
  row_number() OVER (ORDER BY ingested_at DESC NULLS LAST, id DESC) AS seq
FROM bronze_postings b
WHERE NOT EXISTS (SELECT 1 FROM classified_jobs c WHERE c.bronze_id = b.id)
"""
