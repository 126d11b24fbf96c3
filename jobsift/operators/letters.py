"""Letter-writing inputs and template cover letters for tracked applications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import ts_ntz

DESCRIPTION_CHARS = 2000
PROJECTS = 2
SKILLS_PER_PROJECT = 6
LETTER_SKILLS = 5

#: Default letter template. Placeholders: {date}, {title}, {company}, {skills_line},
#: {project_line}, {name}. Lines whose placeholder is empty are left out.
DEFAULT_TEMPLATE = (
    "{date}\n\nDear Hiring Team at {company},\n\n"
    "I am writing to apply for the {title} position.\n"
    "{skills_line}"
    "{project_line}"
    "\nI would welcome the chance to discuss how I can help your team.\n\nKind regards,\n{name}"
)
SKILLS_SENTENCE = "My experience includes {skills}.\n"
PROJECT_SENTENCE = "Most recently I built {project}.\n"


def build_generation_inputs(apps: DataFrame) -> DataFrame:
    """One letter-writing context per application (apps from applications_with_postings)."""
    empty = F.array().cast("array<string>")
    projects = F.slice(F.coalesce("projects", F.array()), 1, PROJECTS)
    return apps.select(
        "tracker_id", "profile_id", "title", "company",
        F.substring(F.coalesce("description_clean", F.lit("")), 1, DESCRIPTION_CHARS).alias("description"),
        F.coalesce("matched_skills", empty).alias("matched_skills"),
        F.coalesce("missing_skills", empty).alias("missing_skills"),
        F.transform(projects, lambda p: p["name"]).alias("project_names"),
        F.transform(projects, lambda p: F.array_join(
            F.slice(F.coalesce(p["skills"], empty), 1, SKILLS_PER_PROJECT), ", ")).alias("project_skills"),
    )


BUILD_GENERATION_INPUTS_SQL = """
SELECT a.id AS tracker_id, a.profile_id, c.title, c.company,
  substring(coalesce(c.description_clean, ''), 1, 2000) AS description,
  coalesce(c.matched_skills, []) AS matched_skills, coalesce(c.missing_skills, []) AS missing_skills,
  list_transform(coalesce(p.projects[1:2], []), lambda x: x.name) AS project_names,
  list_transform(coalesce(p.projects[1:2], []), lambda x: array_to_string(coalesce(x.skills[1:6], []), ', ')) AS project_skills
FROM applications a JOIN classified_jobs c ON c.id = a.silver_id JOIN profiles p ON p.profile_id = a.profile_id
"""


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def template_letters(apps: DataFrame, as_of: datetime, template: str = DEFAULT_TEMPLATE,
                     supplied: DataFrame | None = None) -> DataFrame:
    """A letter for every application without one; a supplied body (tracker_id, body) wins."""
    todo = apps.where(_blank(F.col("cover_letter")))
    day = f"{as_of.day} {as_of:%B %Y}"
    skills = F.array_join(F.slice(F.coalesce("matched_skills", F.array().cast("array<string>")), 1, LETTER_SKILLS), ", ")
    project = F.try_element_at(F.coalesce("projects", F.array()), F.lit(1))["name"]
    parts = {
        "date": F.lit(day),
        "title": F.when(_blank(F.col("title")), F.lit("the role")).otherwise(F.col("title")),
        "company": F.when(_blank(F.col("company")), F.lit("your company")).otherwise(F.col("company")),
        "skills_line": F.when(skills == "", F.lit("")).otherwise(
            F.replace(F.lit(SKILLS_SENTENCE), F.lit("{skills}"), skills)),
        "project_line": F.when(project.isNull(), F.lit("")).otherwise(
            F.replace(F.lit(PROJECT_SENTENCE), F.lit("{project}"), project)),
        "name": F.coalesce(F.col("name"), F.lit("")),
    }
    letter = F.lit(template)
    for key, value in parts.items():
        letter = F.replace(letter, F.lit("{" + key + "}"), value)
    out = todo.select("tracker_id", "profile_id", letter.alias("cover_letter"))
    if supplied is not None:
        given = supplied.select("tracker_id", F.col("body").alias("_body"))
        out = out.join(given, "tracker_id", "left").select(
            "tracker_id", "profile_id", F.coalesce(F.col("_body"), F.col("cover_letter")).alias("cover_letter"))
    return out


def letters_as_patches(letters: DataFrame, as_of: datetime) -> DataFrame:
    """Letters as tracker patches of ``cover_letter`` stamped at ``as_of``."""
    return letters.select(
        F.xxhash64(F.lit("cover_letter"), "tracker_id", F.lit(str(as_of))).alias("event_id"),
        ts_ntz(as_of).alias("event_at"), "tracker_id",
        F.lit("cover_letter").alias("field"), F.col("cover_letter").alias("value"),
    )
