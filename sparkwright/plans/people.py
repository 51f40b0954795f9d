"""Reports over people, scores, enrolments, search logs and audience tables.

Each function takes the tables it reports on; loading and any column
mapping happen in the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.relational import count_by, lookup


def high_scorers(people: DataFrame, scores: DataFrame, above: int = 90) -> DataFrame:
    """People (name, age) joined on name to scores above ``above``.

    Every matching (person, score) pair appears once; null names never match.
    The score filter is applied before the join.
    """
    good = scores.where(F.col("score") > above)
    return people.join(good, "name", "inner").select("name", "age", "score")


def enrolments(courses: DataFrame, students: DataFrame, links: DataFrame) -> DataFrame:
    """Bridge rows (sid, cid) joined to their student and course.

    Starts from the bridge table so each join has a key; repeated bridge rows
    stay repeated and repeated matches multiply.
    """
    with_student = lookup(links.select("sid", "cid"), students.select("sid", "student"), "sid", "inner")
    return lookup(with_student, courses.select("cid", "course"), "cid", "inner").select(
        "sid", "student", "cid", "course")


def session_ranking(searches: DataFrame) -> DataFrame:
    """Queries per search session, busiest first, then by session id (null last)."""
    return count_by(searches, "session_id").orderBy(F.desc("n"), F.asc_nulls_last("session_id"))


def clicks_at(searches: DataFrame, rank: int = 1, order: int = 2) -> DataFrame:
    """Clicks on the result at ``rank`` that were the user's ``order``-th click."""
    return searches.agg(F.count_if((F.col("rank") == rank) & (F.col("click_order") == order))
                        .cast("long").alias("n"))


# Text fields of the 1,000-field audience record: the four that the segment uses and
# free ones. The remaining fields are letter_i (string), number_i (int) and bool_i
# (boolean) for i in 0..328.
AUDIENCE_TEXT_FIELDS = ["last_name", "email", "city", "state_abbr", *(f"text_{i}" for i in range(9))]
AUDIENCE_GROUPS = 329


def audience_segment(wide: DataFrame) -> DataFrame:
    """People per (city, state_abbr) matching the seven segment predicates.

    Only the nine referenced columns are read; the predicates reach the scan.
    """
    cond = (~F.col("last_name").like("w%") & F.col("email").like("%com%")
            & (F.col("letter_77") == "r") & (F.col("number_106") < 300) & F.col("bool_143")
            & (F.col("letter_252") != "o") & (F.col("number_311") > 400))
    return count_by(wide.where(cond), "city", "state_abbr")
