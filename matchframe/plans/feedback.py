"""Jobs over discussion posts, the rubric and logged model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import feedback as fb
from matchframe.plans.base import tables


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A grading request per post, or why it cannot be graded."""
    t = tables(spark, data_dir)
    return fb.build_prompts(t.posts, t.rubric)


def feedback_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strengths, areas for development and future connections per reply."""
    return fb.feedback_sections(tables(spark, data_dir).replies)


def feedback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metric scores per reply under the lenient and strict rules."""
    return fb.feedback_scores(tables(spark, data_dir).replies)


def grade_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections, scores and score source for every gradable post."""
    t = tables(spark, data_dir)
    return fb.grade_feedback(fb.build_prompts(t.posts, t.rubric), t.replies)


def discussion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each course discussion went: posts, students and mean scores."""
    t = tables(spark, data_dir)
    return fb.discussion_report(t.posts, t.rubric, grade_feedback(spark, data_dir))


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's discussions and scores so far."""
    t = tables(spark, data_dir)
    return fb.student_progress(t.posts, t.rubric, grade_feedback(spark, data_dir))


def extract_palettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hex colours named in each palette reply."""
    return fb.extract_palettes(tables(spark, data_dir).replies)


EXTRACT_PALETTES_SQL = """
WITH r AS (SELECT reply_id, regexp_extract_all(coalesce(reply, ''), '#[0-9a-fA-F]{6}') AS c
           FROM replies WHERE kind = 'palette')
SELECT reply_id, CAST(p AS INT) AS position, c[p] AS colour, true AS has_colours
FROM r, range(1, len(c) + 1) t(p) WHERE len(c) > 0
UNION ALL
SELECT reply_id, NULL, NULL, false FROM r WHERE len(c) = 0"""
