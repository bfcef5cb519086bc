"""Reply parsing on replies with known answers, prompts and grading sources."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from matchframe.operators import feedback as fb
from matchframe.sources.tables import read_table

# Made-up replies with the sections and scores they must give, worked out by
# hand: (reply, (positive, development, connections), lenient, strict).
CASES = [
    (None, ("", "", ""), (0, 0, 0), (0, 0, 0)),
    ("  \n\t", ("", "", ""), (0, 0, 0), (0, 0, 0)),
    ("Hello\nPOSITIVE_FEEDBACK: One\n  two  \nPOSITIVE_FEEDBACK: Three   four", ("Three four", "", ""), (0, 0, 0), (0, 0, 0)),
    ("POSITIVE_FEEDBACK: a\nAREAS_FOR_DEVELOPMENT: b: c\r\nd\nFUTURE_CONNECTIONS:\ne", ("a", "b: c d", "e"), (0, 0, 0), (0, 0, 0)),
    ("METRICS:\nFUTURE_CONNECTIONS: late\nnot added", ("", "", "late"), (0, 0, 0), (0, 0, 0)),
    ("positive_feedback: x\n**POSITIVE_FEEDBACK:** y", ("", "", ""), (0, 0, 0), (0, 0, 0)),
    ("METRICS:\ncontent_coverage: 0.8\ncritical_thinking: 85%\npractical_application: 8", ("", "", ""),
     (0.8, 0.85, 0.08), (0.8, 0, 8)),
    ("METRICS:\nContent Coverage : 150%\ncritical thinking: n/a\npractical_application: 0.4\npractical_application: 0.7/1",
     ("", "", ""), (0.015, 0, 0.4), (0, 0, 0.4)),
    ("METRICS: below\ncontent_coverage: 0.5", ("", "", ""), (0.5, 0, 0), (0, 0, 0)),
    ("content_coverage: 0.5\nMETRICS:\n- critical_thinking: 0.6", ("", "", ""), (0, 0, 0), (0, 0.6, 0)),
]


def test_sections_and_scores_of_known_replies(spark):
    df = spark.createDataFrame([(k, c[0]) for k, c in enumerate(CASES)], "id int, reply string")
    rows = df.select("id", fb.parse_sections(F.col("reply")).alias("s"), fb.parse_scores(F.col("reply"), "lenient").alias("l"),
                     fb.parse_scores(F.col("reply"), "strict").alias("t")).collect()
    for row in rows:
        reply, sections, lenient, strict = CASES[row.id]
        assert (row.s.positive, row.s.development, row.s.connections) == sections, reply
        for got, want in ((row.l, lenient), (row.t, strict)):
            assert (got.content_coverage, got.critical_thinking, got.practical_application) == pytest.approx(want), reply


def test_prompts_cut_long_posts_and_share_keys(spark, root):
    d = f"{root}/sf0.01"
    posts = read_table(spark, d, "posts")
    out = {r.post_id: r for r in fb.build_prompts(posts, read_table(spark, d, "rubric"))
           .collect()}
    rubric = {(r.week, r.discussion) for r in read_table(spark, d, "rubric").collect()}
    weeks = {w for w, _ in rubric}
    keys = {}
    for p in posts.collect():
        text = p.post.strip()
        r = out[p.post_id]
        if not text:
            assert r.status == "empty"
        elif p.week not in weeks:
            assert r.status == "unknown_week"
        elif (p.week, p.discussion) not in rubric:
            assert r.status == "unknown_discussion"
        else:
            assert r.status == "ok"
            cut = text[:1500] + "..." if len(text) > 1500 else text
            assert r.post_text == cut
            assert r.prompt.endswith("Student Post:\n" + cut)
            assert r.prompt.startswith(f"Week {p.week}, Discussion {p.discussion}\nTitle: ")
            ident = hashlib.sha256(repr((p.week, p.discussion, cut)).encode()).hexdigest()
            keys.setdefault(ident, set()).add(r.request_key)
    assert all(len(v) == 1 for v in keys.values())
    assert len({next(iter(v)) for v in keys.values()}) == len(keys)


def test_grading_sources(spark, root):
    d = f"{root}/sf0.01"
    t = {n: read_table(spark, d, n) for n in ("posts", "rubric", "replies")}
    g = fb.grade_feedback(fb.build_prompts(t["posts"], t["rubric"]), t["replies"])
    rows = g.collect()
    assert {r.score_source for r in rows} <= {"parsed", "regex", "length", "default"}
    for r in rows:
        if r.score_source == "default":
            assert (r.content_coverage, r.critical_thinking, r.practical_application) == \
                (0.75, 0.70, 0.75)
        if r.score_source == "length":
            assert r.content_coverage in (0.85, 0.75, 0.65)
    ok = fb.build_prompts(t["posts"], t["rubric"]).where("status = 'ok'").count()
    assert len(rows) == ok
