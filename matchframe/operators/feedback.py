"""Grading requests and logged feedback replies for discussion posts.

Each reply is parsed line by line with Spark's ``aggregate`` higher-order
function: the lines of one reply are folded into a small state (current
section, section texts, whether the metrics block has started, parsed
scores).  Parsing is a per-row expression on the JVM, with no explode and
no shuffle; only attaching replies to posts joins on ``post_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.exprs import strip

# Section headers of a feedback reply and the column each fills.
SECTIONS = [("POSITIVE_FEEDBACK:", "positive"),
            ("AREAS_FOR_DEVELOPMENT:", "development"),
            ("FUTURE_CONNECTIONS:", "connections")]
METRICS_MARKER = "METRICS:"
METRICS = ["content_coverage", "critical_thinking", "practical_application"]

PROMPT_TEMPLATE = ("Week {week}, Discussion {discussion}\nTitle: {title}\n"
                   "Prompt: {prompt}\nObjectives: {objectives}\n\n"
                   "Student Post:\n{post_text}")
MAX_POST_CHARS = 1500

# Fallback scores (content coverage, critical thinking, practical
# application) when a reply gives none: by section lengths, or without reply.
LONG_FEEDBACK_SCORES = (0.85, 0.80, 0.75)
MEDIUM_FEEDBACK_SCORES = (0.75, 0.70, 0.65)
SHORT_FEEDBACK_SCORES = (0.65, 0.60, 0.55)
NO_REPLY_SCORES = (0.75, 0.70, 0.75)

# A number as Python's float() reads it (without inf / nan spellings).
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_number(c: Column) -> Column:
    s = strip(c)
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def _collapse(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def build_prompts(posts: DataFrame, rubric: DataFrame,
                  max_chars: int = MAX_POST_CHARS) -> DataFrame:
    """One grading request per post, or the reason it cannot be graded.

    ``status`` is ``empty``, ``unknown_week``, ``unknown_discussion`` or
    ``ok``; ``request_key`` is equal exactly when week, discussion and the
    cut post text are, so identical posts share one request.
    """
    r = rubric.dropDuplicates(["week", "discussion"])
    weeks = r.select(F.col("week").alias("_wk")).distinct().withColumn("_has_week", F.lit(True))
    entries = r.select(F.col("week").alias("_rw"), F.col("discussion").alias("_rd"),
                       "title", F.col("prompt").alias("_rprompt"), "objectives")
    p = posts.withColumn("_text", strip(F.col("post")))
    p = p.join(weeks, p["week"] == weeks["_wk"], "left")
    p = p.join(entries, (p["week"] == entries["_rw"])
               & (p["discussion"] == entries["_rd"]), "left")
    status = (F.when(F.coalesce(F.length("_text"), F.lit(0)) == 0, "empty")
              .when(F.col("_has_week").isNull(), "unknown_week")
              .when(F.col("_rw").isNull(), "unknown_discussion")
              .otherwise("ok"))
    ok = status == "ok"
    cut = F.when(F.length("_text") > max_chars,
                 F.concat(F.substring("_text", 1, max_chars), F.lit("..."))) \
        .otherwise(F.col("_text"))
    prompt = F.format_string(
        PROMPT_TEMPLATE.replace("{week}", "%s").replace("{discussion}", "%s")
        .replace("{title}", "%s").replace("{prompt}", "%s")
        .replace("{objectives}", "%s").replace("{post_text}", "%s"),
        F.col("week"), F.col("discussion"), F.col("title"), F.col("_rprompt"),
        F.array_join("objectives", ", "), F.col("post_text"))
    key = F.sha2(F.to_json(F.struct("week", "discussion", "post_text")), 256)
    return (p.withColumn("status", status)
            .withColumn("post_text", F.when(ok, cut))
            .select("post_id", "status", "post_text",
                    F.when(ok, prompt).alias("prompt"),
                    F.when(ok, key).alias("request_key")))


def _lines(reply: Column) -> Column:
    return F.split(F.coalesce(reply, F.lit("")), "\n")


def _header_text(line: Column, header: str) -> Column:
    return strip(F.substring(line, len(header) + 1, 1 << 30))


def parse_sections(reply: Column) -> Column:
    """Struct of the three section texts of a reply.

    A header line sets its section (replacing earlier text) and makes it
    current; later lines append to the current section until a line starting
    with ``METRICS:``; lines before any header are dropped.
    """
    init = F.struct(F.lit("").alias("positive"), F.lit("").alias("development"),
                    F.lit("").alias("connections"),
                    F.lit(None).cast("string").alias("cur"),
                    F.lit(False).alias("metrics"))

    def step(acc, raw):
        line = strip(raw)
        out = {k: acc[k] for k in ("positive", "development", "connections", "cur",
                                   "metrics")}

        def with_(**kw):
            d = dict(out)
            d.update(kw)
            return F.struct(*[d[k].alias(k) for k in
                              ("positive", "development", "connections", "cur",
                               "metrics")])

        expr = with_()  # empty line or ignored line
        # Appending applies when a section is current and metrics have not begun.
        for _, name in reversed(SECTIONS):
            expr = F.when((acc["cur"] == name) & ~acc["metrics"],
                          with_(**{name: F.concat(acc[name], F.lit(" "), line)})
                          ).otherwise(expr)
        expr = F.when(line.startswith(METRICS_MARKER),
                      with_(cur=F.lit(None).cast("string"), metrics=F.lit(True))
                      ).otherwise(expr)
        for header, name in reversed(SECTIONS):
            expr = F.when(line.startswith(header),
                          with_(**{name: _header_text(line, header), "cur": F.lit(name)})
                          ).otherwise(expr)
        return F.when(F.length(line) == 0, acc).otherwise(expr)

    def finish(acc):
        return F.struct(*[_collapse(acc[name]).alias(name) for _, name in SECTIONS])

    return F.aggregate(_lines(reply), init, step, finish)


def _metric_key(line: Column) -> Column:
    return F.lower(strip(F.substring_index(line, ":", 1)))


def _lenient_value(line: Column) -> Column:
    v = strip(F.substring(line, F.instr(line, ":") + 1, 1 << 30))
    num = F.when(F.instr(v, "%") > 0,
                 as_number(F.regexp_replace(v, "%", "")) / 100).otherwise(as_number(v))
    return F.when(num > 1, num / 100).otherwise(num)


def _strict_value(line: Column) -> Column:
    return as_number(F.split(line, ":").getItem(1))


def parse_scores(reply: Column, mode: str = "lenient") -> Column:
    """Struct of the three metric scores (default 0) and ``metric_text``,
    the metric lines joined by spaces.

    Lenient: the marker is any line starting with ``METRICS:``; a metric
    line's key (before the first ':', case-insensitive, underscore or space)
    names the score; ``%`` values are divided by 100 and values above 1 are
    divided by 100.  Strict: the marker is exactly ``METRICS:`` and a line
    containing ``<name>:`` gives the number between its first two colons.
    The last parsed value wins.
    """
    names = ["cc", "ct", "pa"]
    init = F.struct(F.lit(0.0).alias("cc"), F.lit(0.0).alias("ct"),
                    F.lit(0.0).alias("pa"), F.lit(False).alias("metrics"),
                    F.lit("").alias("text"))

    def step(acc, raw):
        line = strip(raw)
        is_header = F.lit(False)
        for header, _ in SECTIONS:
            is_header = is_header | line.startswith(header)
        if mode == "lenient":
            marker = line.startswith(METRICS_MARKER)
        else:
            marker = line == METRICS_MARKER
        d = {k: acc[k] for k in names}
        if mode == "lenient":
            key, val = _metric_key(line), _lenient_value(line)
            has_colon = F.instr(line, ":") > 0
            for n, m in zip(names, METRICS):
                hit = has_colon & key.isin(m, m.replace("_", " ")) & val.isNotNull()
                d[n] = F.when(hit, val).otherwise(acc[n])
        else:
            val = _strict_value(line)
            chosen = F.lit(None).cast("string")
            for m in reversed(METRICS):
                chosen = F.when(F.instr(line, f"{m}:") > 0, F.lit(m)).otherwise(chosen)
            for n, m in zip(names, METRICS):
                d[n] = F.when((chosen == m) & val.isNotNull(), val).otherwise(acc[n])
        text = F.when(acc["text"] == "", line).otherwise(
            F.concat(acc["text"], F.lit(" "), line))
        metric_line = F.struct(*[d[n].alias(n) for n in names],
                               F.lit(True).alias("metrics"), text.alias("text"))
        started = F.struct(*[acc[n].alias(n) for n in names],
                           F.lit(True).alias("metrics"), acc["text"].alias("text"))
        return (F.when(F.length(line) == 0, acc)
                .when(is_header, acc)
                .when(marker, started)
                .when(acc["metrics"], metric_line)
                .otherwise(acc))

    def finish(acc):
        return F.struct(*[acc[n].alias(m) for n, m in zip(names, METRICS)],
                        acc["text"].alias("metric_text"))

    return F.aggregate(_lines(reply), init, step, finish)


def feedback_sections(replies: DataFrame) -> DataFrame:
    """The three feedback sections of every feedback reply."""
    r = replies.where(F.col("kind") == "feedback")
    return r.select("reply_id", "post_id", parse_sections(F.col("reply")).alias("s")) \
        .select("reply_id", "post_id", "s.*")


def feedback_scores(replies: DataFrame, modes=("lenient", "strict")) -> DataFrame:
    """The three metric scores of every feedback reply under each mode."""
    r = replies.where(F.col("kind") == "feedback")
    parts = [r.select("reply_id", F.lit(m).alias("mode"),
                      parse_scores(F.col("reply"), m).alias("s"))
             .select("reply_id", "mode", *[F.col(f"s.{k}").alias(k) for k in METRICS])
             for m in modes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _regex_score(text: Column, metric: str) -> Column:
    spaced = metric.replace("_", " ")
    found = F.regexp_extract(text, rf"(?i){spaced}[^:]*:\s*(\d+\.?\d*)", 1)
    v = F.when(found != "", found.cast("double"))
    return F.when(v > 1, v / 100).otherwise(v)


def latest_replies(replies: DataFrame) -> DataFrame:
    """Each post's latest feedback reply (by received time, then id)."""
    r = replies.where((F.col("kind") == "feedback") & F.col("post_id").isNotNull())
    best = F.max_by(F.struct("reply_id", "reply"), F.struct("received_ts", "reply_id"))
    return r.groupBy("post_id").agg(best.alias("_b")).select(
        "post_id", F.col("_b.reply_id").alias("reply_id"), F.col("_b.reply").alias("reply"))


def grade_feedback(prompts: DataFrame, replies: DataFrame) -> DataFrame:
    """Sections, scores and score source for every gradable post.

    Scores come from the lenient metric lines (``parsed``); if all three are
    0, from a search of the metric text (``regex``); if still all 0, from the
    section lengths (``length``); a post without reply gets fixed defaults
    (``default``).
    """
    ok = prompts.where(F.col("status") == "ok").select("post_id")
    r = latest_replies(replies)
    x = ok.join(r, "post_id", "left").withColumns({
        "_s": parse_sections(F.col("reply")), "_p": parse_scores(F.col("reply"))})
    parsed = [F.col(f"_p.{m}") for m in METRICS]
    all_zero = (parsed[0] == 0) & (parsed[1] == 0) & (parsed[2] == 0)
    rx = [F.coalesce(_regex_score(F.col("_p.metric_text"), m), F.lit(0.0)) for m in METRICS]
    rx_zero = (rx[0] == 0) & (rx[1] == 0) & (rx[2] == 0)
    lp, ld, lc = (F.length(F.col(f"_s.{n}")) for _, n in SECTIONS)
    long_ = (lp > 100) & (ld > 100) & (lc > 50)
    medium = (lp > 50) & (ld > 50)

    def by_length(i):
        return (F.when(long_, LONG_FEEDBACK_SCORES[i])
                .when(medium, MEDIUM_FEEDBACK_SCORES[i])
                .otherwise(SHORT_FEEDBACK_SCORES[i]))

    no_reply = F.col("reply_id").isNull()
    source = (F.when(no_reply, "default").when(~all_zero, "parsed")
              .when(~rx_zero, "regex").otherwise("length"))
    scores = []
    for i, m in enumerate(METRICS):
        scores.append(F.when(source == "default", F.lit(NO_REPLY_SCORES[i]))
                      .when(source == "parsed", parsed[i])
                      .when(source == "regex", rx[i])
                      .otherwise(by_length(i)).cast("double").alias(m))
    return x.select("post_id",
                    *[F.coalesce(F.col(f"_s.{n}"), F.lit("")).alias(n) for _, n in SECTIONS],
                    *scores, source.alias("score_source"))


def scored_posts(posts: DataFrame, graded: DataFrame) -> DataFrame:
    """Graded posts with their week, discussion and student; scores that only stand in are NULL."""
    real = F.col("score_source").isin("parsed", "regex")
    return posts.select("post_id", "student_id", "week", "discussion", "posted_ts").join(
        graded.select("post_id", *[F.when(real, F.col(m)).alias(m) for m in METRICS], real.alias("scored")), "post_id")


def discussion_report(posts: DataFrame, rubric: DataFrame, graded: DataFrame) -> DataFrame:
    """Per discussion of the rubric: graded posts, students, and mean scores of the posts that have real ones."""
    sums = scored_posts(posts, graded).groupBy("week", "discussion").agg(
        F.count("*").alias("posts"), F.countDistinct("student_id").alias("students"),
        F.count_if("scored").alias("scored"), *[F.avg(m).alias(m) for m in METRICS])
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rubric.select("week", "discussion", "title").dropDuplicates(["week", "discussion"]).join(
        sums, ["week", "discussion"], "left").select(
        "week", "discussion", "title", count("posts"), count("students"), count("scored"), *METRICS)


def student_progress(posts: DataFrame, rubric: DataFrame, graded: DataFrame) -> DataFrame:
    """Per student: discussions answered and missing, and mean, first and latest score.

    A post's score is the mean of its three scores.
    """
    score = F.when(F.col("scored"), sum(F.col(m) for m in METRICS) / len(METRICS))
    when = F.when(F.col("scored"), F.struct("posted_ts", "post_id"))
    sums = scored_posts(posts, graded).withColumn("score", score).groupBy("student_id").agg(
        F.count("*").alias("posts"), F.countDistinct("week", "discussion").alias("discussions"),
        F.count_if("scored").alias("scored"), F.avg("score").alias("mean_score"),
        F.min_by("score", when).alias("first_score"), F.max_by("score", when).alias("latest_score"))
    asked = rubric.agg(F.countDistinct("week", "discussion").alias("asked"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return posts.select("student_id").distinct().join(sums, "student_id", "left").crossJoin(F.broadcast(asked)).select(
        "student_id", count("posts"), count("discussions"),
        (F.col("asked") - F.coalesce("discussions", F.lit(0))).alias("missing"), count("scored"),
        "mean_score", "first_score", "latest_score")


def extract_palettes(replies: DataFrame) -> DataFrame:
    """Hex colours ``#RRGGBB`` named in each palette reply, in order with
    repeats; a reply with none gives one row with ``has_colours`` false."""
    r = replies.where(F.col("kind") == "palette")
    found = F.regexp_extract_all(F.coalesce(F.col("reply"), F.lit("")),
                                 F.lit("#[0-9a-fA-F]{6}"), 0)
    x = r.select("reply_id", found.alias("_c"))
    return x.select("reply_id", F.posexplode_outer("_c").alias("_pos", "colour"),
                    (F.size("_c") > 0).alias("has_colours")) \
        .select("reply_id", (F.col("_pos") + 1).cast("int").alias("position"),
                "colour", "has_colours")
