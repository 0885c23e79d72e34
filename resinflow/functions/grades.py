"""Grade in production named by a plant status note.

Status notes are free text such as ``周六转产J1270H，计划今日转产J1270H``. The
rules below pick out the grade (``J1270H``) or return '' for a stopped line.
They are built-in column expressions applied as a short chain of
projections, so each text function runs once per row on the executors.

Words the rules look for: 转 "switch to", 产 "produce", 停车 "stopped",
检修 "maintenance", 今日转 "switch today", 后转 "switch afterwards",
粉料 "powder".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIG = 1 << 30


def _from(text: Column, pos: Column) -> Column:
    """Substring of ``text`` starting at 1-based ``pos``."""
    return F.substring(text, pos, F.lit(BIG))


def note_text(cell: Column) -> Column:
    """A note cell as text: a JSON list of strings becomes its elements joined
    by ', '; anything else is kept."""
    joined = F.array_join(F.from_json(cell, "array<string>"), ", ")
    return F.when(F.ltrim(cell).startswith("["), F.coalesce(joined, cell)).otherwise(cell)


def _cut_before_switch(t: Column) -> Column:
    """Drop everything before the first 转, if there is one."""
    return F.when(F.instr(t, "转") > 0, _from(t, F.instr(t, "转"))).otherwise(t)


def _switch_override(seg: Column) -> Column:
    """Take the text from 今日转 if present, else from 后转 if present."""
    return (F.when(F.instr(seg, "今日转") > 0, _from(seg, F.instr(seg, "今日转")))
            .when(F.instr(seg, "后转") > 0, _from(seg, F.instr(seg, "后转")))
            .otherwise(seg))


# PE: notes that mean the line is stopped.
PE_STOP_WORDS = ["0", "检修", "停车"]
PE_STOP_PHRASES = ["日停车", "日起停车检修", "起大修,计划检修至"]
PE_STOP_PATTERN = r",计划检修\d+天"
# PP: notes that mean the line is stopped, and the plan marker split off.
PP_STOP_WORDS = ["0", "检修", "停车"]
PP_STOP_PHRASES = ["日停车"]
PP_STOP_PATTERN = r"停车检修,计划.+天"
PP_PLAN_MARKER = "厂家PP装置计划"
POWDER = "粉料"


def _stopped(t: Column, words: list[str], phrases: list[str], pattern: str) -> Column:
    cond = t.isin(words) | t.rlike(pattern)
    for phrase in phrases:
        cond = cond | (F.instr(t, phrase) > 0)
    return cond


def add_grade(df: DataFrame, polymer: str, note: str, out: str) -> DataFrame:
    """Add column ``out``: the grade named by note column ``note`` under the
    PE or PP rule."""
    t0 = F.replace(note_text(F.col(note)), F.lit("，"), F.lit(","))
    if polymer == "PP":
        t0 = F.replace(t0, F.lit(PP_PLAN_MARKER), F.lit("," + PP_PLAN_MARKER))
    df = df.withColumn("_g0", t0)
    df = df.withColumn("_g1", _cut_before_switch(F.col("_g0")))
    t = F.col("_g1")
    if polymer == "PE":
        stopped = _stopped(t, PE_STOP_WORDS, PE_STOP_PHRASES, PE_STOP_PATTERN)
        seg = (F.when(F.instr(t, ",") > 0, _from(t, F.instr(t, ",") + 1))
               .when(F.instr(t, "产") > 0, _from(t, F.instr(t, "产")))
               .otherwise(t))
        keep = r"[^A-Za-z0-9-]"
    else:
        stopped = _stopped(t, PP_STOP_WORDS, PP_STOP_PHRASES, PP_STOP_PATTERN)
        p = F.instr(t, "产")
        tail = _from(t, p)
        comma = F.instr(tail, ",")
        seg = (F.when(p == 0, t)
               .when(F.instr(t, ",").between(1, p - 1), F.lit(""))
               .when(comma > 0, F.substring(tail, F.lit(1), comma - 1))
               .otherwise(tail))
        keep = r"[^A-Za-z0-9\-粉料]"
    df = df.withColumns({"_gs": stopped, "_g2": seg})
    df = df.withColumn("_g3", F.regexp_replace(_switch_override(F.col("_g2")), keep, ""))
    grade = F.col("_g3")
    if polymer == "PP":
        grade = F.when(F.instr(grade, POWDER) > 0, F.lit(POWDER)).otherwise(grade)
    return df.withColumn(out, F.when(F.col("_gs"), F.lit("")).otherwise(grade)) \
        .drop("_g0", "_g1", "_gs", "_g2", "_g3")
