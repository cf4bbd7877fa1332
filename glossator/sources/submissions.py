"""Ingestion of the answer files that systems submit.

Submitted lines arrive as rows ``(line_id, system, track, doc_name, line_no, line,
submitted_at, received_at)``.  A *file* is every row with equal
``(system, track, doc_name, submitted_at)``, in ``line_no`` order.  A system may
send a file again; the latest ``submitted_at`` replaces earlier versions.  Rows are
redelivered at times, so a ``line_id`` counts once.

All work is partitioned by ``(system, track, doc_name)``: the windows that pick the
current version, number lines and cut blocks share that one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glossator.functions.text import full_normalize, strip_line

# Submission deadline of the shared task; files after it are flagged late.
DEADLINE = dt.datetime(2019, 3, 11, 0, 0, tzinfo=dt.timezone.utc)
# Case-blind tags accepted on track 1.
MENTION_TAGS = ("per", "org", "loc", "locorg")
# Characters stripped from both ends of a block's type line.
TYPE_LINE_STRIP = " :\t\r\n"

FILE_KEY = ["system", "track", "doc_name"]
VERSION_KEY = FILE_KEY + ["submitted_at"]


def deadline_literal(deadline: dt.datetime = DEADLINE):
    return F.lit(deadline).cast("timestamp")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; redelivered copies are identical rows."""
    return lines.dropDuplicates(["line_id"])


def versioned_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``is_current`` (latest version of its file).

    Versions, copies and the order of lines all come from one sort of each file, which later
    steps that go through the lines of a version in order share.
    """
    lines_in_order = Window.partitionBy(*FILE_KEY).orderBy("submitted_at", "line_no", "line_id")
    whole_file = lines_in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("submitted_at", "line_id")
    return (
        lines.withColumn("is_copy", F.lag(place).over(lines_in_order).eqNullSafe(place))
        .withColumn("is_current", F.col("submitted_at") == F.last("submitted_at").over(whole_file))
        .filter(~F.col("is_copy")).drop("is_copy")
    )


def answered_files(lines: DataFrame, track: int) -> DataFrame:
    """``system, doc_name`` of every file sent for a track; each has a current version."""
    return lines.filter((F.col("track") == track) & F.col("submitted_at").isNotNull()).select("system", "doc_name").distinct()


def current_lines(lines: DataFrame, track: int | None = None) -> DataFrame:
    """Distinct lines of current files, optionally of one track, with cleaned text.

    Adds ``text`` (BOM and trailing CR/LF/space/tab removed) and ``blank``.
    """
    src = lines if track is None else lines.filter(F.col("track") == track)
    return (
        versioned_lines(src)
        .filter("is_current")
        .drop("is_current")
        .withColumn("text", strip_line(F.col("line")))
        .withColumn("blank", F.col("text") == "")
    )


def with_blocks(df: DataFrame) -> DataFrame:
    """Number blank-line separated blocks inside each file.

    Adds ``block`` (0-based rank of the block in its file, null on blank lines)
    and ``in_block`` (0-based rank of the line inside its block).
    """
    w = Window.partitionBy(*VERSION_KEY).orderBy("line_no")
    starts = df.withColumn(
        "starts_block",
        (~F.col("blank")) & F.coalesce(F.lag("blank").over(w), F.lit(True)),
    )
    running = (
        starts.withColumn("block_no", F.sum(F.col("starts_block").cast("int")).over(w) - 1)
        .withColumn("line_rank", F.row_number().over(w))
    )
    wb = Window.partitionBy(*VERSION_KEY, "block_no")
    return (
        running.withColumn(
            "block_first", F.min(F.when(~F.col("blank"), F.col("line_rank"))).over(wb)
        )
        .withColumn("block", F.when(~F.col("blank"), F.col("block_no")))
        .withColumn("in_block", F.when(~F.col("blank"), F.col("line_rank") - F.col("block_first")))
        .drop("starts_block", "block_no", "line_rank", "block_first")
    )


def mention_line_valid(text) -> F.Column:
    """A track-1 record: exactly ``TAG start length`` on single spaces."""
    parts = F.split(text, " ", -1)
    return (
        (F.size(parts) == 3)
        & F.lower(parts[0]).isin(*MENTION_TAGS)
        & parts[1].rlike("^[0-9]+$")
        & parts[2].rlike("^[0-9]+$")
    )


def _malformed(track_col, text, in_block) -> F.Column:
    colons = F.size(F.split(text, ":", -1)) - 1
    return (
        F.when(track_col == 1, ~mention_line_valid(text))
        .when(track_col == 2, (in_block > 0) & (colons < 1))
        .when(track_col == 3, (in_block > 0) & (colons != 1))
        .otherwise(F.lit(False))
    )


def with_line_checks(cur: DataFrame) -> DataFrame:
    """Blocks plus a ``bad`` flag for malformed non-blank lines."""
    b = with_blocks(cur)
    return b.withColumn(
        "bad", (~F.col("blank")) & _malformed(F.col("track"), F.col("text"), F.col("in_block"))
    )


def ingest_submissions(lines: DataFrame, deadline: dt.datetime = DEADLINE) -> DataFrame:
    """One row per current file with line, blank and malformed counts.

    ``n_versions`` counts the distinct submissions of the same
    ``(system, track, doc_name)``; ``late`` marks a current file sent after the deadline.
    """
    n_versions = lines.groupBy(*FILE_KEY).agg(F.countDistinct("submitted_at").alias("n_versions"))
    checked = with_line_checks(current_lines(lines))
    files = checked.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.count_if("bad").alias("n_bad"),
    )
    return (
        files.join(n_versions, FILE_KEY)
        .withColumn("late", F.col("submitted_at") > deadline_literal(deadline))
        .select("system", F.col("track").cast("int").alias("track"), "doc_name", "submitted_at",
                "n_lines", "n_blank", "n_bad", "late", "n_versions")
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of current files, with their file and line number."""
    checked = with_line_checks(current_lines(lines))
    return checked.filter("bad").select(*VERSION_KEY, "line_no", "line_id", "line")


def mention_responses(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Track-1 answers as typed intervals, and the first bad line of each file.

    Records after a file's first invalid line are dropped, as a loader that stops
    at the first error would.  ``ord`` is the record's 0-based rank in the file.
    """
    cur = current_lines(lines, track=1).filter(~F.col("blank"))
    cur = cur.withColumn("valid", mention_line_valid(F.col("text")))
    wf = Window.partitionBy(*VERSION_KEY)
    cur = cur.withColumn(
        "first_bad", F.min(F.when(~F.col("valid"), F.col("line_no"))).over(wf)
    )
    kept = cur.filter(
        F.col("valid") & (F.col("first_bad").isNull() | (F.col("line_no") < F.col("first_bad")))
    )
    parts = F.split(F.col("text"), " ", -1)
    w = Window.partitionBy(*VERSION_KEY).orderBy("line_no")
    records = kept.select(
        "system",
        "doc_name",
        (F.row_number().over(w) - 1).alias("ord"),
        F.lower(parts[0]).alias("tag"),
        parts[1].try_cast("int").alias("start"),
        parts[2].try_cast("int").alias("length"),
    ).filter(F.col("start").isNotNull() & F.col("length").isNotNull())
    errors = cur.filter(F.col("line_no") == F.col("first_bad")).select(
        "system", "doc_name", "submitted_at", "line_no", "line"
    )
    return records, errors


def first_errors(lines: DataFrame) -> DataFrame:
    """The first malformed line of each current file that has one, and how many lines are lost with it.

    On track 1 the lines from the malformed one to the end of the file are lost, on the
    others those from the start of its block.  Blank lines don't count.
    """
    checked = with_line_checks(current_lines(lines))
    first = checked.filter("bad").groupBy(*VERSION_KEY).agg(F.min(F.struct("line_no", "line_id", "line", "block")).alias("first"))
    gone = F.when(F.col("track") == 1, F.col("line_no") >= F.col("first.line_no")).otherwise(F.col("block") >= F.col("first.block"))
    return checked.filter(~F.col("blank")).join(first, VERSION_KEY).filter(gone).groupBy(*FILE_KEY, "first").agg(
        F.count("*").alias("n_lost")).select(
        "system", F.col("track").cast("int"), "doc_name", F.col("first.line_no").cast("int").alias("line_no"), "first.line", "n_lost")


def response_blocks(lines: DataFrame, track: int) -> DataFrame:
    """Every block of the loaded files of track 2 or 3, also those with a type line only: ``system, doc_name, ord, tag``."""
    first = _loaded_blocks(lines, track)[0].filter(F.col("in_block") == 0)
    tag = F.btrim(F.lower(F.col("text")), F.lit(TYPE_LINE_STRIP))
    return first.select(
        "system", "doc_name", F.col("block").cast("int").alias("ord"),
        F.when((tag == "locorg") & F.lit(track == 2), F.lit("loc")).otherwise(tag).alias("tag"))


def _loaded_blocks(lines: DataFrame, track: int) -> tuple[DataFrame, DataFrame]:
    """Lines of the blocks before each file's first bad one, and the first bad line of each file.

    After a block's type line, a line must hold a colon, on track 3 exactly one.
    """
    rows = with_blocks(current_lines(lines, track=track)).filter(~F.col("blank"))
    colons = F.length("text") - F.length(F.translate("text", ":", ""))
    bad = (F.col("in_block") > 0) & ((colons == 0) if track == 2 else (colons != 1))
    errors = rows.filter(bad).groupBy(*VERSION_KEY).agg(F.min(F.struct("line_no", "line", "block")).alias("first")).select(
        *VERSION_KEY, "first.*")
    firsts = errors.select(*VERSION_KEY, F.col("block").alias("bad_block"))
    kept = rows.join(firsts, VERSION_KEY, "left").filter(F.col("bad_block").isNull() | (F.col("block") < F.col("bad_block")))
    return kept.drop("bad_block"), errors.select("system", "doc_name", "submitted_at", "line_no", "line")


def entity_responses(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Track-2 answers: one row per attribute line of each entity block.

    ``ent_ord`` is the 0-based rank of the block in its file and ``attr_ord`` the
    0-based rank of the line in its block (the type line is rank 0).

    The block's first line names the type (``locorg`` counts as ``loc``); each later
    line splits at its first colon into a name and a fully normalised value.  From the
    first block with a line without a colon on, a file isn't loaded; the second table
    holds that line.
    """
    b, errors = _loaded_blocks(lines, 2)
    w = Window.partitionBy(*VERSION_KEY, "block")
    typed = b.withColumn(
        "type_line", F.first(F.when(F.col("in_block") == 0, F.col("text")), ignorenulls=True).over(w)
    )
    attrs = typed.filter(F.col("in_block") > 0).withColumn("colon", F.instr(F.col("text"), ":"))
    tag = F.btrim(F.lower(F.col("type_line")), F.lit(TYPE_LINE_STRIP))
    rows = attrs.select(
        "system",
        "doc_name",
        F.col("block").cast("int").alias("ent_ord"),
        F.when(tag == "locorg", F.lit("loc")).otherwise(tag).alias("tag"),
        F.col("in_block").cast("int").alias("attr_ord"),
        F.lower(F.trim(F.substring_index(F.col("text"), ":", 1))).alias("name"),
        full_normalize(F.expr("substr(text, colon + 1)")).alias("value"),
    )
    return rows, errors


def fact_responses(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Track-3 answers: one row per argument line of each fact block.

    ``fact_ord`` is the block rank and ``arg_ord`` the line rank in the block
    (the type line is rank 0), both 0-based.

    Every line after the type line must hold exactly one colon.  From the first block
    with another line on, a file isn't loaded; the second table holds that line.
    """
    b, errors = _loaded_blocks(lines, 3)
    w = Window.partitionBy(*VERSION_KEY, "block")
    typed = b.withColumn(
        "type_line", F.first(F.when(F.col("in_block") == 0, F.col("text")), ignorenulls=True).over(w)
    )
    args = typed.filter(F.col("in_block") > 0).withColumn("parts", F.split(F.col("text"), ":", -1))
    role = full_normalize(F.col("parts")[0])
    rows = args.select(
        "system",
        "doc_name",
        F.col("block").cast("int").alias("fact_ord"),
        F.lower(F.btrim(F.col("type_line"), F.lit(TYPE_LINE_STRIP))).alias("tag"),
        F.col("in_block").cast("int").alias("arg_ord"),
        F.when(role == "job", "position").otherwise(role).alias("role"),
        full_normalize(F.col("parts")[1]).alias("value"),
    )
    return rows, errors
