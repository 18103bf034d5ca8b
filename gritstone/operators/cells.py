"""Reads and writes of a long-format cell table.

A cell is ``(row_id, family, qualifier, visibility, ts, value)``; every put
is kept as a version together with its ``mutation_id`` and its position
within the mutation. Reads resolve versions in this order: visibility filter,
row and column selection, version resolution, then any value filter (a value
filter applied earlier would bring back superseded values).

The current version of a cell key ``(row_id, family, qualifier, visibility)``
is the one with the greatest ``ts``, then ``mutation_id``, then position. It
is found with ``max_by``, a partial (map-side) aggregate, so a hot row costs
one small record per task and key in the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gritstone.functions.labels import auth_set, is_visible, label_tokens
from gritstone.functions.parsing import strict_iso_date

CELL_KEY = ["row_id", "family", "qualifier", "visibility"]
CELL_COLUMNS = [*CELL_KEY, "ts", "value"]
EVENT_QUALIFIERS = ["loc", "dtg", "type", "atr", "src", "fat", "trt_lvl"]
VERSION_COLUMNS = ["mutation_id", "pos", *CELL_COLUMNS]

FUTURE_DATE = 1
BAD_DATE_FORMAT = 2
VIOLATION_TEXT = {
    FUTURE_DATE: "Date cannot be in future",
    BAD_DATE_FORMAT: "Date does not match simple date format yyyy-MM-dd",
}


MUTATION_COLUMNS = ["mutation_id", "row_id", "ts", "received_at", "updates"]


def arrival() -> Column:
    """Orders the copies of a mutation: by arrival, then row id, timestamp and content."""
    return F.struct("received_at", "row_id", "ts", F.xxhash64("updates").alias("content"))


def distinct_mutations(mutations: DataFrame) -> DataFrame:
    """One record per ``mutation_id``; a replayed mutation is applied once.

    When copies of an id differ, the first to arrive wins (then the least row
    id, timestamp and content), so the choice does not depend on partitioning.
    """
    record = F.struct(*[F.col(c) for c in MUTATION_COLUMNS])
    first = mutations.groupBy("mutation_id").agg(F.min_by(record, arrival()).alias("m"))
    return first.select(*[F.col("m")[c].alias(c) for c in MUTATION_COLUMNS])


def versions_of(mutations: DataFrame) -> DataFrame:
    """Every cell version carried by the mutations (NULL family, qualifier or value skipped)."""
    exploded = mutations.select(
        "mutation_id", "row_id", "ts", F.posexplode("updates").alias("pos", "u")
    )
    return exploded.filter(
        F.col("u.family").isNotNull() & F.col("u.qualifier").isNotNull() & F.col("u.value").isNotNull()
    ).select(
        "mutation_id", F.col("pos").cast("int").alias("pos"), "row_id",
        F.col("u.family").alias("family"), F.col("u.qualifier").alias("qualifier"),
        F.coalesce(F.col("u.visibility"), F.lit("")).alias("visibility"),
        "ts", F.col("u.value").alias("value"),
    )


def dedupe_versions(versions: DataFrame) -> DataFrame:
    """Drop versions stored twice (the same mutation written by two batches)."""
    return versions.dropDuplicates(["mutation_id", "pos"])


def current_cells(versions: DataFrame) -> DataFrame:
    """The newest version of every cell key."""
    newest = versions.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("ts", "value"), F.struct("ts", "mutation_id", "pos")).alias("v")
    )
    return newest.select(*CELL_KEY, F.col("v.ts").alias("ts"), F.col("v.value").alias("value"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per cell key its ``newest`` version: greatest ts, then mutation id, position and value. Can be applied to its own
    results again, together with those of other versions."""
    return versions.groupBy(*CELL_KEY).agg(F.max("newest").alias("newest"))


def select_columns(cells: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Cells whose (family, qualifier) is listed; exact and case-sensitive."""
    cond = F.lit(False)
    for family, qualifier in columns:
        cond = cond | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return cells.filter(cond)


def scan_row_range(cells: DataFrame, start: str, end: str) -> DataFrame:
    """Cells with ``start <= row_id <= end``, compared byte-wise."""
    return cells.filter((F.col("row_id") >= start) & (F.col("row_id") <= end))


def public_only(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("visibility") == "")


def labels_visible_to(cells: DataFrame, auths: Sequence[str]) -> DataFrame:
    """The distinct labels of ``cells`` that the token set ``auths`` satisfies."""
    arr = F.array(*[F.lit(a) for a in auths]).cast("array<string>")
    labels = cells.select("visibility").distinct()
    return labels.filter(is_visible(F.col("visibility"), arr))


def scan_visible(cells: DataFrame, auths: Sequence[str]) -> DataFrame:
    """Cells whose label ``auths`` satisfies.

    Labels are evaluated once per distinct label and the result is joined
    back; the label table is small and adaptive execution broadcasts it.
    """
    return cells.join(labels_visible_to(cells, auths), "visibility", "left_semi")


def user_label_visibility(cells: DataFrame, users: DataFrame, user_col: str = "user_name",
                          auths_col: str = "auths") -> DataFrame:
    """``(user_name, visibility)`` for every label of ``cells`` a user may see.

    A well-formed non-public label can only be satisfied by a user holding
    one of its tokens, so candidate pairs come from an equi-join of label
    tokens with user tokens; every user sees the public label. Each candidate
    pair is then evaluated against the user's full token set.
    """
    user_sets = users.select(F.col(user_col).alias("user_name"), auth_set(F.col(auths_col)).alias("auths"))
    labels = cells.select("visibility").distinct()
    label_tok = labels.filter(F.col("visibility") != "").select(
        "visibility", F.explode(label_tokens(F.col("visibility"))).alias("tok")
    )
    user_tok = user_sets.select("user_name", F.explode("auths").alias("tok"))
    candidates = label_tok.join(user_tok, "tok").select("user_name", "visibility").distinct()
    checked = candidates.join(user_sets, "user_name").filter(is_visible(F.col("visibility"), F.col("auths")))
    public_pairs = user_sets.select("user_name", F.lit("").alias("visibility"))
    return checked.select("user_name", "visibility").unionByName(public_pairs)


def sum_versions(versions: DataFrame) -> DataFrame:
    """Per row: the sum and number of versions whose value is an optional minus and digits."""
    counted = versions.filter(F.col("value").rlike(r"^-?[0-9]+\z")).withColumn(
        "_n", F.col("value").try_cast("long")
    ).filter(F.col("_n").isNotNull())
    return counted.groupBy("row_id").agg(
        F.sum("_n").cast("long").alias("total"), F.count(F.lit(1)).cast("long").alias("versions")
    )


def _as_of_date(as_of) -> Column:
    if isinstance(as_of, (dt.date, str)):
        return F.lit(str(as_of)).cast("date")
    return as_of


def date_violation_codes(updates: Column, as_of) -> Column:
    """Violation codes of each ``dtg`` update (any family): 2 unparseable, 1 future, NULL valid."""
    limit = _as_of_date(as_of)

    def code(u):
        d = strict_iso_date(u["value"])
        return F.when(d.isNull(), F.lit(BAD_DATE_FORMAT)).when(d > limit, F.lit(FUTURE_DATE))

    dtg = F.filter(updates, lambda u: u["qualifier"] == "dtg")
    return F.transform(dtg, code)


def violated_codes(updates: Column, as_of) -> Column:
    """The distinct violation codes of a mutation's updates, ascending."""
    return F.array_sort(F.array_distinct(F.filter(date_violation_codes(updates, as_of), lambda c: c.isNotNull())))


def check_date_constraint(mutations: DataFrame, as_of) -> DataFrame:
    """Per distinct mutation: ``accepted`` and the distinct violated ``codes`` ascending."""
    codes = violated_codes(F.col("updates"), as_of)
    return distinct_mutations(mutations).select(
        "mutation_id", "row_id",
        (F.size(codes) == 0).alias("accepted"),
        F.array_join(F.transform(codes, lambda c: c.cast("string")), ",").alias("codes"),
        "ts", "received_at", "updates",
    )


def violation_summary(mutations: DataFrame, as_of) -> DataFrame:
    """Violating dtg updates and mutations per code; both codes always reported."""
    codes = date_violation_codes(F.col("updates"), as_of)
    per_mutation = distinct_mutations(mutations).select(
        F.size(F.filter(codes, lambda c: c == FUTURE_DATE)).alias("n1"),
        F.size(F.filter(codes, lambda c: c == BAD_DATE_FORMAT)).alias("n2"),
    )
    totals = per_mutation.agg(
        F.sum("n1").alias("v1"), F.count_if(F.col("n1") > 0).alias("m1"),
        F.sum("n2").alias("v2"), F.count_if(F.col("n2") > 0).alias("m2"),
    )
    rows = F.array(
        F.struct(F.lit(FUTURE_DATE).alias("code"), F.lit(VIOLATION_TEXT[FUTURE_DATE]).alias("description"),
                 F.col("v1").alias("violations"), F.col("m1").alias("mutations")),
        F.struct(F.lit(BAD_DATE_FORMAT).alias("code"), F.lit(VIOLATION_TEXT[BAD_DATE_FORMAT]).alias("description"),
                 F.col("v2").alias("violations"), F.col("m2").alias("mutations")),
    )
    return totals.select(F.inline(rows)).select(
        F.col("code").cast("int"), "description",
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
        F.coalesce("mutations", F.lit(0)).cast("long").alias("mutations"),
    )


def value_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("n"))


def regex_rows(cells: DataFrame, pattern: str) -> DataFrame:
    """Row ids whose value matches ``pattern`` in full, with the number of such rows."""
    anchored = r"\A(?:" + pattern + r")\z"
    rows = cells.filter(F.col("value").rlike(anchored)).select("row_id").distinct()
    total = rows.count()
    return rows.select("row_id", F.lit(total).cast("long").alias("total_rows"))


def value_history(versions: DataFrame, slice_ms: int = 86_400_000) -> DataFrame:
    """Per cell and distinct ``ts`` the value that held from then on, and until when (NULL: still current).

    Of versions with one ``ts`` the greatest mutation id, position and value holds. The next ``ts`` is looked up within
    slices of time, then over a cell's slices, so that a cell with very many versions is spread over tasks.
    """
    held = versions.groupBy(*CELL_KEY, "ts").agg(F.max(F.struct("mutation_id", "pos", "value"))["value"].alias("value"))
    held = held.withColumn("slice", F.floor(F.col("ts") / slice_ms))
    slices = held.groupBy(*CELL_KEY, "slice").agg(F.min("ts").alias("first")).select(
        *CELL_KEY, "slice", F.lead("first").over(Window.partitionBy(*CELL_KEY).orderBy("slice")).alias("after")
    )
    following = F.lead("ts").over(Window.partitionBy(*CELL_KEY, "slice").orderBy("ts"))
    return held.withColumn("following", following).join(slices, [*CELL_KEY, "slice"]).select(
        *CELL_KEY, F.col("ts").alias("valid_from"), F.coalesce("following", "after").alias("valid_to"), "value"
    )


def event_records(versions: DataFrame, family: str = "cf") -> DataFrame:
    """One typed record per row id from its current public event cells; what cannot be read as its type is NULL.

    A single partial aggregate: each task sends at most one version per row and column.
    """
    version = F.struct("ts", "mutation_id", "pos", "value")
    rows = (
        public_only(versions).where((F.col("family") == family) & F.col("qualifier").isin(EVENT_QUALIFIERS)).groupBy("row_id")
        .agg(F.max("ts").alias("updated_ts"), *[F.max(F.when(F.col("qualifier") == q, version))["value"].alias(q) for q in EVENT_QUALIFIERS])
    )
    return rows.withColumns({
        "dtg": strict_iso_date(F.col("dtg")),
        "fat": F.when(F.col("fat").rlike(r"^-?[0-9]+\z"), F.col("fat").try_cast("long")),
    }).select("row_id", *EVENT_QUALIFIERS, "updated_ts")
