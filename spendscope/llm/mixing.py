"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of copies in the mix. The rates
stay as close to 1 as the targets allow, in relative entropy with every token
counting alike, so documents of a source keep their distribution of lengths. The
solution has the form ``rate = min(most, exp(sum of one tilt per grouping))``. The
tilts solve a convex dual problem with one token constraint per group, here by
Newton steps on one grouping after the other. A step needs only the tokens of each
combination of groups, which Spark adds up once; documents are not read again.

Rates are then rounded into whole copies: within each combination, documents are
lined up by size and the running sum of their rates is rounded. Neighbours have
nearly the same size, so an upward rounding is made good by the next downward one. What
very long documents still leave open is closed by rounding some others the other way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.frames import attach, column
from spendscope.session import stored
from spendscope.operators.ranking import ordered_positions

WORD = r"[^\x20\x09-\x0D]+"
# Documents of one size class (a power of two) that may be rounded the other way to meet a target.
CANDIDATES = 64
# Starting points tried for the running sum of rates.
STARTS = 16
MAX_SWEEPS, TOLERANCE = 60, 1e-9


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, group: str, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Share all tokens among the groups by weight: ``group``, ``group_size`` and ``target``.

    ``sizes`` has the columns ``group`` and ``size``. Groups take the ``weights`` in turn, in
    code point order with NULL last. No target exceeds ``most`` times the tokens of its group;
    what lies above is shared among the others by weight, until no target is above its limit.
    """
    totals = sizes.groupBy(group).agg(F.sum("size").cast("long").alias("group_size"))
    ranked = ordered_positions(totals, [F.col(group).asc_nulls_last()])
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(ranked.select(group, "group_size", F.get(turns, ((F.col("position") - 1) % len(weights)).cast("int")).alias("_weight")))
    level, before = 0.0, None
    while level != before:
        # One aggregate row: the tokens left for the groups under their limit, and their weights.
        free = F.lit(before is None) | (F.col("group_size") * most > F.col("_weight") * level)
        left, weight = ranked.agg(
            F.sum("group_size") - most * F.coalesce(F.sum(F.when(~free, F.col("group_size"))), F.lit(0)),
            F.sum(F.when(free, F.col("_weight"))),
        ).first()
        before, level = level, (left / weight if weight else level)
    return ranked.select(group, "group_size", F.least(F.col("_weight") * level, F.col("group_size") * most).alias("target"))


def document_rates(sizes: DataFrame, targets: dict[str, DataFrame], most: float = 3.0) -> DataFrame:
    """The rate of every combination of groups: the grouping columns, ``_tokens`` and ``rate``.

    ``targets`` maps each grouping column to its table of ``target`` tokens per group; a group
    without a target is left out of the mix. Several groupings, such as source and language,
    are met together when the limit ``most`` allows it, and as nearly as it allows otherwise.
    """
    names = list(targets)
    cells = stored(sizes.groupBy(*names).agg(F.sum("size").cast("long").alias("_tokens")).withColumn("_tilt", F.lit(0.0)))
    worst = math.inf
    for _ in range(MAX_SWEEPS):
        if worst <= TOLERANCE:
            break
        misses = []
        for name in names:
            rate = F.exp("_tilt")
            now = cells.groupBy(name).agg(
                F.sum(F.col("_tokens") * F.least(rate, F.lit(most))).alias("_now"),
                F.sum(F.when(rate < most, F.col("_tokens") * rate)).alias("_slope"),
                F.max("_tilt").alias("_top"),
            )
            now = attach(now, targets[name].select(name, "target"), [name], "left")
            miss = F.log(F.try_divide("target", "_now"))
            # Newton's step for log(tokens taken) = log(target). Where every rate is at its limit
            # the slope is zero, so the tilts first come back to the limit.
            step = F.coalesce(miss * F.try_divide("_now", "_slope"), F.when(miss < 0, miss + math.log(most) - F.col("_top")), F.lit(0.0))
            steps = stored(now.select(name, miss.alias("_miss"), F.when(F.coalesce("target", F.lit(0.0)) > 0, step).otherwise(-math.inf).alias("_step")))
            misses.append(steps.agg(F.max(F.abs("_miss"))).first()[0] or 0.0)
            moved = attach(cells, steps, [name])
            cells = stored(moved.select(*names, "_tokens", (F.col("_tilt") + F.col("_step")).alias("_tilt")))
        worst = max(misses)
    return cells.select(*names, "_tokens", F.round(F.least(F.exp("_tilt"), F.lit(most)), 12).alias("rate"))


def add_copies(sizes: DataFrame, targets: dict[str, DataFrame], doc_id: str = "doc_id", most: float = 3.0) -> DataFrame:
    """Add ``rate`` and ``copies``, the whole number of times that a document enters the mix.

    ``sizes`` is a narrow table: ``doc_id``, ``size`` and the grouping columns. No document
    has more than ``most`` copies, rounded up. Empty documents get copies too but no words.
    The result depends on the rows alone, so another run gives the same copies. Equal rows
    may differ in copies, in whichever order they come.
    """
    names = list(targets)
    rates = document_rates(sizes, targets, most)
    order = [*[F.col(n).asc_nulls_last() for n in names], F.col("size"), F.col(doc_id)]
    lined = ordered_positions(sizes, order, out="_position")
    begins = lined.groupBy(*names).agg((F.min("_position") - 1).alias("_begin"))
    lined = attach(lined, attach(rates, begins, names), names).withColumn("_place", F.col("_position") - F.col("_begin"))

    def copies(start: Column) -> Column:
        return (F.floor(F.col("_place") * F.col("rate") + start) - F.floor((F.col("_place") - 1) * F.col("rate") + start)).cast("long")

    # Where the running sum starts is free: take what comes nearest to the target.
    tried = lined.groupBy(*names).agg(
        *[F.sum(F.col("size") * copies(F.lit(k / STARTS))).alias(f"_taken{k}") for k in range(STARTS)],
        F.first(F.col("_tokens") * F.col("rate")).alias("_wanted"),
    )
    gaps = [F.round(F.col("_wanted") - F.col(f"_taken{k}")).cast("long") for k in range(STARTS)]
    best = F.array_min(F.array(*[F.struct(F.abs(gap).alias("off"), F.lit(k / STARTS).alias("start"), gap.alias("gap")) for k, gap in enumerate(gaps)]))
    starts = tried.select(*names, best["start"].alias("_start"), best["gap"].alias("_missing"))
    near = attach(lined, starts, names).withColumn("copies", copies(F.col("_start")))
    turned = _turned(near.where("size > 0 and copies <> rate"), names)
    fixed = near.join(turned, "_position", "left").withColumn("copies", F.col("copies") + F.coalesce("_turn", F.lit(0)))
    return fixed.select(*sizes.columns, "rate", "copies")


def _turned(rounded: DataFrame, names: list[str]) -> DataFrame:
    """Documents to round the other way so that the words missing from their groups come in: ``_position``, ``_turn``.

    A few very long documents can leave a gap that equals many short ones. Candidates are
    documents whose rate was rounded away from what is missing, a bounded number of each
    size class; the longest that still fit are turned first.
    """
    short = F.col("_missing") > 0
    able = rounded.where((short & (F.col("copies") < F.col("rate"))) | (~short & (F.col("copies") > F.col("rate"))))
    classes = Window.partitionBy(*names, F.floor(F.log2("size"))).orderBy("_position")
    able = able.withColumn("_nth", F.row_number().over(classes)).where(F.col("_nth") <= CANDIDATES)
    groups = able.groupBy(*names).agg(
        F.sort_array(F.collect_list(F.struct("size", "_position")), asc=False).alias("_able"), F.first("_missing").alias("_missing")
    )
    start = F.struct(F.abs("_missing").alias("left"), F.array().cast("array<long>").alias("chosen"))

    def take(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - doc["size"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["chosen"], doc["_position"])).otherwise(state["chosen"]).alias("chosen"),
        )

    taken = groups.withColumn("_state", F.aggregate("_able", start, take))
    left, chosen = F.col("_state.left"), F.col("_state.chosen")
    # One more document, too long by less than what is still missing, comes nearer than none.
    others = F.filter("_able", lambda doc: ~F.array_contains(chosen, doc["_position"]))
    nearest = F.array_min(F.transform(others, lambda doc: F.struct(F.abs(left - doc["size"]).alias("off"), doc["_position"])))
    chosen = F.when(nearest["off"] < left, F.array_append(chosen, nearest["_position"])).otherwise(chosen)
    return taken.select(F.explode(chosen).alias("_position"), F.signum("_missing").cast("long").alias("_turn"))


def repeat_documents(docs: DataFrame, copies: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mix itself: every document as often as ``copies`` says, with the columns of ``docs``."""
    taken = copies.where("copies > 0").select(column(doc_id), F.sequence(F.lit(1), F.col("copies")).alias("_copies"))
    return docs.join(taken, doc_id).withColumn("_copy", F.explode("_copies")).select(*[column(c) for c in docs.columns])


def mix_by_weight(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, doc_id: str = "doc_id", group: str = "source", text: str = "text") -> DataFrame:
    """How often each document enters a mix that gives every source its weight.

    One row per document: ``doc_id``, ``group``, ``size`` (its words), ``group_size``,
    ``target`` (its source's), ``rate`` and ``copies``. NULL is a source of its own. A
    NULL text has size 0. An empty table gives no rows. Other columns are ignored.
    """
    sizes = stored(docs.select(column(doc_id).alias("doc_id"), column(group).alias("group"), word_count(column(text)).alias("size")))
    targets = weighted_targets(sizes, "group", weights, most)
    mixed = add_copies(sizes, {"group": targets}, most=most)
    return attach(mixed, targets, ["group"]).select("doc_id", "group", "size", "group_size", "target", "rate", "copies")
