"""Point-in-range joins for IPv4 rules, planned as hash joins.

A bare ``start <= key AND key <= end`` join plans as a nested-loop join. Here
every range is cut at bucket borders (``number >> shift``) and each fact goes
to the single bucket of its key, so the join is an equi-join on the bucket
with the range test as a residual condition.

Overlapping rules are resolved on the small rule side first:
:func:`resolve_rule_intervals` turns the rules into disjoint intervals, each
owned by the rule that wins there (greatest start, then lowest rule number).
A fact then matches at most one interval, so the big fact table is joined
once, never grouped per row to pick a winner, and never shuffled when the
interval table is small enough to broadcast.

Dense buckets (many small ranges in one 2^shift block) are cut into
sub-buckets, and dense sub-buckets into single addresses, so a fact's
residual range test meets at most a fixed number of candidates however
dense the rules are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesight.operators.ranking import number_rows
from linesight.operators.sizing import broadcast_if_small
from linesight.session import materialize

UNKNOWN = "未知"
ADDRESS_BITS = 32
IPV4_MAX = (1 << ADDRESS_BITS) - 1
_WIDE_BITS = 61  # block arithmetic on larger numbers would overflow 64 bits
DEFAULT_SHIFT = 16
# A bucket holding more intervals than this is cut into finer sub-buckets.
DEFAULT_BUCKET_TARGET = 64
# Interval rows above this count are joined with a shuffle instead of a broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _bucket_range(start: Column, end: Column, shift: int, domain_max: int) -> Column:
    """Buckets a closed range touches inside [0, domain_max]; empty outside it."""
    lo = F.greatest(start, F.lit(0))
    hi = F.least(end, F.lit(domain_max))
    return F.when(lo <= hi, F.sequence(F.shiftright(lo, shift), F.shiftright(hi, shift))).otherwise(
        F.array().cast("array<bigint>")
    )


def explode_buckets(ranges: DataFrame, start: str, end: str, shift: int = DEFAULT_SHIFT,
                    domain_max: int = IPV4_MAX) -> DataFrame:
    """One row per (range, bucket) it touches, in column ``_bucket``.

    A range adds at most ``width >> shift`` + 1 rows, and disjoint ranges over
    the 32-bit space add at most 2^(32 - shift) rows in total.
    """
    return ranges.withColumn(
        "_bucket", F.explode(_bucket_range(F.col(start), F.col(end), shift, domain_max))
    )


def _shr(value: str, bits: str) -> Column:
    return F.expr(f"shiftright({value}, {bits})")


def aligned_blocks(ranges: DataFrame, start: str, end: str, domain_max: int = IPV4_MAX,
                   bits: int = ADDRESS_BITS) -> DataFrame:
    """The aligned blocks that exactly tile each range, as (``_level``, ``_prefix``) rows.

    A level-L block holds the 2^L addresses whose number >> L equals its
    prefix. The fewest such blocks that tile [start, end] (clipped to the
    domain) take at most two per level, so a range adds at most
    2 * (bits + 1) rows, and every address of the range lies in exactly one
    of its blocks. Each address lies in one block per level, so "which
    ranges hold this address" becomes an equi-join on (level, prefix).
    """
    clipped = ranges.withColumn("_s", F.greatest(F.col(start), F.lit(0))).withColumn(
        "_e", F.least(F.col(end), F.lit(domain_max))
    ).where(F.col("_s") <= F.col("_e"))
    levels = clipped.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    # Blocks of a level inside the range run from first_L to last_L.
    first = _shr("_s + shiftleft(1L, _level) - 1", "_level")
    last = _shr("_e + 1", "_level") - 1
    parent_first = _shr("_s + shiftleft(1L, _level + 1) - 1", "_level + 1")
    parent_last = _shr("_e + 1", "_level + 1") - 1
    candidates = levels.select(
        "*", first.alias("_first"), last.alias("_last"),
        parent_first.alias("_pfirst"), parent_last.alias("_plast"),
    ).withColumn("_prefix", F.explode(F.array_distinct(F.array("_first", "_last"))))
    parent = F.shiftright("_prefix", 1)
    # A block belongs to the tiling when it lies inside the range and its parent does not.
    kept = candidates.where(
        (F.col("_first") <= F.col("_last"))
        & ~((F.col("_pfirst") <= parent) & (parent <= F.col("_plast")))
    )
    return kept.drop("_s", "_e", "_first", "_last", "_pfirst", "_plast")


def _holding_rules(rules: DataFrame, shift: int, domain_max: int, best: Column | None = None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """(lo, hi, bucket) elementary intervals joined with every rule that holds them.

    Boundaries are every rule start, every rule end + 1 and the first address
    of every bucket a rule touches. Each boundary opens an elementary
    interval running to the next boundary of its bucket, so no interval
    crosses a bucket border and each carries its single ``bucket``. All
    addresses of an elementary interval are held by the same rules, so the
    rules holding its first address hold all of it. Those are found through
    :func:`aligned_blocks`: an equi-join that forms only the (interval, rule)
    pairs that really hold, never every pair sharing a bucket. With ``best``,
    an aggregate over rules, each block keeps only its result as ``w``, for each value of ``by``,
    so an interval meets at most one row per block level and value.
    """
    usable = rules.select("rule_no", "start_num", "end_num", "province", "city").where(
        (F.col("start_num") <= domain_max) & (F.col("end_num") >= 0) & (F.col("start_num") <= F.col("end_num"))
    )
    rule_buckets = explode_buckets(usable, "start_num", "end_num", shift, domain_max)
    points = (
        usable.select(F.col("start_num").alias("lo"))
        .union(usable.select((F.col("end_num") + 1).alias("lo")))
        .union(rule_buckets.select(F.shiftleft("_bucket", shift).alias("lo")))
        .where((F.col("lo") >= 0) & (F.col("lo") <= domain_max))
        .distinct()
        .withColumn("bucket", F.shiftright("lo", shift))
    )
    # An interval reaches to the next boundary or the end of the bucket.
    following = F.lead("lo").over(Window.partitionBy("bucket").orderBy("lo"))
    bucket_end = F.shiftleft(F.col("bucket") + 1, shift)
    intervals = points.withColumn("hi", F.coalesce(following, bucket_end) - 1)
    starts = intervals.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS)))).withColumn(
        "_prefix", _shr("lo", "_level")
    )
    blocks = aligned_blocks(usable, "start_num", "end_num", domain_max)
    if best is not None:
        blocks = blocks.groupBy("_level", "_prefix", *by).agg(best.alias("w"))
    return starts.join(blocks, ["_level", "_prefix"])


def resolve_rule_intervals(rules: DataFrame, shift: int = DEFAULT_SHIFT,
                           domain_max: int = IPV4_MAX) -> DataFrame:
    """Disjoint (lo, hi, bucket, rule_no, province, city) intervals of the winning rule.

    The winner of an interval is the holding rule with the greatest
    start_num, then the lowest rule_no. Intervals held by no rule are left
    out. The work is proportional to the rule table, never to the facts.
    """
    best = F.min(F.struct(
        (-F.col("start_num")).alias("neg_start"), "rule_no", "province", "city",
    ))
    held = _holding_rules(rules, shift, domain_max, best)
    winners = held.groupBy("lo", "hi", "bucket").agg(F.min("w").alias("w"))
    return winners.select("lo", "hi", "bucket", "w.rule_no", "w.province", "w.city")


def holder_intervals(rules: DataFrame, shift: int = DEFAULT_SHIFT, domain_max: int = IPV4_MAX) -> DataFrame:
    """(lo, hi, bucket, rule_no, province, city): one row per disjoint interval and holding rule.

    Repeated and overlapping rules each give their own row; intervals held
    by no rule are left out.
    """
    return _holding_rules(rules, shift, domain_max).select("lo", "hi", "bucket", "rule_no", "province", "city")


def interval_bound(rule_count: int, shift: int, target: int = DEFAULT_BUCKET_TARGET) -> int:
    """Most lookup rows :func:`lookup_table` can return for ``rule_count`` rules.

    Every interval opens at a boundary, and the boundaries are the rule
    starts, the rule ends + 1 and the first addresses of the at most
    2^(32 - shift) buckets. A bucket is cut only when it holds more than
    ``target`` intervals, and its cut adds at most 2^(shift - shift // 2)
    pieces; a sub-bucket is cut to single addresses only when it holds more
    than ``target`` pieces, and then holds at most 2^(shift // 2) rows.
    """
    mid = shift // 2
    intervals = 2 * rule_count + (1 << (ADDRESS_BITS - shift))
    return intervals + intervals * ((1 << (shift - mid)) + (1 << mid)) // target + 1


def _cut(intervals: DataFrame, bits: int) -> DataFrame:
    """Each (lo, hi) interval cut at the borders of 2^bits-address blocks, keyed by block."""
    pieces = intervals.withColumn("_key", F.explode(F.sequence(
        F.shiftright("lo", bits), F.shiftright("hi", bits)
    )))
    return pieces.withColumn("lo", F.greatest("lo", F.shiftleft("_key", bits))).withColumn(
        "hi", F.least("hi", F.shiftleft(F.col("_key") + 1, bits) - 1)
    ).withColumn("_shift", F.lit(bits))


def _dense(df: DataFrame, key: str, target: int) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target).select(key)


def lookup_table(intervals: DataFrame, shift: int = DEFAULT_SHIFT,
                 target: int = DEFAULT_BUCKET_TARGET) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Key the disjoint intervals for an equi-join, at most ``target`` per key.

    Keys are (``_shift``, ``_key`` = number >> ``_shift``) at three levels:
    a bucket with at most ``target`` intervals keeps (shift, bucket); a
    denser bucket is cut at 2^(shift // 2)-address borders; a piece of such
    a sub-bucket holding more than ``target`` pieces is cut to single
    addresses (shift 0, one row per key). Returns the table, the dense
    buckets (at most 2^(32 - shift) rows) and the dense sub-buckets (fewer
    than one per ``target`` table rows).
    """
    mid = shift // 2
    payload = [c for c in intervals.columns if c not in ("lo", "hi", "bucket")]
    dense_buckets = _dense(intervals, "bucket", target)
    marked = intervals.join(F.broadcast(dense_buckets.withColumn("_d", F.lit(True))), "bucket", "left")
    coarse = marked.where(F.col("_d").isNull()).select(
        F.lit(shift).alias("_shift"), F.col("bucket").alias("_key"), "lo", "hi", *payload
    )
    middle = _cut(marked.where(F.col("_d")).drop("_d", "bucket"), mid)
    dense_subs = _dense(middle, "_key", target)
    sub_marked = middle.join(dense_subs.withColumn("_d", F.lit(True)), "_key", "left")
    kept = sub_marked.where(F.col("_d").isNull()).drop("_d")
    single = _cut(sub_marked.where(F.col("_d")).drop("_d", "_key"), 0)
    columns = ["_shift", "_key", "lo", "hi", *payload]
    table = coarse.unionByName(kept.select(*columns)).unionByName(single.select(*columns))
    return table, dense_buckets, dense_subs.select(F.col("_key").alias("sub_bucket"))


def _lookup_tables(intervals: DataFrame, rules: DataFrame, shift: int, broadcast_rows: int | None,
                   store: bool, target: int, bounded: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The keyed interval table and both dense-key lists, broadcast when they fit.

    When the bound from the rule count applies (``bounded``), fits
    ``broadcast_rows`` and ``store`` is off, the keyed plans go straight into
    the broadcasts, inside the join's own broadcast stages. Otherwise the
    intervals are written once to the checkpoint folder, which cuts the
    rule-side lineage, and the keyed tables are counted before a broadcast.
    Streaming queries (``store``) also write the keyed tables: the static
    side of a stream join is re-read every micro-batch, and then reads only
    stored rows.

    Intervals and keyed tables are persisted, so the broadcasts and any later
    lookup over the same rule plan in this session read one resolution
    (Spark's cache manager matches equal plans). They are pure functions of
    the rules, so blocks lost with an executor recompute identically.
    """
    intervals = intervals.persist(StorageLevel.MEMORY_AND_DISK)
    direct = bounded and not store and broadcast_rows is not None
    if direct and interval_bound(rules.count(), shift, target) <= broadcast_rows:
        keyed = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in lookup_table(intervals, shift, target)]
        return tuple(F.broadcast(df) for df in keyed)
    keyed = lookup_table(materialize(intervals), shift, target)
    if store:
        table, buckets, subs = (materialize(df) for df in keyed)
    else:
        table, buckets, subs = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in keyed)
    return (broadcast_if_small(table, broadcast_rows), F.broadcast(buckets),
            broadcast_if_small(subs, broadcast_rows))


def _keyed_join(facts: DataFrame, intervals: DataFrame, rules: DataFrame, key: str, how: str, shift: int,
                broadcast_rows: int | None, store: bool, target: int, bounded: bool = True) -> DataFrame:
    """Facts joined with the disjoint interval holding ``key``, plus its payload columns.

    Each fact probes the dense-bucket and dense-sub-bucket lists (hash
    lookups on unique keys, left out when a list is empty) to learn its key
    level, then meets at most ``target`` intervals in a hash join, with the
    bounds as the residual test.
    """
    table, buckets, subs = _lookup_tables(intervals, rules, shift, broadcast_rows, store, target, bounded)
    mid = shift // 2
    table = table.withColumnsRenamed({"_shift": "_rs", "_key": "_rk", "lo": "_lo", "hi": "_hi"})
    k = F.col(key)
    # The dense lists are small and already cached or stored; when the rules
    # are sparse they are empty and the plan needs no probe joins at all.
    level = F.lit(shift)
    keyed = facts
    if not buckets.isEmpty():
        keyed = keyed.withColumn("_fb", F.shiftright(k, shift)).join(
            buckets.select(F.col("bucket").alias("_fb"), F.lit(True).alias("_db")), "_fb", "left"
        )
        level = F.when(F.col("_db"), F.lit(mid)).otherwise(level)
        if not subs.isEmpty():
            keyed = keyed.withColumn("_fm", F.shiftright(k, mid)).join(
                subs.select(F.col("sub_bucket").alias("_fm"), F.lit(True).alias("_dm")), "_fm", "left"
            )
            level = F.when(F.col("_dm"), F.lit(0)).otherwise(level)
    keyed = keyed.withColumn("_fs", level).withColumn("_fv", k).withColumn("_fk", _shr("_fv", "_fs"))
    joined = keyed.join(
        table,
        (F.col("_fs") == F.col("_rs")) & (F.col("_fk") == F.col("_rk"))
        & (F.col("_lo") <= k) & (k <= F.col("_hi")),
        how,
    )
    return joined.drop("_fb", "_fm", "_db", "_dm", "_fs", "_fv", "_fk", "_rs", "_rk", "_lo", "_hi")


def range_lookup(facts: DataFrame, rules: DataFrame, key: str = "ip_num", on_miss: str = "label",
                 shift: int = DEFAULT_SHIFT, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                 unknown: str = UNKNOWN, store_intervals: bool = False,
                 bucket_target: int = DEFAULT_BUCKET_TARGET) -> DataFrame:
    """Add rule_no, province and city of the rule holding ``key`` to every fact.

    Bounds are inclusive. Where several rules hold a key, the one with the
    greatest start_num wins, then the lowest rule_no; rule order in the input
    does not matter. ``on_miss`` decides what happens to facts with a NULL key
    or a key no rule holds: 'label' keeps them with rule_no NULL and province
    and city ``unknown``; 'drop' removes them; 'error' fails the job.
    ``store_intervals`` writes the resolved rule intervals once before the
    join, for plans that read them many times (streams).
    """
    if on_miss not in ("label", "drop", "error"):
        raise ValueError(f"on_miss must be 'label', 'drop' or 'error', not {on_miss!r}")
    how = "inner" if on_miss == "drop" else "left"
    out = _keyed_join(facts, resolve_rule_intervals(rules, shift), rules, key, how, shift, broadcast_rows,
                      store_intervals, bucket_target)
    k = F.col(key)
    if on_miss == "label":
        missed = F.col("rule_no").isNull()
        out = out.withColumn("province", F.when(missed, F.lit(unknown)).otherwise(F.col("province")))
        out = out.withColumn("city", F.when(missed, F.lit(unknown)).otherwise(F.col("city")))
    elif on_miss == "error":
        out = out.withColumn(
            "rule_no",
            F.when(F.col("rule_no").isNull(), F.raise_error(F.concat(
                F.lit("no IP rule holds "), F.coalesce(k.cast("string"), F.lit("NULL"))
            ))).otherwise(F.col("rule_no")).cast("bigint"),
        )
    return out


def range_join_strict(facts: DataFrame, rules: DataFrame, key: str = "ip_num",
                      shift: int = DEFAULT_SHIFT,
                      broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                      bucket_target: int = DEFAULT_BUCKET_TARGET) -> DataFrame:
    """Inner join of facts with every rule where start_num < key < end_num.

    Strict at both ends: endpoints, gaps and NULL keys add nothing, and a key
    inside several overlapping or repeated rules yields one row per rule.
    Each rule is narrowed to its inside [start_num + 1, end_num - 1], and the
    insides are resolved into disjoint intervals with one row per holding
    rule, so a fact meets a bounded number of intervals and every match is
    an output row. The interval rows are counted before the broadcast,
    since overlaps can multiply them beyond any bound from the rule count.
    """
    inside = _inside(rules)
    return _keyed_join(facts, holder_intervals(inside, shift), inside, key, "inner", shift, broadcast_rows,
                       False, bucket_target, bounded=False)


def count_strict_matches(facts: DataFrame, rules: DataFrame, key: str = "ip_num",
                         shift: int = DEFAULT_SHIFT,
                         broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                         bucket_target: int = DEFAULT_BUCKET_TARGET) -> DataFrame:
    """Facts with each province that holds them strictly, and by how many rules (``n_rules``).

    The sums equal the row counts of :func:`range_join_strict`, but a fact
    yields one row per province, however many of its rules overlap. Rules are
    counted per block first, so overlaps do not multiply the rows of the join either.
    """
    inside = _inside(rules)
    held = _holding_rules(inside, shift, IPV4_MAX, F.count(F.lit(1)), by=("province",)).groupBy(
        "lo", "hi", "bucket", "province").agg(F.sum("w").alias("n_rules"))
    return _keyed_join(facts, held, inside, key, "inner", shift, broadcast_rows, False, bucket_target, bounded=False)


def place_ranges(rules: DataFrame) -> DataFrame:
    """The longest ranges of consecutive addresses with one place: (start_num, end_num, province, city).

    Every address that a rule holds lies in exactly one range, with the place
    that :func:`range_lookup` gives it. The disjoint intervals of the winning rules
    are joined with their neighbours to find where a range begins and where one ends. As ranges are
    disjoint, the first beginning belongs to the first end and so on. Both
    are numbered in a distributed sort, so a range may cross any number of tasks, and no place is a hot key.
    """
    pieces = materialize(resolve_rule_intervals(rules).select("lo", "hi", "province", "city"))
    begins = pieces.join(pieces.select((F.col("hi") + 1).alias("lo"), "province", "city"), ["lo", "province", "city"], "left_anti")
    ends = pieces.join(pieces.select((F.col("lo") - 1).alias("hi"), "province", "city"), ["hi", "province", "city"], "left_anti")
    begins = number_rows(begins.select(F.col("lo").alias("start_num"), "province", "city"), [F.col("start_num")])
    ends = number_rows(ends.select(F.col("hi").alias("end_num")), [F.col("end_num")])
    return begins.join(ends, "position").select("start_num", "end_num", "province", "city")


def _inside(rules: DataFrame) -> DataFrame:
    """Rules without their first and last address."""
    return rules.select(
        "rule_no", (F.col("start_num") + 1).alias("start_num"), (F.col("end_num") - 1).alias("end_num"),
        "province", "city",
    )


def rule_overlaps(rules: DataFrame) -> DataFrame:
    """Pairs of different rules whose closed ranges share at least one address.

    Two ranges overlap exactly when the later start lies inside the other
    range, so each rule's start is looked up, as a point, in the aligned
    blocks of the others (:func:`aligned_blocks`): an equi-join that forms
    only the pairs that overlap, however many rules share a bucket. Equal
    starts are counted once, from the rule with the lower number. Rules that
    only touch (end + 1 = start) do not overlap. Output: (first_rule,
    second_rule, overlap_start, overlap_end), first_rule being the smaller
    rule_no. Numbers above the IPv4 space, up to 2^61 - 1, take part too; only
    tables that hold some pay for the additional block levels.
    """
    beyond = not rules.where(F.col("end_num") > IPV4_MAX).isEmpty()
    bits = _WIDE_BITS if beyond else ADDRESS_BITS
    domain_max = (1 << bits) - 1
    blocks = aligned_blocks(rules, "start_num", "end_num", domain_max, bits).select(
        "_level", "_prefix", F.col("rule_no").alias("a_rule"),
        F.col("start_num").alias("a_start"), F.col("end_num").alias("a_end"),
    )
    starts = rules.where((F.col("start_num") >= 0) & (F.col("start_num") <= domain_max)).select(
        F.col("rule_no").alias("b_rule"), F.col("start_num").alias("b_start"), F.col("end_num").alias("b_end"),
    ).withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "_prefix", _shr("b_start", "_level")
    )
    later_start = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_rule") < F.col("b_rule"))
    )
    pairs = starts.join(blocks, ["_level", "_prefix"]).where((F.col("a_rule") != F.col("b_rule")) & later_start)
    return pairs.select(
        F.least("a_rule", "b_rule").alias("first_rule"),
        F.greatest("a_rule", "b_rule").alias("second_rule"),
        F.col("b_start").alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"),
    )
