"""Mixing sources to target weights, in Spark expressions.

The words of each source form one long stream, cut into blocks of fixed
length. Every slot of an output shard draws its source, so a shard's counts
are multinomial; draws beyond a source's quota pass to sources below theirs,
so the totals come out as planned. A source's slots run through pseudorandom
permutations of its block indexes, one per pass over the source, and blocks
and slots are joined by index. No block is taken twice before all were once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkgraph.llm.columns import any_columns
from inkgraph.llm.ranking import running_totals
from inkgraph.runtime import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and how often a source may be used at most.
SHARE, MOST_PASSES = 1.5, 2
BLOCK_WORDS = 64
#: The mix has as many output shards as slots fill, up to this many; then the shards grow.
SHARD_SLOTS, MOST_SHARDS = 4096, 4096
#: Cells of the table that turns a uniform draw into a source.
CELLS = 1 << 16
#: Primes as multipliers of index permutations; one that does not divide the length is coprime to it.
PRIMES = (2654435761, 2246822519, 3266489917, 668265263, 374761393)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``sid`` (rank by code point, null last), ``source_size`` and ``target`` words.

    The mix holds ``SHARE`` of all words, dealt by weight. No source gives more than ``MOST_PASSES``
    times its size; the excess goes to the others by weight. Equivalently each target is the lesser of
    that limit and one common level times the weight, which the running sums below find.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everyone = Window.partitionBy(F.lit(0))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = total.withColumn("sid", F.row_number().over(
        everyone.orderBy(F.col("source").asc_nulls_last())).cast("int") - 1)
    ranked = ranked.withColumns({
        "w": F.element_at(weights, F.pmod("sid", F.lit(len(WEIGHTS))).cast("int") + 1),
        "limit": F.col("source_size") * float(MOST_PASSES)})
    by_level = everyone.orderBy(F.col("limit") / F.col("w"), "sid").rowsBetween(Window.unboundedPreceding, 0)
    level = (F.sum(F.col("source_size") * SHARE).over(everyone) - (F.sum("limit").over(by_level) - F.col("limit"))) / (
        F.sum("w").over(everyone) - F.sum("w").over(by_level) + F.col("w"))
    levels = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("w") <= F.col("limit") * (1 + 1e-12), F.col("level"))).over(everyone)
    return levels.withColumn("target", F.least("limit", common * F.col("w"))).select(
        "source", "sid", "source_size", "target")


def _permuted(index: Column, length: Column, seed: Column) -> Column:
    """The place of ``index`` in a permutation of 0 to ``length - 1``. Decimals keep long products exact."""
    prime = F.coalesce(*[F.when(length % p != 0, F.lit(p).cast("bigint")) for p in PRIMES])
    wide = lambda c: c.cast("decimal(18,0)")
    shift = F.pmod(F.xxhash64(seed), length)
    return ((wide(index) * wide(prime % length) + wide(shift)) % wide(length)).cast("bigint")


def draw_slots(plan: DataFrame, seed: int) -> DataFrame:
    """Output slots ``(shard, slot, sid, block)``: which block of which source stands where in the mix.

    ``plan`` has ``sid``, ``quota`` (slots to fill) and ``blocks`` (blocks there are) of every source.
    """
    spark = plan.sparkSession
    slots = int(plan.agg(F.coalesce(F.sum("quota"), F.lit(0))).head()[0])
    shards = max(1, min(MOST_SHARDS, -(-slots // SHARD_SLOTS)))
    upto = F.sum("quota").over(Window.partitionBy(F.lit(0)).orderBy("sid").rowsBetween(Window.unboundedPreceding, 0))
    cell = lambda c: F.floor(c * F.lit(float(CELLS)) / F.lit(float(max(slots, 1)))).cast("int")
    cells = plan.withColumns({"from": cell(upto - F.col("quota")), "to": cell(upto)}).where("from < to").select(
        F.explode(F.sequence(F.col("from"), F.col("to") - 1)).alias("cell"), "sid")  # at most CELLS rows
    drawn = spark.range(slots).select(
        F.col("id").alias("g"), F.pmod("id", F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(CELLS)).cast("int").alias("cell"),
    ).join(F.broadcast(cells), "cell").select("g", "shard", "sid")
    drawn = saved(drawn, "mix_draws")
    counts = drawn.groupBy("shard", "sid").agg(F.count("*").alias("n"))
    before = saved(counts.select("shard", "sid", "n", (F.sum("n").over(
        Window.partitionBy("sid").orderBy("shard")) - F.col("n")).alias("before")), "mix_counts")
    local = drawn.withColumn("k", F.row_number().over(Window.partitionBy("shard", "sid").orderBy("g")) - 1)
    ranked = local.join(before.select("shard", "sid", "before"), ["shard", "sid"]).select(
        "g", "shard", "sid", (F.col("k") + F.col("before")).alias("k"))
    # sources drawn too often hand their last slots to sources drawn too seldom, matched by number
    totals = plan.join(before.groupBy("sid").agg(F.sum("n").alias("drawn")), "sid", "left").select(
        "sid", "quota", "blocks", F.coalesce("drawn", F.lit(0)).alias("drawn"))
    running = Window.partitionBy(F.lit(0)).orderBy("sid").rowsBetween(Window.unboundedPreceding, 0)
    over, under = F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("drawn"), F.lit(0))
    totals = saved(totals.withColumns({"over": over, "under": under}).withColumns({
        "over_from": F.sum("over").over(running) - F.col("over"),
        "under_from": F.sum("under").over(running) - F.col("under")}), "mix_totals")
    known = ranked.join(totals.select("sid", "quota", "blocks", "over_from"), "sid")
    kept = known.where(F.col("k") < F.col("quota")).select("g", "shard", "sid", "k", "blocks")
    extra = known.where(F.col("k") >= F.col("quota")).select(
        "g", "shard", (F.col("over_from") + F.col("k") - F.col("quota")).alias("r"))
    wanted = totals.where("under > 0").select(
        "sid", "drawn", "blocks", "under_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("under") - 1)).alias("i")
    ).select("sid", "blocks", (F.col("drawn") + F.col("i")).alias("k"), (F.col("under_from") + F.col("i")).alias("r"))
    passed = extra.join(wanted, "r").select("g", "shard", "sid", "k", "blocks")
    n = F.col("blocks")
    passes = F.floor(F.col("k") / n).cast("bigint")
    return kept.unionByName(passed).select(
        "shard", F.floor(F.col("g") / shards).cast("bigint").alias("slot"), "sid",
        _permuted(F.pmod("k", n), n, F.struct(F.lit(seed), F.col("sid"), passes)).alias("block"))


def _measured() -> list[Column]:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return [F.col("doc_id"), F.col("source"), size.alias("size"), F.xxhash64("text").alias("text_hash")]


def mix(rows: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix documents given as a saved table ``(_row, doc_id, source, size, text_hash)``, ``_row`` being unique.

    A document's place in its source follows from its id and text, so the mix does not depend on partitions.

    Returns the documents with ``source_size`` and ``target``; the pieces of documents that blocks consist of,
    ``(_row, sid, block, first, n_words, at)``, words counted from 0 within the document (``first``) and the block
    (``at``); and the slots that blocks fill, ``(shard, slot, sid, block)``.
    """
    # blocks are counted by their mean length in the source, as a small source has only a short one
    quota = F.greatest(F.lit(1), F.round(F.col("target") * F.col("blocks") / F.col("source_size")))
    sources = saved(source_targets(rows).withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS).cast("bigint")).withColumn(
        "quota", F.when(F.col("source_size") > 0, quota).otherwise(0).cast("bigint")), "mix_sources")
    known = rows.join(sources.select(F.col("source").alias("_source"), "sid", "source_size", "target"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    slots = draw_slots(sources.where("blocks > 0").select("sid", "quota", "blocks"), seed)
    at = running_totals(known.where("size > 0").select("_row", "sid", "size", "doc_id", "text_hash"), "sid", ["doc_id", "text_hash"],
                        F.col("size"), "start")
    last = F.col("start") + F.col("size") - 1
    block = lambda c: F.floor(c / BLOCK_WORDS).cast("bigint")
    cut = at.select("_row", "sid", "start", last.alias("last"),
                    F.explode(F.sequence(block(F.col("start")), block(last))).alias("block"))
    first = F.greatest("start", F.col("block") * BLOCK_WORDS)
    cut = cut.select("_row", "sid", "block", (first - F.col("start")).alias("first"),
                     (F.least("last", (F.col("block") + 1) * BLOCK_WORDS - 1) - first + 1).alias("n_words"),
                     (first - F.col("block") * BLOCK_WORDS).alias("at"))
    return known, cut, slots


def _taken(cut: DataFrame, slots: DataFrame) -> DataFrame:
    """The pieces that the mix takes, and how often: ``(_row, first, n_words, times)``."""
    takes = slots.groupBy("sid", "block").agg(F.count("*").alias("times"))
    return cut.join(takes, ["sid", "block"]).select("_row", "first", "n_words", "times")


def mixed_amounts(docs: DataFrame, seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken``. A null
    text has no words. Repeated rows count separately. Other columns are left out, whatever their names.
    """
    rows = _measured_rows(docs)
    known, cut, slots = mix(rows, seed)
    taken = _taken(cut, slots).groupBy("_row").agg(F.sum(F.col("n_words") * F.col("times")).alias("taken"))
    return known.join(taken, "_row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def _key(prefix: str) -> list[Column]:
    """What tells documents apart: ``doc_id``, ``source`` and a hash of the text."""
    return [F.col(c).alias(f"{prefix}{c}") for c in ("doc_id", "source", "text_hash")]


def _matches(prefix: str) -> Column:
    return (F.col("doc_id").eqNullSafe(F.col(f"{prefix}doc_id")) & F.col("source").eqNullSafe(F.col(f"{prefix}source"))
            & F.col("_hash").eqNullSafe(F.col(f"{prefix}text_hash")))


def _runs(pieces: str) -> Column:
    """Pieces ``(first, n_words)`` in their order, with those that follow each other without a gap made one."""
    p, end = F.col(pieces), lambda x: x["first"] + x["n_words"]
    starts = F.filter(p, lambda x, i: (i == 0) | (end(F.get(p, i - 1)) != x["first"]))
    ends = F.filter(p, lambda x, i: (i == F.size(p) - 1) | (F.get(p, i + 1)["first"] != end(x)))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a["first"].alias("first"), (end(b) - a["first"]).alias("n_words")))


def _cut_out(docs: DataFrame, rows: DataFrame, passages: DataFrame) -> DataFrame:
    """A row of ``docs`` for every passage in ``passages``, with its text, and the passage itself as ``_passage``.

    ``passages`` has ``_row`` and ``_passages``, an array of structs that begin with ``first`` and ``n_words``.
    """
    repeated = saved(rows.groupBy(*_key("_rep_")).count().where("count > 1").drop("count"), "mix_repeated_rows")
    placed = passages.join(rows, "_row").select(*_key("_mix_"), "_passages", F.col("size").alias("_size"))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    single = hashed
    if not repeated.isEmpty():
        others = [c for c in docs.columns if c not in ("doc_id", "source")]
        one = hashed.join(repeated, _matches("_rep_"), "left_semi").groupBy("doc_id", "source", "_hash").agg(
            F.any_value(F.struct(*others)).alias("_one")).select(
            "doc_id", "source", "_hash", *[F.col("_one")[c].alias(c) for c in others])
        single = hashed.join(repeated, _matches("_rep_"), "left_anti").unionByName(one)

    whole = F.col("_passages")[0]["n_words"] == F.col("_size")
    words = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    mixed = single.join(placed, _matches("_mix_")).withColumn("_words", F.when(~whole, words))
    cut = F.transform("_passages", lambda p: F.struct(p.alias("passage"), F.when(whole, F.col("text")).otherwise(F.array_join(
        F.slice(F.col("_words"), (p["first"] + 1).cast("int"), p["n_words"].cast("int")), "")).alias("text")))
    others = [c for c in docs.columns if c != "text"]
    return mixed.select(*others, F.explode(cut).alias("_cut")).select(
        *[F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.col("_cut.passage").alias("_passage"))


def _measured_rows(docs: DataFrame) -> DataFrame:
    return saved(docs.select(*_measured()).withColumn("_row", F.monotonically_increasing_id()), "mix_rows")


@any_columns
def mix_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document stands there once for every time that the mix takes all its words. Where it takes only some,
    each passage without a gap is a row of its own, so words that are neighbours there are neighbours in the document.
    Documents without words are not in the mix. Rows that agree in id, source and text count separately,
    but what they add to the mix has the other columns of one of them.
    """
    rows = _measured_rows(docs)
    _, cut, slots = mix(rows, seed)
    copies = _taken(cut, slots).select(
        "_row", "first", "n_words", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("_copy"))
    taken = copies.groupBy("_row", "_copy").agg(F.sort_array(F.collect_list(F.struct("first", "n_words"))).alias("_pieces"))
    return _cut_out(docs, rows, taken.select("_row", _runs("_pieces").alias("_passages"))).drop("_passage")


@any_columns
def mix_blocks(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mix as packed output shards: the columns of ``docs``, then ``shard``, ``slot`` and ``at``.

    Each slot of a shard holds one block of a source. A block that runs over several documents has a row for
    each, in the order of ``at``, the number of words before it in the block. Repeated rows are as in ``mix_documents``.
    """
    rows = _measured_rows(docs)
    _, cut, slots = mix(rows, seed)
    placed = cut.join(slots, ["sid", "block"]).groupBy("_row").agg(
        F.collect_list(F.struct("first", "n_words", "shard", "slot", "at")).alias("_passages"))
    return _cut_out(docs, rows, placed).select(*docs.columns, *[F.col("_passage")[c].alias(c) for c in ("shard", "slot", "at")])
