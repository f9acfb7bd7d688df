"""Single- and multi-source shortest paths as synchronous Bellman-Ford rounds.

After round ``r`` every vertex holds the lexicographically least
``(distance, hops, parent)`` over walks of at most ``r`` edges from its
source: the least total cost, then the fewest edges among such walks, then
the smallest predecessor. Only vertices whose row changed in the previous
round send in the next one (the frontier); this gives the same state as
relaxing every edge every round.

Each round is one plan over stored tables:

* the frontier, which is all that the last round wrote, joins the out-edges,
  which are bucketed by source (:class:`OutEdges`);
* candidates are reduced per target with map-side partial aggregation, shuffled
  once, and compared with the state where it lies;
* only improved rows are written (:class:`ChangeLog`), which cuts the lineage
  and is the restart point of a resumed run.

Searches for several sources at once carry key columns (for example
``landmark``); their state is bucketed by ``(*keys, id)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from inkgraph.operators.blocks import MOST_SEARCHES, BlockEdges
from inkgraph.operators.change_log import ChangeLog
from inkgraph.operators.contraction import Contraction, best_pieces, joined_pieces
from inkgraph.operators.edge_store import OutEdges
from inkgraph.runtime import new_run_dir, read_json, run_buckets, saved, shuffle_partitions, write_json

# The first round after which a search looks for a cycle among parents; then again whenever the rounds have doubled.
FIRST_CYCLE_CHECK = 8


class NegativeCycleError(RuntimeError):
    """A negative-cost cycle is reachable, so shortest paths are undefined."""


@dataclass
class SearchResult:
    """Final state ``(*keys, id, distance, hops, parent)`` and per-round progress.

    ``history`` holds every change with the round it came in, ``updated``, if the search kept its rounds.
    """

    state: DataFrame
    rounds: int
    converged: bool
    progress: list[tuple[int, int]] = field(default_factory=list)
    key_cols: tuple[str, ...] = ()
    history: DataFrame | None = None

    def paths(self) -> DataFrame:
        return self.state.select(*self.key_cols, "id", "distance", "hops", "parent")


def path_pieces(edges: DataFrame, levels: int = 3, max_pairs: int = 16) -> DataFrame:
    """Edges plus walks of up to ``2 ** levels`` edges through low-degree vertices.

    ``edges`` has ``(src, dst, cost)``. Returns ``(src, dst, cost, step, via)``:
    the best edge per ``(src, dst)`` as a one-step piece (``via = src``) and,
    per level, the pieces ``a`` then ``b`` joined at a middle vertex with at
    most ``max_pairs`` in/out pieces, whose ``via`` is ``b``'s (the real
    predecessor of the end vertex). Pieces that return to their start are
    dropped: a least walk never contains a cycle of non-negative cost, and a
    negative cycle is still found through the plain edges. Each middle vertex
    adds at most ``max_pairs`` rows per level, so high-degree vertices add
    nothing and no vertex's pieces are paired wholesale.
    """
    pieces = best_pieces(
        edges.select("src", "dst", "cost", F.lit(1).cast("bigint").alias("step"), F.col("src").alias("via"))
    )
    for _ in range(levels):
        link = pieces.where(F.col("src") != F.col("dst"))
        ind = link.groupBy(F.col("dst").alias("v")).agg(F.count("*").alias("i"))
        outd = link.groupBy(F.col("src").alias("v")).agg(F.count("*").alias("o"))
        low = ind.join(outd, "v").where(F.col("i") * F.col("o") <= max_pairs).select("v")
        into = link.join(low, link["dst"] == low["v"], "left_semi")
        out = link.join(low, link["src"] == low["v"], "left_semi")
        pieces = best_pieces(pieces.unionByName(joined_pieces(into, out))).checkpoint()
    return pieces


def _cycle_possible(edges: DataFrame) -> bool:
    """Whether any edge of negative cost leads to a vertex that has edges of its own."""
    falls = edges.where(F.col("cost") < 0).select(F.col("dst").alias("v")).distinct()
    return not falls.join(edges.select(F.col("src").alias("v")), "v", "left_semi").isEmpty()


def has_parent_cycle(state: DataFrame, key_cols: tuple[str, ...] = ()) -> bool:
    """Whether following parents from some vertex never ends, which only a cycle of negative cost can cause.

    Every vertex looks twice as far back in each step, so the steps grow with the logarithm of the
    longest path. Vertices whose path ends drop out; those that are left after more steps back than
    there are vertices lead into a cycle.
    """
    keys = list(key_cols)
    back = state.where(F.col("parent").isNotNull()).select(*keys, "id", F.col("parent").alias("up")).checkpoint()
    everyone = left = back.count()
    reach = 1
    while left and reach <= everyone:
        further = back.select(*keys, F.col("id").alias("up"), F.col("up").alias("_up"))
        back = back.join(further, [*keys, "up"]).select(*keys, "id", F.col("_up").alias("up")).checkpoint()
        left, reach = back.count(), reach * 2
    return left > 0


def search_paths(
    edges: DataFrame,
    seeds: DataFrame,
    run_dir: str,
    key_cols: tuple[str, ...] = (),
    max_rounds: int | None = None,
    buckets: int | None = None,
    hot_degree: int | None = None,
    resume: bool = False,
    stop_after: int | None = None,
    keep_rounds: bool = False,
    two_hop: bool | None = None,
    mode: str | None = None,
    vertices: DataFrame | None = None,
    contract: bool = False,
    blocks: bool = False,
) -> SearchResult | None:
    """Run shortest-path rounds from ``seeds`` over ``edges``.

    ``edges`` has ``(src, dst, cost)``; ``seeds`` has ``(*key_cols, id)``.
    Seeds that are neither vertices of ``edges`` nor in ``vertices(id)`` are dropped, so they give no rows.
    ``max_rounds`` > 0 caps the walks at that many edges; otherwise rounds run
    to convergence and a reachable negative cycle raises
    :class:`NegativeCycleError`. What changed is saved under ``run_dir`` after
    every round, and stays there for good with ``keep_rounds``. With
    ``resume=True`` a run continues from the last saved round; it must have the
    same seeds, cap and ``mode``, the caller's name for what edges cost.
    ``stop_after`` ends this call after that many new rounds and returns
    ``None``, which is how a stop is simulated.

    ``two_hop`` (the default for uncapped searches whose rounds are not read
    back) also relaxes walks of up to eight edges through low-degree vertices
    (:func:`path_pieces`), so a round advances several edges along chains.
    The final state is the same, because every walk splits into such pieces
    and each piece's parent is the real predecessor of its end; only the
    round count shrinks.

    ``contract``, for uncapped searches without negative costs, first takes simple
    vertices out of the network (:class:`Contraction`) and gives them their rows
    after the last round. That pays where chains are long. Such a search can't be resumed.

    ``blocks``, for uncapped searches in deep networks, deals the vertices into blocks of neighbours
    (:class:`BlockEdges`). A round then goes through whole blocks, so ways of many edges take few rounds.
    It changes nothing for more than ``MOST_SEARCHES`` seeds, or where edges of negative cost could form a cycle.
    """
    if contract and (resume or keep_rounds or max_rounds):
        raise ValueError("a contracted search has no cap and can't be read back or resumed")
    spark = edges.sparkSession
    keys = list(key_cols)
    cap = max_rounds if (max_rounds is not None and max_rounds > 0) else None
    given = seeds.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*keys, "id")).alias("h")).head()
    n = run_buckets(spark, run_dir, resume, buckets or shuffle_partitions(spark), seeds=[given["n"], given["h"]], cap=cap, mode=mode)
    meta_path = f"{run_dir}/progress.json"
    meta = read_json(spark, meta_path) if resume else None
    log = ChangeLog(spark, run_dir, [(k, seeds.schema[k].dataType.simpleString()) for k in keys], n, keep_rounds, meta and meta["log"])

    def save(finished: bool) -> None:
        write_json(spark, meta_path, {"progress": progress, "finished": finished, "converged": converged, "log": log.state})
        log.tidy()

    def result() -> SearchResult:
        state = log.fold()
        save(True)
        if simple:
            state = simple.expand(state, keys, new_run_dir(spark, "expanded"))
        return SearchResult(state, r, converged, progress, tuple(keys), log.history() if keep_rounds else None)

    r, progress, converged = 0, [], False
    simple = None
    if meta is not None:
        r, progress, converged = int(meta["log"]["round"]), [tuple(p) for p in meta["progress"]], bool(meta["converged"])
        if meta["finished"]:
            return result()
    cycle_possible = cap is None and _cycle_possible(edges)
    store = OutEdges.open(spark, f"{run_dir}/edges") if resume else None
    inner = BlockEdges.open(spark, f"{run_dir}/blocks", n) if store else None
    if store is None:
        if two_hop is None:
            two_hop = cap is None and not keep_rounds
        if contract:
            simple = Contraction.build(edges, seeds, f"{run_dir}/simple")
        in_blocks = blocks and two_hop and not contract and not cycle_possible and given["n"] <= MOST_SEARCHES
        pieces = simple.core if simple else path_pieces(edges.select("src", "dst", "cost"), levels=3 if two_hop and not in_blocks else 0)
        if in_blocks:
            inner, pieces = BlockEdges.build(pieces, seeds, f"{run_dir}/blocks", n)
        store = OutEdges.build(pieces, f"{run_dir}/edges", n, hot_degree)
    if meta is None:
        ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
        ids = ids if vertices is None else ids.unionByName(vertices.select("id"))
        present = ids.join(seeds.select("id").distinct(), "id", "left_semi").distinct()
        zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        log.write(seeds.join(present, "id", "left_semi").select(
            *keys, F.col("id").cast("bigint").alias("id"), zero.alias("distance"), zero.alias("hops"), none.alias("parent"),
            F.lit(0).alias("updated")))
        log.add(int(given["n"]))
        save(False)

    next_check, ran = max(FIRST_CYCLE_CHECK, r + 1), 0
    by, sender = ", ".join([*keys, "id"]), "".join(f"s.{k}, " for k in keys)
    row = "struct<distance:bigint,hops:bigint,parent:bigint>"

    def better(cand: str, more: list[str] = []) -> str:
        """SQL for the least of the candidates ``(*keys, id, b, k, *more)`` of each vertex, if less than its row so far, ``k``."""
        kept, least, none = "".join(f", {c}" for c in more), "".join(f", max({c}) AS {c}" for c in more), ", NULL" * len(more)
        best = f"""
            SELECT * FROM (
                SELECT {by}, min(b) AS b, min(k) AS k{least}
                FROM ({cand} UNION ALL SELECT {by}, CAST(NULL AS {row}), struct(distance, hops, parent){none} FROM {log.views['recent']})
                GROUP BY {by})
            WHERE b IS NOT NULL AND (k IS NULL OR b < k)"""
        if log.base:
            best = f"""
                SELECT {by}, b, least(k, IF(s.distance IS NULL, NULL, struct(s.distance, s.hops, s.parent))) AS k{kept}
                FROM ({best}) c LEFT JOIN {log.base} s USING ({by})"""
        return f"SELECT * FROM ({best}) WHERE k IS NULL OR b < k"

    while cap is None or r < cap:
        if stop_after is not None and ran >= stop_after:
            return None
        r += 1
        block = ", e.block AS block" if inner else ""
        cand = store.select_joined(
            f"{sender}e.dst AS id, struct(s.distance + e.cost AS distance, s.hops + e.step AS hops, e.via AS parent) AS b, "
            f"CAST(NULL AS {row}) AS k{block}", log.views["latest"], broadcast_hot=not keys)
        if inner:
            arrived = saved(spark.sql(f"SELECT {by}, b.distance, b.hops, b.parent, block FROM ({better(cand, ['block'])})"), "arrived")
            arrived_name = inner.spread(arrived, keys)
            cand = f"SELECT {by}, struct(distance, hops, parent) AS b, CAST(NULL AS {row}) AS k FROM {arrived_name}"
        obs = Observation(f"round_{r}")
        changes = spark.sql(f"SELECT {by}, b.distance, b.hops, b.parent, {r} AS updated, (k IS NULL OR b.distance < k.distance) AS better "
                            f"FROM ({better(cand)})")
        log.write(changes.observe(obs, F.count("*").alias("changed"), F.count_if("better").alias("improved")).drop("better"))
        changed, improved = int(obs.get["changed"]), int(obs.get["improved"])
        progress.append((r, improved))
        ran += 1
        log.add(changed)
        converged = changed == 0
        save(converged or r == cap)
        if converged:
            break
        if cycle_possible and r >= next_check:
            if has_parent_cycle(log.current(), key_cols):
                raise NegativeCycleError("a cycle of negative cost can be reached")
            next_check = 2 * r
    return result()


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Edges with their weight as cost; rows with a null weight are left out."""
    return edges.where(F.col("weight").isNotNull()).select("src", "dst", F.col("weight").cast("bigint").alias("cost"))


def unit_edges(edges: DataFrame) -> DataFrame:
    """Every edge row with cost 1."""
    return edges.select("src", "dst", F.lit(1).cast("bigint").alias("cost"))


def reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "cost")


def single_source(spark, source: int) -> DataFrame:
    return spark.range(1).select(F.lit(source).cast("bigint").alias("id"))


def shortest_paths(edges: DataFrame, source: int, run_dir: str, weighted: bool = True,
                   iterations: int | None = None, **kw) -> SearchResult:
    """Shortest paths from one source over ``(src, dst[, weight])`` edges.

    ``weighted=False`` costs every edge 1 (breadth-first levels);
    ``iterations`` > 0 caps paths at that many edges.
    """
    e = weighted_edges(edges) if weighted else unit_edges(edges)
    return search_paths(e, single_source(edges.sparkSession, source), run_dir, max_rounds=iterations,
                        mode="weighted" if weighted else "hops", **kw)


def follow_parents(state: DataFrame, targets: DataFrame, key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Vertex sequences from each search's source to the requested targets.

    ``targets`` has ``(request_id, *key_cols, target)``. Returns ``(request_id, path)``: the vertices from the source
    to the target, or null when the target was not reached.

    A table of ancestors is doubled in each step: it holds the vertex ``2 ** i`` steps back from every vertex. The
    stretches that requests still lack are halved with the same tables, from the longest down, so that the steps
    grow with the logarithm of the longest path. Only searches that a request asks for are followed.
    """
    keys = list(key_cols)
    asked = targets.select("request_id", *keys, F.col("target").alias("id"))
    ends = saved(asked.join(state.select(*keys, "id", "hops"), [*keys, "id"]), "path_ends")
    longest = ends.agg(F.max("hops")).head()[0]
    if longest is None:
        return targets.select("request_id", F.lit(None).cast(ArrayType(state.schema["id"].dataType)).alias("path"))
    wanted = state.join(targets.select(*keys).distinct(), keys, "left_semi") if keys else state
    back = [saved(wanted.where(F.col("parent").isNotNull()).select(*keys, "id", F.col("parent").alias("up")), "ancestors")]
    while 2 ** len(back) <= longest:
        further = back[-1].select(*keys, F.col("id").alias("up"), F.col("up").alias("top"))
        back.append(saved(back[-1].join(further, [*keys, "up"]).select(*keys, "id", F.col("top").alias("up")), "ancestors"))
    # each vertex on a path also finds the one 2 ** i steps before it, so a pass doubles how many are known
    found = ends.select("request_id", *keys, "id", F.lit(0).cast("bigint").alias("behind"))
    for i in reversed(range(len(back))):
        earlier = found.join(back[i], [*keys, "id"]).select("request_id", *keys, F.col("up").alias("id"), (F.col("behind") + 2**i).alias("behind"))
        found = saved(found.unionByName(earlier), "path_vertices")
    paths = found.groupBy("request_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("behind", "id")), asc=False), lambda x: x["id"]).alias("path"))
    return targets.select("request_id").join(paths, "request_id", "left")
