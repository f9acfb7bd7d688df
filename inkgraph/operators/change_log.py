"""The state of a search as a base table and the changes since.

A round of a search writes only the rows that it improves. Values only ever
fall, so the state of a vertex is the least of its rows. Changes are folded
into the base, which is bucketed by vertex, once they are no longer few beside
it. A row is so written a bounded number of times for each time it changes,
however many rounds there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgraph.runtime import delete_folder
from inkgraph.sources.tables import _table_name, bucketed_table, drop_working_table, open_bucketed_name

#: Changes are folded into the base when they pass this share of it and this number of rows.
SHARE, FEW = 1 / 8, 200_000
#: Folders of changes that are read one by one before they become one.
FOLDERS = 16


class ChangeLog:
    """Rows ``(*keys, id, distance, hops, parent, updated)`` under ``folder``; ``updated`` is the round of the change."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[tuple[str, str]], buckets: int, keep: bool,
                 saved: dict | None = None):
        self.spark, self.folder, self.buckets, self.keep = spark, folder, buckets, keep
        self.by = [k for k, _ in keys] + ["id"]
        self.schema = ", ".join([f"`{k}` {t}" for k, t in keys] + ["`id` bigint", "`distance` bigint", "`hops` bigint",
                                                                   "`parent` bigint", "`updated` int"])
        self.made: list[str] = []
        self.views = {name: _table_name(name) for name in ("latest", "recent")}
        self.state = saved or {"round": -1, "base": None, "base_rows": 0, "recent": [], "recent_rows": 0}
        self.base = self._open(self.state["base"]) if self.state["base"] else None
        if saved:
            self._show()

    def _open(self, path: str) -> str:
        return open_bucketed_name(self.spark, path, self.schema, self.by, self.buckets, "state")

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _show(self) -> None:
        """Point the views at the latest round and at all changes since the base."""
        self._read(self._round(self.state["round"])).createOrReplaceTempView(self.views["latest"])
        recent = self._read(*self.state["recent"]) if self.state["recent"] else self.spark.createDataFrame([], self.schema)
        recent.createOrReplaceTempView(self.views["recent"])

    def _round(self, r: int) -> str:
        return f"{self.folder}/round={r}"

    def write(self, changes: DataFrame) -> None:
        """Save the changes of the next round."""
        path = self._round(self.state["round"] + 1)
        changes.write.mode("overwrite").parquet(path)
        self.made.append(path)

    def add(self, rows: int) -> None:
        """Count the saved round in, and tidy up if there is much to read."""
        state = self.state
        state["round"] += 1
        state["recent_rows"] += rows
        if rows:
            state["recent"] = [*state["recent"], self._round(state["round"])]
        if state["recent_rows"] > max(FEW, state["base_rows"] * SHARE):
            self.fold()
        elif len(state["recent"]) > FOLDERS:
            path = f"{self.folder}/changes={state['round']}"
            self._read(*state["recent"]).write.mode("overwrite").parquet(path)
            self.made.append(path)
            state["recent"] = [path]
        self._show()

    def current(self) -> DataFrame:
        """The state of every vertex reached so far."""
        parts = ([f"SELECT * FROM {self.base}"] if self.base else []) + [f"SELECT * FROM {self.views['recent']}"]
        by = ", ".join(self.by)
        return self.spark.sql(f"""
            SELECT {by}, b.distance, b.hops, b.parent, b.updated FROM (
                SELECT {by}, min(struct(distance, hops, parent, updated)) AS b
                FROM (SELECT /*+ REPARTITION({self.buckets}, {by}) */ * FROM ({' UNION ALL '.join(parts)})) GROUP BY {by})""")

    def fold(self) -> DataFrame:
        """Write the current state as the new base, unless nothing changed since."""
        if self.state["recent"] or self.base is None:
            self._show()
            path = f"{self.folder}/base={self.state['round']}"
            earlier = self.base
            self.base = bucketed_table(self.current(), path, self.by, self.buckets, "state")
            self.made.append(path)
            if earlier:
                drop_working_table(self.spark, earlier)
            base = self.spark.table(self.base)
            self.state |= {"base": path, "base_rows": base.count(), "recent": [], "recent_rows": 0}
        return self.spark.table(self.base)

    def history(self) -> DataFrame:
        """All changes of all rounds; only if the log keeps them."""
        return self._read(*[self._round(r) for r in range(self.state["round"] + 1)])

    def tidy(self) -> None:
        """Delete what this run wrote and no longer needs. Call it when the log's state is saved."""
        if self.keep:
            return
        needed = {self._round(self.state["round"]), self.state["base"], *self.state["recent"]}
        for path in [p for p in self.made if p not in needed]:
            delete_folder(self.spark, path)
            self.made.remove(path)
