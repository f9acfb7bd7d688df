"""Scans along the lines of a document without putting a document in one task.

Positions of words within a document and n-grams that run across line breaks
both need, for every line, something about the lines before it in the same
document: the number of items before it (an offset) and its last few items (a
carry). A window over the whole document would send a large document to a
single task, so the scan runs in two levels:

1. lines are grouped into blocks of ``block_size`` consecutive line numbers;
   a window per ``(document, block)`` gives in-block offsets and carries;
2. each block is reduced to one summary row (its item count and last items),
   and a window per document over those few rows gives each block's offset
   and incoming carry, which is joined back to the lines.

Only lines with at least one item take part, so the carry of a line comes
from at most ``carry_len`` preceding lines (or blocks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkgraph.functions.text import last_items

DEFAULT_BLOCK_SIZE = 1024


def scan_lines(
    lines: DataFrame,
    items_col: str,
    doc_cols: tuple[str, ...] = ("doc_id",),
    order_col: str = "line_no",
    carry_len: int = 0,
    with_offset: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``offset`` and/or ``carry`` columns to lines holding an array of items.

    ``offset`` is the number of items in earlier lines of the same document;
    ``carry`` is the array of the last ``carry_len`` items of those lines.
    Lines whose array is empty are dropped from the result.
    """
    if carry_len <= 0 and not with_offset:
        return lines.where(F.size(items_col) > 0)
    doc = list(doc_cols)
    k = max(carry_len, 0)
    # Rows are matched back to their block summary by an inner join, which drops null keys anyway;
    # filtering them here keeps both uses of ``x`` identical, so the shuffle below them is shared.
    keep = F.size(items_col) > 0
    for c in [*doc, order_col]:
        keep = keep & F.col(c).isNotNull()
    x = lines.where(keep).withColumn("_blk", F.expr(f"{order_col} div {int(block_size)}"))
    x = x.withColumn("_n", F.size(items_col).cast("bigint"))
    w1 = Window.partitionBy(*doc, "_blk").orderBy(order_col)
    cols = []
    if with_offset:
        x = x.withColumn(
            "_loff", F.coalesce(F.sum("_n").over(w1.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        cols.append("_loff")
    if k:
        x = x.withColumn("_tail", last_items(items_col, k))
        x = x.withColumn("_lraw", F.flatten(F.collect_list("_tail").over(w1.rowsBetween(-k, -1))))
        x = x.withColumn("_lcarry", last_items("_lraw", k)).drop("_lraw")
        x = x.withColumn("_cum", F.concat("_lcarry", "_tail"))
        x = x.withColumn("_cum", last_items("_cum", k))
    aggs = [F.sum("_n").alias("_bn")]
    if k:
        aggs.append(F.max(F.struct(F.col(order_col).alias("o"), F.col("_cum").alias("c"))).alias("_last"))
    blocks = x.groupBy(*doc, "_blk").agg(*aggs)
    w2 = Window.partitionBy(*doc).orderBy("_blk")
    bsel = [*doc, "_blk"]
    if with_offset:
        bsel.append(F.coalesce(F.sum("_bn").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_boff"))
    if k:
        bsel.append(F.flatten(F.collect_list("_last.c").over(w2.rowsBetween(-k, -1))).alias("_braw"))
    blocks = blocks.select(*bsel)
    if k:
        blocks = blocks.withColumn("_bcarry", last_items("_braw", k)).drop("_braw")
    y = x.join(blocks, [*doc, "_blk"])
    if with_offset:
        y = y.withColumn("offset", F.col("_boff") + F.col("_loff"))
    if k:
        y = y.withColumn("carry", F.concat("_bcarry", "_lcarry"))
        y = y.withColumn("carry", last_items("carry", k))
    drop = [c for c in ["_blk", "_n", "_loff", "_tail", "_lcarry", "_cum", "_boff", "_bcarry"] if c in y.columns]
    return y.drop(*drop)
