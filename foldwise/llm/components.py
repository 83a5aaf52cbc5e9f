"""Connected components of a large graph, as Spark joins.

Alternates two star contractions until nothing changes: every node's larger neighbours are
linked to its smallest neighbour, then its smaller neighbours are. Each pass keeps at most one
row per edge, and a path of n nodes needs about log n passes. A graph of at most ONE_TASK edges is
finished in one task instead, where the passes would cost more than the work. Nothing is gathered on
the driver but a count and a checksum per pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.lineage import settled

ONE_TASK = 100_000


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, root) for the links (node, root) of one task, by union-find."""
    above: dict = {}

    def top(x):
        while (y := above.get(x, x)) != x:
            above[x] = above.get(y, y)
            x = y
        return x

    for batch in batches:
        for a, b in zip(batch["node"], batch["root"]):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    yield pd.DataFrame([(x, top(x)) for x in above if top(x) != x], columns=["node", "root"])


def components(edges: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """(node, root) for every node of the edges (a, b) that is not itself the smallest of its component.

    Self-loops and repeated edges do no harm; edges with a null end are ignored; no edges give an empty table.
    """
    links = settled(
        edges.where("a is not null and b is not null and a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before or state[0] == 0:
            return links
        if state[0] <= one_task:
            return settled(links.coalesce(1).mapInPandas(_joined, links.schema))
        before = state
        both = links.union(links.select("root", "node")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(lowest, "u").where("v != least").select("v", "least")
        links = settled(smaller.union(lowest).distinct().toDF("node", "root"))
