"""In-memory algorithms for a single small graph, and helpers to run them in Spark tasks."""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Edges = dict[str, list[str]]
Solver = Callable[[Edges, list[str]], Iterable[tuple]]

_ROWS_PER_BATCH = 20_000


def _reverse_edges(edges: Edges) -> Edges:
    predecessors = defaultdict(list)
    for source, targets in edges.items():
        for target in targets:
            predecessors[target].append(source)
    return predecessors


def _breadth_first_search(
    edges: Edges, starts: Iterable[str], visited: set[str]
) -> Iterator[tuple[str, int]]:
    """Yield (node, hops) for unvisited nodes in BFS order, updating `visited` in place."""
    queue = deque((node, 0) for node in starts)
    while queue:
        node, hops = queue.popleft()
        if node not in visited:
            visited.add(node)
            queue.extend((target, hops + 1) for target in edges.get(node, ()))
            yield node, hops


def _groups(edges: Edges, roots: Iterable[str]) -> Iterator[tuple[str, str, int]]:
    """Group nodes by the first root that reaches them, yielding (node, group_name, group_size)."""
    visited = set()
    for root in roots:
        members = sorted(
            node for node, _ in _breadth_first_search(edges, [root], visited)
        )
        yield from ((node, members[0], len(members)) for node in members)


def hops_from_any(edges: Edges, starts: list[str]) -> Iterator[tuple]:
    """Run a multi-source BFS and return (node, hops) rows."""
    return _breadth_first_search(edges, starts, set())


def hops_from_each(edges: Edges, starts: list[str]) -> Iterator[tuple]:
    """Run a separate BFS from each start node and return (start, node, hops) rows."""
    return (
        (start, *row)
        for start in starts
        for row in _breadth_first_search(edges, [start], set())
    )


def islands(edges: Edges, nodes: list[str]) -> Iterator[tuple]:
    """Return weakly connected components as (node, group_name, group_size) rows."""
    neighbours = _reverse_edges(edges)
    for source, targets in edges.items():
        neighbours[source] += targets
    return _groups(neighbours, chain(nodes, neighbours))


def cycles(edges: Edges, _: list[str]) -> Iterator[tuple]:
    """Return (node, group_name, group_size) for nodes on cycles, using Kosaraju's algorithm."""
    postorder = []
    visited = set()
    stack = [(node, False) for node in edges]
    while stack:
        node, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [
                (node, True),
                *((target, False) for target in edges.get(node, ())),
            ]
    component_rows = _groups(_reverse_edges(edges), reversed(postorder))
    return (
        row for row in component_rows if row[2] > 1 or row[0] in edges.get(row[0], ())
    )


def levels(edges: Edges, nodes: list[str]) -> Iterator[tuple]:
    """Return topological levels as (node, level) rows, using Kahn's algorithm."""
    predecessors = _reverse_edges(edges)
    out_degree = Counter({node: len(targets) for node, targets in edges.items()})
    node_levels = {node: 0 for node in chain(nodes, predecessors) if node not in edges}
    queue = deque(node_levels)
    while queue:
        node = queue.popleft()
        for source in predecessors.get(node, ()):
            out_degree[source] -= 1
            if not out_degree[source]:
                node_levels[source] = node_levels[node] + 1
                queue.append(source)
    return iter((dict.fromkeys(edges) | node_levels).items())


def _solve_graphs(solver: Solver, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    links = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for (graph, _), graph_links in groupby(links, itemgetter(0, 1)):
        edges = defaultdict(list)
        for *_, source, target in graph_links:
            edges[source].append(target)
        marked_nodes = edges.pop(None, [])
        yield from ((graph, *row) for row in solver(edges, marked_nodes))


def _solve_batches(solver: Solver, schema: pa.Schema, batches: Iterator) -> Iterator:
    rows = _solve_graphs(solver, batches)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def solve(
    links: DataFrame, solver: Solver, columns: str, num_tasks: int | None = None
) -> DataFrame:
    """Run the solver on every graph. Each task holds one graph at a time and streams the results.

    An optional `share` column splits a graph into shards that are solved independently. Set
    `num_tasks` when compute cost is not proportional to input size, since Spark only sees the size.
    """
    schema = StructType.fromDDL(f"graph string, {columns}")
    partition_keys = ["graph", "share"]
    links = links if "share" in links.columns else links.withColumn("share", F.lit(0))
    links = links.select(*partition_keys, "source", "target")
    partitioned_df = (
        links.repartition(num_tasks, *partition_keys)
        if num_tasks
        else links.repartition(*partition_keys)
    )
    solve_batches = partial(_solve_batches, solver, to_arrow_schema(schema))
    return partitioned_df.sortWithinPartitions(*partition_keys).mapInArrow(
        solve_batches, schema
    )
