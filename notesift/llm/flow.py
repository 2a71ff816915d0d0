"""Minimum-cost flow for small bipartite networks, solved by successive shortest paths."""

from collections.abc import Sequence

import numpy as np


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost `flow[i, j]` that routes all supply without exceeding any capacity.

    `costs[i, j]` is the integer cost per unit of flow from source i to sink j.
    """
    excess = np.array(supplies, np.int64)
    residual_cap = np.array(capacities, np.int64)
    if excess.sum() > residual_cap.sum():
        raise ValueError(
            f"capacities of {residual_cap.sum()} in all cannot hold {excess.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    while excess.any():
        sources, sinks = _shortest_augmenting_path(
            flow, costs, excess > 0, residual_cap > 0
        )
        forward = (sources, sinks)
        backward = (sources[:-1], sinks[1:])
        bottleneck = min(excess[sources[-1]], residual_cap[sinks[0]], *flow[backward])
        flow[forward] += bottleneck
        flow[backward] -= bottleneck
        excess[sources[-1]] -= bottleneck
        residual_cap[sinks[0]] -= bottleneck
    return flow


def _shortest_augmenting_path(
    flow: np.ndarray,
    costs: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual network, where reverse edges have negated costs.

    Returns the sources and sinks on the shortest path, ordered from its end to its start.
    """
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_capacity), -1)
    relaxed = has_supply
    while relaxed.any():
        forward_dist = source_dist[:, None] + costs
        relaxed = forward_dist.min(axis=0) < sink_dist
        sink_dist[relaxed] = forward_dist.min(axis=0)[relaxed]
        prev_source[relaxed] = forward_dist.argmin(axis=0)[relaxed]

        backward_dist = np.where(flow > 0, sink_dist - costs, np.inf)
        relaxed = backward_dist.min(axis=1) < source_dist
        source_dist[relaxed] = backward_dist.min(axis=1)[relaxed]
        prev_sink[relaxed] = backward_dist.argmin(axis=1)[relaxed]

    sources, sinks = [], []
    sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.append(sink)
        sources.append(prev_source[sink])
        sink = prev_sink[sources[-1]]
    return np.array(sources), np.array(sinks)
