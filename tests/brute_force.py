"""Single-machine reference implementations for queries that cannot be expressed in SQL."""

import hashlib
from collections import Counter, defaultdict
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from roadflow.sources.tables import table_path

MINUTE = timedelta(minutes=1)


class Example(NamedTuple):
    minute: object
    features: list[float]
    label: int
    speed: float = 0.0


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(table_path(folder, name)).to_pylist()


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def examples_by_target(
    folder: str, cells: list[dict] | None = None
) -> dict[str, list[Example]]:
    series = defaultdict(dict)
    for cell in table(folder, "minute_cells") if cells is None else cells:
        if cell["car_count"]:
            series[cell["monitor_id"]][cell["bucket_ts"]] = (
                cell["speed_sum"] / cell["car_count"]
            )
    examples = {}
    for target_id, neighbours in (
        row.values() for row in table(folder, "target_neighbours")
    ):
        examples[target_id] = [
            Example(
                minute,
                [
                    series[m].get(minute - lag * MINUTE, -1)
                    for lag in (3, 2, 1)
                    for m in neighbours
                ],
                min(10, int(speed // 10)),
                speed,
            )
            for minute, speed in list(series[target_id].items())
        ]
    return examples


def is_training_example(target_id: str, example: Example) -> bool:
    anchor = int((example.minute - 3 * MINUTE).timestamp())
    return (
        int(hashlib.md5(f"11|{target_id}|{anchor}".encode()).hexdigest()[:8], 16)
        % 10000
        < 6000
    )


def compute_margins(weights, examples: list[Example]) -> np.ndarray:
    return np.array([example.features for example in examples]) @ np.array(weights).T


def n_correct(weights, examples: list[Example]) -> int:
    labels = [example.label for example in examples]
    return int((compute_margins(weights, examples).argmax(axis=1) == labels).sum())


def count_majority_class(examples: list[Example]) -> int:
    return max(Counter(example.label for example in examples).values())


def log_loss(weights, examples: list[Example]) -> float:
    logits = compute_margins(weights, examples)
    label_logits = logits[
        np.arange(len(examples)), [example.label for example in examples]
    ]
    return float((np.logaddexp.reduce(logits, axis=1) - label_logits).mean())


def fit_regularised_softmax(examples: list[Example], l2_penalty: float) -> np.ndarray:
    """Fit L2-regularised softmax weights with Nesterov accelerated gradient descent."""
    features = np.array([example.features for example in examples])
    one_hot_labels = np.eye(11)[[example.label for example in examples]].T
    lipschitz = np.linalg.norm(features, 2) ** 2 / len(features) / 2 + l2_penalty
    rate = np.sqrt(l2_penalty / lipschitz)
    weights = lookahead = np.zeros((11, features.shape[1]))
    for _ in range(int(20 / rate)):
        exp_logits = np.exp(lookahead @ features.T)
        gradient = (
            exp_logits / exp_logits.sum(axis=0) - one_hot_labels
        ) @ features / len(features) + l2_penalty * lookahead
        next_weights = lookahead - gradient / lipschitz
        weights, lookahead = next_weights, next_weights + (1 - rate) / (1 + rate) * (
            next_weights - weights
        )
    return weights


def compute_hop_distances(edges: list[tuple], start) -> dict:
    """Return the minimum hop count from ``start`` to each reachable node in an undirected graph."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for dst in adjacency[node]:
            if dst not in distances:
                distances[dst] = distances[node] + 1
                queue.append(dst)
    return distances
