"""Learned partitions of a vector space (Dong et al., "Neural LSH", 2020), fitted on a sample.

The sample's k-NN graph is split into balanced partitions with few edges between them. A softmax
classifier is then trained to predict the partitions of a vector and its neighbours, which extends
the partitioning to the whole space and ranks partitions for a query. If one sample is too small for
the required number of partitions, each partition is subdivided in the same way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roomtally.llm.batches import sizes_to_offsets

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_MAX_ROWS_PER_BATCH = 512
_MAX_SCORES_PER_BATCH = 1 << 21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length and return them as float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, usually including itself."""
    degree = min(_GRAPH_DEGREE + 1, len(points))
    batches = np.array_split(points, math.ceil(len(points) / _MAX_ROWS_PER_BATCH))
    return np.vstack(
        [np.argpartition(b @ points.T, -degree)[:, -degree:].copy() for b in batches]
    )


def _assign_with_capacity(scores: np.ndarray) -> np.ndarray:
    """Greedily assign each row to its best partition with spare capacity, highest scores first."""
    num_rows, num_partitions = scores.shape
    capacity = np.full(
        num_partitions, math.ceil(_MAX_IMBALANCE * num_rows / num_partitions)
    )
    assignments = np.full(num_rows, -1)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        masked_scores = np.where(capacity > 0, scores[unassigned], -np.inf)
        preferred = masked_scores.argmax(axis=1)
        order = np.lexsort([-masked_scores.max(axis=1), preferred])
        unassigned = unassigned[order]
        preferred = preferred[order]
        has_capacity = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        assignments[unassigned[has_capacity]] = preferred[has_capacity]
        capacity -= np.bincount(preferred[has_capacity], minlength=num_partitions)
    return assignments


def _count_row_partition_pairs(
    rows: np.ndarray, partitions: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix of occurrence counts for each (row, partition) pair."""
    return np.bincount(
        (rows * shape[1] + partitions).ravel(), minlength=math.prod(shape)
    ).reshape(shape)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, num_iterations: int = 12
) -> np.ndarray:
    """Assign each point to a partition, keeping partitions at most 5% above the average size.

    Partitions are initialized by balanced k-means seeded with the first points. Size-constrained
    label propagation then moves each point to the partition it shares the most edges with. The
    assignment with the smallest edge cut is returned.
    """
    shape = (len(points), num_partitions)
    rows = np.arange(len(points))[:, None]
    centroids = points[:num_partitions]
    for _ in range(num_iterations):
        similarities = points @ centroids.T
        assignments = _assign_with_capacity(similarities)
        centroids = np.eye(num_partitions, dtype=np.float32)[assignments].T @ points
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-9
    candidates = [assignments]
    for _ in range(num_iterations):
        edge_counts = _count_row_partition_pairs(
            rows, candidates[-1][graph], shape
        ) + _count_row_partition_pairs(graph, candidates[-1][rows], shape)
        candidates.append(_assign_with_capacity(edge_counts + similarities / 2))
    return min(
        candidates, key=lambda labels: np.count_nonzero(labels[graph] != labels[rows])
    )


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier from unit vectors to partitions; the last weight row is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_partitions: int, num_steps: int = 80
    ) -> "PartitionRouter":
        """Partition the k-NN graph of a randomly ordered sample and train on the labels."""
        points = l2_normalize(sample)
        graph = build_knn_graph(points)
        labels = partition_graph(points, graph, num_partitions)
        rows = np.arange(len(points))[:, None]
        neighbour_probs = (
            _count_row_partition_pairs(
                rows, labels[graph], (len(points), num_partitions)
            )
            / graph.shape[1]
        )
        targets = ((np.eye(num_partitions)[labels] + neighbour_probs) / 2).astype(
            np.float32
        )

        # Gradient descent with momentum, on whitened inputs so that one step size suits all data.
        inputs = np.column_stack([points, np.ones(len(points), np.float32)])
        moments = inputs.T @ inputs + 1e-4 * len(points) * np.eye(
            inputs.shape[1], dtype=np.float32
        )
        whitened = np.linalg.solve(moments, inputs.T)
        weights = velocity = np.zeros((inputs.shape[1], num_partitions), np.float32)
        for _ in range(num_steps):
            logits = inputs @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
            velocity = 0.9 * velocity - 2 * (whitened @ errors)
            weights = weights + velocity
        return cls(weights.astype(np.float64))

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return self.weights.shape[1]

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.weights) - 1

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's unnormalized log probability for every partition."""
        return l2_normalize(vectors) @ self.weights[:-1] + self.weights[-1]

    def rank(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` partitions for each vector, most probable first."""
        return _top_k_indices(self.logits(vectors), k).astype(np.int32)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


@dataclass(frozen=True)
class NestedRouter:
    """A two-level router with one ``inner`` router for each ``outer`` partition.

    Inner partitions are numbered consecutively across routers. An inner partition's score is its
    outer partition's logit minus the gap between its own logit and the best among its siblings.
    The top ``k`` inner partitions therefore lie in the top ``k`` outer ones, so only those are
    probed.
    """

    outer: PartitionRouter
    inner: Sequence[PartitionRouter]

    @property
    def parts(self) -> int:
        """The total number of inner partitions."""
        return sum(router.parts for router in self.inner)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.outer.dimensions

    def rank(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` inner partitions for each vector, highest score first."""
        sizes = np.array([router.parts for router in self.inner])
        offsets = sizes_to_offsets(sizes)
        max_size = sizes.max()
        ranked = []
        batch_size = math.ceil(_MAX_SCORES_PER_BATCH / (min(k, len(sizes)) * max_size))
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            outer_logits = self.outer.logits(batch)
            probed = _top_k_indices(outer_logits, k)
            scores = np.full((*probed.shape, max_size), -np.inf)
            for partition in np.unique(probed):
                rows, probe_ranks = np.nonzero(probed == partition)
                inner_logits = self.inner[partition].logits(batch[rows])
                shift = outer_logits[rows, partition] - inner_logits.max(axis=1)
                scores[rows, probe_ranks, : sizes[partition]] = (
                    inner_logits + shift[:, None]
                )
            top_k = _top_k_indices(scores.reshape(len(batch), -1), min(k, offsets[-1]))
            ranked.append(
                offsets[np.take_along_axis(probed, top_k // max_size, 1)]
                + top_k % max_size
            )
        return np.vstack(ranked).astype(np.int32)


Router = PartitionRouter | NestedRouter
