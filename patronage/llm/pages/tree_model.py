"""Tree-structured conditional random field (CRF) with exact sum-product inference and maximum-likelihood training."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from patronage.llm.common.arrays import run_offsets


class Forest:
    """A batch of trees, grouped by depth for vectorized message passing. Nodes must be in preorder."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *levels = np.split(by_depth, run_offsets(depths[by_depth])[1:-1])
        # For each non-root level: its nodes, the start offset of each sibling group, and each group's parent.
        self.levels = [
            (nodes, starts := run_offsets(parents[nodes])[:-1], parents[nodes[starts]])
            for nodes in levels
        ]

    def over_subtrees(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Combine each node's value with those of all its descendants."""
        values = values.copy()
        for nodes, starts, parents in reversed(self.levels):
            values[parents] = combine(
                values[parents], combine.reduceat(values[nodes], starts)
            )
        return values

    def over_ancestors(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Combine each node's value with those of all its ancestors."""
        values = values.copy()
        for nodes, _, _ in self.levels:
            values[nodes] = combine(values[nodes], values[self.parents[nodes]])
        return values


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials, indexed by (feature, state) for nodes and (node kind, parent state, state) for edges.

    Each node has a row of feature indices in ``features`` and a node kind in ``kinds``.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, kinds: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each state at each node, given its whole tree."""
        return self._infer(forest, self.node_weights[features].sum(axis=1), kinds)[0]

    def _infer(
        self, forest: Forest, scores: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the joint parent-child marginals and the log partition function."""
        edge_potentials = np.exp(self.edge_weights)[kinds]
        beliefs = scores.copy()
        joint = np.zeros(edge_potentials.shape)

        def normalize(nodes: np.ndarray) -> float:
            max_scores = beliefs[nodes].max(axis=1, keepdims=True)
            weights = np.exp(beliefs[nodes] - max_scores)
            beliefs[nodes] = weights / (totals := weights.sum(axis=1, keepdims=True))
            return (max_scores + np.log(totals)).sum()

        # Upward pass: a node's belief summarizes its subtree, and its message scores each parent state against it.
        log_partition = 0.0
        for nodes, starts, parents in reversed(forest.levels):
            log_partition += normalize(nodes)
            pair_potentials = edge_potentials[nodes] * beliefs[nodes, None, :]
            messages = pair_potentials.sum(axis=2)
            joint[nodes] = pair_potentials / messages[:, :, None]
            beliefs[parents] += np.add.reduceat(np.log(messages), starts)
        log_partition += normalize(forest.roots)

        # Downward pass: each node receives its parent's marginal. Its own upward message was divided out above.
        for nodes, _, _ in forest.levels:
            joint[nodes] *= beliefs[forest.parents[nodes], :, None]
            beliefs[nodes] = joint[nodes].sum(axis=1)
        return beliefs, joint, log_partition

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        kinds: np.ndarray,
        states: np.ndarray,
        l2_penalty: float,
    ) -> TreeModel:
        """Return a model of the same shape, fitted to ``states`` by L2-regularized maximum likelihood."""
        has_parent = forest.parents >= 0
        edge_counts = np.zeros(self.edge_weights.shape)
        np.add.at(
            edge_counts,
            (kinds[has_parent], states[forest.parents[has_parent]], states[has_parent]),
            1,
        )
        one_hot_states = np.eye(self.node_weights.shape[1])[states]
        one_hot_kinds = np.eye(len(self.edge_weights))[kinds]
        design_matrix = np.zeros((len(features), len(self.node_weights)), np.float32)
        np.put_along_axis(design_matrix, features, 1, axis=1)

        def build_model(weights: np.ndarray) -> TreeModel:
            node_weights, edge_weights = np.split(weights, [self.node_weights.size])
            return TreeModel(
                node_weights.reshape(self.node_weights.shape),
                edge_weights.reshape(self.edge_weights.shape),
            )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(weights)
            scores = (design_matrix @ model.node_weights.astype(np.float32)).astype(
                float
            )
            marginals, joint, log_partition = model._infer(forest, scores, kinds)
            loss = (
                log_partition
                - (scores * one_hot_states).sum()
                - (model.edge_weights * edge_counts).sum()
            )
            node_gradient = design_matrix.T @ (marginals - one_hot_states).astype(
                np.float32
            )
            edge_gradient = np.tensordot(one_hot_kinds, joint, (0, 0)) - edge_counts
            gradient = np.concatenate([node_gradient.ravel(), edge_gradient.ravel()])
            return (
                loss + l2_penalty * weights @ weights / 2,
                gradient + l2_penalty * weights,
            )

        initial_weights = np.concatenate(
            [self.node_weights.ravel(), self.edge_weights.ravel()]
        )
        return build_model(_minimize_lbfgs(loss_and_gradient, initial_weights))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a convex, positive objective by L-BFGS with backtracking, until a step improves it by at most 0.1%."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / max(np.linalg.norm(gradient), 1)
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))

        while not (trial := objective(point - direction))[0] <= value:
            direction /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        point, (value, gradient) = point - direction, trial
        if improvement <= 1e-3 * value or direction @ grad_diff >= 0:
            return point
        history = [*history[-19:], (-direction, grad_diff)]
