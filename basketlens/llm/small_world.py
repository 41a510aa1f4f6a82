"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Nodes lie in random order, so the first sixteenth of a layer can serve as the
layer above it. Each node keeps links to near nodes that are not near each other,
which leads out of dense groups. A search starts on the smallest layer and keeps
the nearest nodes seen so far, its beam, until all of them have been expanded.
"""

from __future__ import annotations

import numpy as np

#: Links that a new node chooses, and links that a node keeps.
CHOSEN, KEPT = 12, 24
#: Each layer has this many times the nodes of the one above it.
LAYER_FACTOR = 16
BUILD_BEAM = 32
#: Nodes of a beam that are expanded in one step.
STEP = 4
#: Queries searched at once, and nodes inserted at once.
CHUNK, BATCH = 256, 1_024
FIRST_BEAM = 32
#: Share of the probes' near vectors that a beam must find.
AUDIT_RECALL, PROBES = 0.99, 256


class SmallWorld:
    """The graph of one shard. ``vectors`` are unit rows in random order."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.links = links or []
        if links is None:
            sizes = [len(vectors)]
            while sizes[-1] > LAYER_FACTOR:
                sizes.append(sizes[-1] // LAYER_FACTOR)
            # A node without other links points at itself.
            self.links = [np.repeat(np.arange(n, dtype=np.int32)[:, None], KEPT, axis=1) for n in sizes]
            for layer in range(len(sizes) - 1, -1, -1):
                self._insert_all(layer)

    def _insert_all(self, layer: int) -> None:
        low, size = 0, len(self.links[layer])
        while low < size:
            high = min(size, max(2 * low, 64), low + BATCH)
            new = np.arange(low, high)
            within = self.vectors[low:high] @ self.vectors[low:high].T
            np.fill_diagonal(within, -np.inf)
            mates = np.argsort(-within, axis=1)[:, :CHOSEN]
            found = [low + mates, self._search(self.vectors[low:high], BUILD_BEAM, layer)[0]] if low else [low + mates]
            candidates = np.concatenate(found, axis=1)
            self.links[layer][low:high, :CHOSEN] = chosen = self._diverse(new, candidates, CHOSEN)
            self._link_back(layer, np.repeat(new, CHOSEN), chosen.ravel())
            low = high

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """k of the candidates of each node: nearest first, those nearer to a chosen one last."""
        result = np.empty((len(nodes), k), np.int32)
        for start in range(0, len(nodes), CHUNK):
            own, ids = nodes[start : start + CHUNK], np.sort(candidates[start : start + CHUNK], axis=1)
            vectors = self.vectors[ids]
            near = np.einsum("bcd,bd->bc", vectors, self.vectors[own])
            near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
            near[ids == own[:, None]] = -np.inf
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            vectors = np.take_along_axis(vectors, order[:, :, None], 1)
            between = vectors @ vectors.transpose(0, 2, 1)
            taken = np.zeros(near.shape, bool)
            for c in range(near.shape[1]):
                blocked = (taken[:, :c] & (between[:, c, :c] > near[:, c, None])).any(axis=1)
                taken[:, c] = ~blocked & (taken[:, :c].sum(axis=1) < k) & (near[:, c] > -np.inf)
            best = np.argsort(~taken, axis=1, kind="stable")[:, :k]
            picked = np.where(np.take_along_axis(near, best, 1) > -np.inf, np.take_along_axis(ids, best, 1), own[:, None])
            result[start : start + CHUNK, : picked.shape[1]] = picked
            result[start : start + CHUNK, picked.shape[1] :] = own[:, None]
        return result

    def _link_back(self, layer: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Offer each chosen node a link to the one that chose it; the nearest offers are weighed with its links."""
        near = np.einsum("nd,nd->n", self.vectors[sources], self.vectors[targets])
        order = np.lexsort((-near, targets))
        sources, targets = sources[order], targets[order]
        nodes, first, group = np.unique(targets, return_index=True, return_inverse=True)
        place = np.arange(len(targets)) - first[group]
        offers = np.repeat(nodes[:, None], KEPT, axis=1)
        offers[group[place < KEPT], place[place < KEPT]] = sources[place < KEPT]
        self.links[layer][nodes] = self._diverse(nodes, np.concatenate([self.links[layer][nodes], offers], axis=1), KEPT)

    def _search(self, queries: np.ndarray, beam: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and similarities (-inf for none) of the beam of each query on a layer."""
        parts = []
        for start in range(0, len(queries), CHUNK):
            some = queries[start : start + CHUNK]
            ids = np.zeros((len(some), 1), np.int64)
            for above in range(len(self.links) - 1, layer, -1):
                ids = self._beam(some, ids, STEP, above)[0]
            parts.append(self._beam(some, ids, beam, layer))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _beam(self, queries: np.ndarray, entries: np.ndarray, beam: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        links, n = self.links[layer], len(queries)
        seen = np.zeros((n, len(links)), bool)
        ids, near = np.zeros((n, beam), np.int64), np.full((n, beam), -np.inf, np.float32)
        is_open = np.zeros((n, beam), bool)
        rows, new = np.arange(n), entries
        while len(rows):
            new = np.sort(new, axis=1)
            fresh = ~seen[rows[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows[:, None], new] = True
            similar = np.einsum("bwd,bd->bw", self.vectors[new], queries[rows])
            similar[~fresh] = -np.inf
            all_ids, all_near = np.concatenate([ids[rows], new], 1), np.concatenate([near[rows], similar], 1)
            all_open = np.concatenate([is_open[rows], fresh], 1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            ids[rows], near[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_near, best, 1)
            is_open[rows] = np.take_along_axis(all_open, best, 1) & (near[rows] > -np.inf)
            rows = rows[is_open[rows].any(axis=1)]
            waiting = np.where(is_open[rows], near[rows], -np.inf)
            step = np.argpartition(-waiting, STEP - 1, axis=1)[:, :STEP] if beam > STEP else np.tile(np.arange(beam), (len(rows), 1))
            going = np.take_along_axis(waiting, step, 1) > -np.inf
            # A place without a waiting node repeats the first link of node 0, which costs one look.
            expanded = np.where(going, np.take_along_axis(ids[rows], step, 1), 0)
            is_open[rows[:, None], step] = False
            new = links[expanded].reshape(len(rows), step.shape[1] * KEPT)
        return ids, near

    def audited_beam(self, least: float) -> int:
        """The smallest beam, doubled from FIRST_BEAM, that finds the near vectors of probes.

        Probes are vectors of the shard moved until their similarity to where
        they were is little above ``least``; their true neighbours come from a full product.
        """
        rng = np.random.default_rng(0)
        origin = self.vectors[rng.integers(0, len(self.vectors), PROBES)]
        away = rng.standard_normal(origin.shape).astype(np.float32)
        away -= (away * origin).sum(axis=1, keepdims=True) * origin
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
        similar = (1 + 3 * least) / 4
        probes = similar * origin + np.float32(np.sqrt(1 - similar**2)) * away
        truth = (probes @ self.vectors.T).max(axis=1)
        beam = FIRST_BEAM
        while beam < len(self.vectors):
            found = self._search(probes, beam)[1].max(axis=1)
            if (found >= truth - 1e-5).mean() >= AUDIT_RECALL:
                return beam
            beam *= 2
        return len(self.vectors)

    def within(self, queries: np.ndarray, least: float, beam: int) -> list[np.ndarray]:
        """Nodes found at ``least`` similarity or more of each query.

        A beam that holds nothing below ``least`` may have left nodes out, so that
        query is searched again with twice the beam, and against every node once
        the beam would hold an eighth of them.
        """
        result: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
        waiting = np.arange(len(queries))
        while len(waiting):
            full = []
            for start in range(0, len(waiting), CHUNK):
                some = waiting[start : start + CHUNK]
                if 8 * beam >= len(self.vectors):
                    near = queries[some] @ self.vectors.T
                    for q, row in zip(some, near):
                        result[q] = np.flatnonzero(row >= least)
                    continue
                ids, near = self._search(queries[some], beam)
                for q, nodes, row in zip(some, ids, near):
                    result[q] = nodes[row >= least]
                full.append(some[near.min(axis=1) >= least])
            waiting = np.concatenate(full) if full else waiting[:0]
            beam *= 2
        return result
