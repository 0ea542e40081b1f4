"""IVF-PQ: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEWORDS = 256
_KMEANS_PASSES = 6
_POINTS_PER_CENTRE = 24
_PROBE_TRIALS = 4096
_CHUNK_ROWS = 1024
# Tolerance for float32 rounding error in distances.
_ROUNDING = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """Centroids of the inverted lists and a residual codebook for each subspace.

    Accepts unit vectors of any dimension and zero-pads or truncates them to the fitted dimension.
    Truncation can only reduce distances, so it may add candidates but never drops any.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "Quantiser":
        """Train on a non-empty, randomly ordered sample of unit vectors."""
        sample = _resize_vectors(
            sample, -(-sample.shape[1] // _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH
        )
        centroids = _kmeans(sample, n_lists)
        residuals = _split_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        return cls(
            centroids,
            np.stack([_kmeans(subspace, _CODEWORDS) for subspace in residuals]),
        )

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many lists to probe to reach `recall` for neighbours at similarity `cosine`.

        Each trial rotates a sample vector towards another until it has that similarity to the
        original, then checks which list it is assigned to. Closer neighbours have higher recall.
        """
        rng = np.random.default_rng(0)
        queries, targets = sample[rng.integers(len(sample), size=(2, _PROBE_TRIALS))]
        orthogonal = targets - queries * (targets * queries).sum(1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING
        )
        list_ids = self.nearest_lists(
            cosine * queries + np.sqrt(1 - cosine**2) * orthogonal, 1
        )
        distances = _relative_squared_distances(self._fitted(queries), self.centroids)
        ranks = (distances <= np.take_along_axis(distances, list_ids, 1)).sum(1)
        return int(np.quantile(ranks, recall, method="higher"))

    def nearest_lists(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ids of the `n_probes` nearest lists for each vector, nearest first."""
        distances = _relative_squared_distances(self._fitted(vectors), self.centroids)
        return np.argsort(distances, axis=1, kind="stable")[:, :n_probes]

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and its quantisation error."""
        residuals = _split_subspaces(self._fitted(vectors) - self.centroids[list_ids])
        codes = np.stack(
            [_find_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = residuals - np.take_along_axis(self.codebooks, codes[:, :, None], 1)
        return codes.T.astype(np.uint8, order="C"), np.sqrt((errors**2).sum((0, 2)))

    def within(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return whether each code in a list (rows) is within its radius of each query (columns).

        Uses asymmetric distance computation: queries are not quantised, and each code costs one
        lookup per subspace in the query-to-codeword distance tables.
        """
        residuals = self._fitted(queries) - self.centroids[list_id]
        squared_distances = np.tile((residuals**2).sum(1), (len(codes), 1))
        for subspace, codebook, subcodes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            distance_table = (codebook**2).sum(
                1, keepdims=True
            ) - 2 * codebook @ subspace.T
            squared_distances += distance_table[subcodes]
        return squared_distances <= radii[:, None] ** 2 + _ROUNDING

    def _fitted(self, vectors: np.ndarray) -> np.ndarray:
        return _resize_vectors(vectors, self.centroids.shape[1])


def _resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, _SUBSPACE_WIDTH).transpose(1, 0, 2).copy()


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared point-to-centroid distances minus each point's squared norm."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(1)
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    return np.concatenate(
        [_relative_squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    points = points[: _POINTS_PER_CENTRE * max(n_clusters, _CODEWORDS)]
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_PASSES):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
