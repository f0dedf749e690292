"""Overlapping vector clustering by residual quantization with a fixed-size codebook.

Each codebook level holds the k-means centroids of the residuals from the previous levels. A cluster's centroid is the
sum of one centroid from each of the first `depth` levels, so a small codebook represents `BRANCHING_FACTOR ** depth`
clusters.
"""

import numpy as np

BRANCHING_FACTOR = 8

_KMEANS_STEPS = 8

# Safety margin on the core's cosine threshold, well above floating-point rounding error.
_CORE_MARGIN = 1e-9


def fit_codebook(sample: np.ndarray, levels: int, min_cosine: float) -> np.ndarray:
    """Fit centroids to a sample of unit vectors and return them indexed by level and branch.

    Near-duplicates count once. A large group of them would otherwise attract several centroids and be split up.
    """
    sample = sample.astype(np.float32)
    sample = sample[
        [
            not (sample[:row] @ vector >= min_cosine).any()
            for row, vector in enumerate(sample)
        ]
    ]
    rng, residuals = np.random.default_rng(0), sample
    codebook = np.empty((levels, BRANCHING_FACTOR, sample.shape[1]), np.float32)
    for centroids in codebook:
        centroids[:] = residuals[
            rng.choice(
                len(sample), BRANCHING_FACTOR, replace=len(sample) < BRANCHING_FACTOR
            )
        ]
        for _ in range(_KMEANS_STEPS):
            nearest = np.argmin(
                (centroids**2).sum(axis=1) - 2 * residuals @ centroids.T, axis=1
            )
            for branch in np.unique(nearest):
                centroids[branch] = residuals[nearest == branch].mean(axis=0)
        residuals = residuals - centroids[nearest]
    return codebook


def find_nearest_clusters(
    vectors: np.ndarray, codebook: np.ndarray, overlap: int
) -> np.ndarray:
    """Return the sorted ids of up to `overlap` nearby clusters per vector, using beam search over the levels."""
    rows = np.arange(len(vectors))[:, None]
    residuals = pad_or_truncate(vectors, codebook.shape[2]).astype(np.float32)[
        :, None, :
    ]
    cluster_ids = np.zeros((len(vectors), 1), np.int64)
    for centroids in codebook:
        errors = (
            (residuals**2).sum(axis=2, keepdims=True)
            - 2 * residuals @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        path, branch = np.divmod(
            np.argsort(errors.reshape(len(vectors), -1), axis=1)[:, : 2 * overlap],
            BRANCHING_FACTOR,
        )
        residuals = residuals[rows, path] - centroids[branch]
        cluster_ids = cluster_ids[rows, path] * BRANCHING_FACTOR + branch
    return np.sort(cluster_ids[:, :overlap], axis=1)


def find_group_centroids(
    sample: np.ndarray, min_cosine: float, min_members: float
) -> np.ndarray:
    """Return the unit centroid of each near-duplicate group larger than `min_members` in a sample of unit vectors."""
    centroids = []
    unassigned = np.ones(len(sample), bool)
    for row, vector in enumerate(sample):
        if unassigned[row]:
            members = unassigned & (sample @ vector >= min_cosine)
            unassigned &= ~members
            if members.sum() > max(min_members, 1):
                total = sample[members].sum(axis=0)
                centroids.append(total / np.linalg.norm(total))
    return np.reshape(centroids, (-1, sample.shape[1]))


def assign_core_ids(
    vectors: np.ndarray, centroids: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return each unit vector's core id: the 1-based index of the first centroid within range, or 0 if there is none.

    The range is half the angle given by `min_cosine`. By the triangle inequality, any two vectors in the same core
    therefore have a cosine similarity of at least `min_cosine`.
    """
    in_core = (
        vectors @ centroids.reshape(-1, vectors.shape[1]).T
        >= np.sqrt((1 + min_cosine) / 2) + _CORE_MARGIN
    )
    return np.pad(in_core, [(0, 0), (1, 0)]).argmax(axis=1)


def pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `dim` dimensions so that one codebook works for vectors of any length."""
    return np.pad(vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))])
