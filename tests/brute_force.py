"""Brute-force reference implementations in pandas and numpy, for results that cannot be expressed in SQL."""

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd

from tests.support import run_sql
from vigia.plain_sql import load_sql
from vigia.text.cleaning import STOP_WORDS


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_sql(load_sql(name), data_dir))


def clean_words(title: str | None) -> list[str]:
    text = (title or "").lower()
    for noise_pattern in (
        r"\b(?:inc|ic|team|vm|srv|host|id)[\s_-]*\d+[a-z0-9_-]*\b",
        r"https?://\S+|\S+@\S+",
    ):
        text = re.sub(noise_pattern, " ", text)
    ascii_text = "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))
    return [
        word for word in re.findall("[a-z]{3,}", ascii_text) if word not in STOP_WORDS
    ]


def count_ngrams(words: list[str], config: str) -> Counter:
    if config == "char_3_5":
        padded = [f" {word} " for word in words]
        return Counter(
            word[i : i + n]
            for word in padded
            for n in (3, 4, 5)
            for i in range(len(word) - n + 1)
        )
    lengths = range(1, int(config[-1]) + 1)
    return Counter(
        " ".join(words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)
    )


def tfidf(titles: pd.Series, config: str = "word_1_2") -> pd.DataFrame:
    """Return the L2-normalized TF-IDF matrix, with one row per title and one column per term."""
    documents = [count_ngrams(clean_words(title), config) for title in titles]
    doc_freq = Counter(term for document in documents for term in document)
    n = len(documents)
    min_df, max_df = (3, n) if config == "char_3_5" else (2, 0.98 * n)
    idf = {
        term: 1 + math.log((1 + n) / (1 + count))
        for term, count in doc_freq.items()
        if min_df <= count <= max_df
    }
    weights = [
        {t: (1 + math.log(count)) * idf[t] for t, count in doc.items() if t in idf}
        for doc in documents
    ]
    vectors = pd.DataFrame(weights, index=titles.index).fillna(0.0)
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0).fillna(0.0)


def standardised_features(data_dir: str) -> pd.DataFrame:
    """Return the dense standardised feature matrix, indexed by ticket number."""
    matrix = pd.get_dummies(
        run_reference_sql("clustering_features", data_dir).set_index("numero")
    ).astype(float)
    return ((matrix - matrix.mean()) / matrix.std(ddof=0)).fillna(0.0)


def centroid_distances(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its assigned centroid and to the nearest centroid."""
    clusters, assignments = np.unique(labels, return_inverse=True)
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in clusters
        ]
    )
    return distances[assignments, np.arange(len(points))], distances.min(axis=0)


def silhouette(distances: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for point_distances, label in zip(distances, labels):
        n_peers = (labels == label).sum() - 1
        intra = point_distances[labels == label].sum() / max(n_peers, 1)
        inter = min(
            point_distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_peers and max(intra, inter) > 1e-12
            else 0
        )
    return np.mean(scores)


def cosine_cluster_metrics(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float | None]:
    """Return the silhouette, Davies-Bouldin and Calinski-Harabasz scores, excluding zero vectors."""
    labels, vectors = labels[vectors.any(axis=1)], vectors[vectors.any(axis=1)]
    clusters = [vectors[labels == label] for label in np.unique(labels)]
    centroids = [cluster.mean(axis=0) for cluster in clusters]
    scatters = [
        np.linalg.norm(cluster - centroid, axis=1).mean()
        for cluster, centroid in zip(clusters, centroids)
    ]
    stats = list(zip(centroids, scatters))
    max_similarities = [
        max(
            (
                (scatter_a + scatter_b) / dist
                if (dist := np.linalg.norm(a - b)) > 1e-9
                else 0
            )
            for b, scatter_b in stats
        )
        for a, scatter_a in stats
    ]
    within_ss = sum(
        ((cluster - centroid) ** 2).sum()
        for cluster, centroid in zip(clusters, centroids)
    )
    between_ss = ((vectors - vectors.mean(axis=0)) ** 2).sum() - within_ss
    ratio = (
        between_ss / (len(clusters) - 1) / (within_ss / (len(vectors) - len(clusters)))
        if within_ss > 1e-9
        else None
    )
    return silhouette(1 - vectors @ vectors.T, labels), np.mean(max_similarities), ratio


def auc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def is_about_a_fifth(mask: pd.Series) -> bool:
    return abs(mask.sum() - len(mask) / 5) <= 2 * math.sqrt(len(mask))
