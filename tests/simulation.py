"""Simulated index stays and shared assertions for the model tests."""

import numpy as np
import pandas as pd
import pyarrow as pa

from wardspan.cohort.assembly import RISK_TERMS

TERMS = list(RISK_TERMS)


def expit(x):
    return 1 / (1 + np.exp(-x))


def simulate_index_stays(
    n_stays: int, seed: int = 0, site_spread: float = 0.7
) -> pd.DataFrame:
    """Generate synthetic index stays with tied survival times and about a third of rows at one site."""
    rng = np.random.default_rng(seed)
    category = rng.choice(3, n_stays, p=[0.55, 0.1, 0.35])
    stays = pd.DataFrame(
        {
            "person_id": np.arange(n_stays) - n_stays // 2,
            "src_name": np.maximum(rng.integers(-1, 8, n_stays), 1).astype("int32"),
            "age_decades": rng.integers(-40, 35, n_stays) / 10,
            "comorbidity_score": rng.poisson(1.5, n_stays),
            "male": rng.integers(0, 2, n_stays),
            "icu_procedure": rng.integers(0, 2, n_stays),
            "vasopressor": rng.integers(0, 2, n_stays),
            "hypoglycemic": (category == 1).astype(int),
            "hyperglycemic": (category == 2).astype(int),
            "twa_glucose": np.array([120.0, 50.0, 250.0])[category],
            "glucose_category_twa": np.array(
                ["Normal", "Hypoglycemic", "Hyperglycemic"]
            )[category],
        }
    )
    mortality_logit = stays[TERMS] @ [0.3, 0.1, 0.2, 0.3, 0.6, 0.8, 0.7] - 2.2
    mortality_logit += site_spread * rng.normal(size=9)[stays.src_name]
    insulin_logit = 2 * stays.hyperglycemic + 0.1 * stays.age_decades - 1
    stays["insulin"] = (rng.random(n_stays) < expit(insulin_logit)).astype(int)
    stays["status"] = (rng.random(n_stays) < expit(mortality_logit)).astype(int)
    stays["survival_time"] = np.where(
        stays.status, rng.integers(0, 449, n_stays) / 16, 28.0
    )
    return stays


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_pandas(df, sort_column: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(sort_column, ignore_index=True)


def assert_good_clusters(vectors: np.ndarray, labels: np.ndarray) -> None:
    n_clusters = min(4, len(np.unique(vectors, axis=0)))
    assert sorted(set(labels)) == list(range(1, n_clusters + 1))
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(1, n_clusters + 1)]
    )
    assert (np.diff(centroids.sum(axis=1)) >= -1e-9).all()
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(labels)), labels - 1]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.98
    baseline_bands = np.array_split(
        vectors[np.argsort(vectors.sum(axis=1))], n_clusters
    )
    assert (
        assigned_sq_distances.sum()
        <= sum(((band - band.mean(axis=0)) ** 2).sum() for band in baseline_bands)
        + 1e-9
    )
