"""Helpers for building small embedding tables in tests."""

import math

import numpy as np

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]

# All column names that the vector operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id vector digest node copies keys bucket segment n_links component_id kept is_anchor depth"
    " planes bands rank score tile task row column anchor_id _salt a.b"
).split()


def make_embeddings_df(spark, rows):
    """Create a DataFrame from (id, vector, label) rows and add columns with conflicting names."""
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_vector_at_cosine(
    rng: np.random.Generator, centre: np.ndarray, cosine: float
) -> np.ndarray:
    """Generate a random unit vector with the given cosine similarity to ``centre``."""
    centre = centre / np.linalg.norm(centre)
    orthogonal = rng.standard_normal(len(centre))
    orthogonal -= (orthogonal @ centre) * centre
    return cosine * centre + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )
