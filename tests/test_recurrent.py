from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators import sequences
from spendlens.schema import SEQUENCE_CHANNELS


def _sig(x):
    return 1.0 / (1.0 + math.exp(-x))


def scalar_score(weights: dict, codes: list[list[int]], product: int, units: int) -> tuple[float, list[float]]:
    """A plain loop over the documented recurrence, written independently of the library."""
    length = len(codes[0])
    steps = []
    for t in range(length):
        x = []
        for ch, name in enumerate(SEQUENCE_CHANNELS):
            c = codes[ch][t]
            table = weights[f"embedding.{name}"]
            if c < 0 or c >= len(table):
                c = 0
            x.extend(table[c])
        steps.append(np.array(x))

    def direction(prefix, order):
        wi, wh = weights[f"{prefix}.input_weight"], weights[f"{prefix}.hidden_weight"]
        bi, bh = weights[f"{prefix}.input_bias"][0], weights[f"{prefix}.hidden_bias"][0]
        h = np.zeros(128)
        out = [None] * length
        for t in order:
            a = wi @ steps[t] + bi
            b = wh @ h + bh
            r = np.array([_sig(v) for v in a[:128] + b[:128]])
            z = np.array([_sig(v) for v in a[128:256] + b[128:256]])
            n = np.tanh(a[256:] + r * b[256:])
            h = (1 - z) * n + z * h
            out[t] = h
        return out

    fwd = direction("gru.forward", range(length))
    bwd = direction("gru.backward", range(length - 1, -1, -1))
    states = np.array([np.concatenate([fwd[t], bwd[t]]) for t in range(length)])
    pooled = np.concatenate([states.max(axis=0), states.mean(axis=0), weights["embedding.product"][product]])
    hidden = np.maximum(weights["top.hidden_weight"] @ pooled + weights["top.hidden_bias"][0], 0)
    score = float(weights["top.output_weight"][0] @ hidden + weights["top.output_bias"][0][0])
    assert len(hidden) == units
    return score, list(pooled)


def _weights(spark, folder, model):
    rows = spark.read.parquet(f"{folder}/rnn_weights.parquet").filter(F.col("model") == model).collect()
    by = {}
    for r in rows:
        by.setdefault(r.tensor, {})[r.row] = r.weights
    return {k: np.array([v[i] for i in sorted(v)], dtype=float) for k, v in by.items()}


@pytest.fixture(scope="module")
def prepared(spark, small):
    return jobs._prepared(spark, small).cache()


def test_score_job_writes_one_csv_per_model(spark, small):
    out = jobs.score_sequence_models(spark, small)
    models = sorted(r.model for r in out.select("model").distinct().collect())
    assert models == ["nn_mod1", "nn_mod2", "nn_mod3"]
    n_prepared = jobs._prepared(spark, small).count()
    assert out.count() == 3 * n_prepared
    assert sequences.PREPARED_COLUMNS[0] == "app_id"
