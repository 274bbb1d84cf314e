import math

import numpy as np
import pytest

from tidemark.llm import quality

GOOD = "The river rose in spring, and the town moved its boats to the upper bank. Nobody was surprised by {}."
BAD = "BUY {} NOW!!! $$$ CLICK $$$ BUY BUY BUY 777 >>> {}"


def plain_log_density(x, mean, spread):
    """The log density of a Gaussian, without factors or constants computed before."""
    off = x - mean
    return -(off @ np.linalg.solve(spread, off) + np.linalg.slogdet(spread)[1] + len(x) * math.log(2 * math.pi)) / 2


@pytest.fixture(scope="module")
def labelled():
    """Made-up documents with their labels, a repeated label among them."""
    texts = [(k, (GOOD if k % 2 else BAD).replace("{}", f"rain{'s' * (k % 7)} and wind " * (k % 5 + 1))) for k in range(60)]
    return texts + [(60, None), (61, ""), (62, "x" * 50_000)], [(k, k % 2) for k in range(60)] + [(3, 1), (61, 0), (5, None), (999, 1)]


def test_scores_follow_plain_log_densities(spark, labelled):
    texts, labels = labelled
    docs, marks = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.fit(docs, marks)
    x = dict(zip([k for k, _ in texts], quality.statistics([t or "" for _, t in texts])))
    seen = {c: np.array([x[k] for k, label in labels if label == c and k in x]) for c in (0, 1)}
    spreads = {c: np.cov(v.T, bias=True) for c, v in seen.items()}
    pooled = sum(len(v) * spreads[c] for c, v in seen.items()) / sum(map(len, seen.values()))
    pooled = (1 - quality.TO_DIAGONAL) * pooled + quality.TO_DIAGONAL * np.diag(np.diag(pooled)) + 1e-3 * np.eye(len(pooled))
    spreads = {c: (1 - quality.TO_POOLED) * s + quality.TO_POOLED * pooled for c, s in spreads.items()}
    scored = {r.doc_id: r.score for r in docs.select("doc_id", quality.score(docs.text, model).alias("score")).collect()}
    assert len(scored) == len(texts)
    for k, got in scored.items():
        raw = plain_log_density(x[k], seen[1].mean(0), spreads[1]) - plain_log_density(x[k], seen[0].mean(0), spreads[0])
        raw = min(max(raw, -quality.CLIP), quality.CLIP)
        assert got == pytest.approx(1 / (1 + math.exp(-model.slope * raw - model.shift)), abs=1e-6)
    assert scored[60] == scored[61]
    assert all((scored[k] >= quality.GOOD) == bool(k % 2) for k in range(60))


def test_missing_class_and_empty_tables(spark, labelled):
    docs = spark.createDataFrame(labelled[0], "doc_id long, text string")
    for labels, kept in (([(1, 1), (3, 1)], len(labelled[0])), ([(2, 0)], 0), ([], len(labelled[0]))):
        model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert quality.keep_good(docs, model).count() == kept
    assert quality.keep_good(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50 and sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.97 * len(rows)
