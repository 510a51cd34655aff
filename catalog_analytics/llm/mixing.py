"""Mix a corpus to target weights per domain when documents only probably belong to one."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.features import ngram_slots
from catalog_analytics.llm.linear import LinearModel
from catalog_analytics.llm.quality import fit_models
from catalog_analytics.session import checkpoint_root

#: Projected-gradient steps at most, and the share of all tokens by which a domain may miss its target.
STEPS = 30
TOLERANCE = 1e-4


def fit_domains(labelled: DataFrame, docs: DataFrame | None = None) -> dict[str, LinearModel]:
    """A classifier per domain from a table with columns ``text`` and ``domain``, or ``doc_id`` and ``domain``.

    In the latter case ``docs`` has the texts by ``doc_id``. Rows without a
    domain or a document are left out. All models are trained on one bounded
    sample, as in ``fit_models``.
    """
    rows = labelled.filter("domain is not null").select("text" if docs is None else "doc_id", F.col("domain").alias("label"))
    known = rows if docs is None else rows.join(docs.select("doc_id"), "doc_id", "left_semi")
    names = sorted(row["label"] for row in known.select("label").distinct().collect())
    return fit_models(rows, names, docs=docs)


def domain_posteriors(docs: DataFrame, models: Mapping[str, LinearModel], text_column: str = "text") -> DataFrame:
    """Add ``tokens``, the words and symbol runs of the text, and ``posteriors``, one share per domain, summing to 1."""
    ordered = list(models.values())

    @F.pandas_udf("tokens long, posteriors array<double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        tokens, shares = [], []
        for slots in texts.map(ngram_slots):
            distinct = np.unique(slots)
            chances = np.array([model.probability(distinct) for model in ordered])
            tokens.append((len(slots) + 1) // 2)  # n words have n - 1 pairs
            shares.append(chances / chances.sum())
        return pd.DataFrame({"tokens": tokens, "posteriors": shares})

    found = docs.withColumn("_found", predict(F.col(text_column)))
    return found.select(*[c for c in docs.columns if c not in ("tokens", "posteriors")], "_found.tokens", "_found.posteriors")


def _rate(steps: list[np.ndarray], most: float) -> Column:
    """A document's rate after the given steps: from 1, each goes down the gradient and stays from 0 to ``most``."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.col("posteriors")[i] * float(x) for i, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), F.least(F.lit(most), rate - change))
    return rate


def _within_limits(shares: np.ndarray, present: np.ndarray, limited: list[int]) -> np.ndarray:
    """Shares in which limited domains get no more than they have; the others divide the rest in proportion."""
    free = np.setdiff1d(np.arange(len(shares)), limited)
    if not limited or not present.sum() or not shares[free].sum():
        return shares
    found = shares.copy()
    found[limited] = np.minimum(shares[limited], present[limited] / present.sum())
    found[free] *= (1 - found[limited].sum()) / shares[free].sum()
    return found


def fit_rates(posteriors: DataFrame, weights: list[float], repeats: bool = True, limited: Collection[int] = ()) -> Column:
    """A column expression for each document's rate, 0 or more.

    ``posteriors`` has columns ``tokens`` and ``posteriors``; ``weights`` are
    the domains' shares, summing to 1. The squared error between the tokens
    wanted per domain and those expected (rate times tokens times posterior,
    summed over documents) falls by projected-gradient steps from a rate of 1
    for all. A step is a vector with one number per domain, scaled by the
    curvature over the documents that can still follow it. Each pass over the
    documents sums a few numbers; a document's rate follows from the steps so
    far, so none is stored.

    With ``repeats`` the mixture has as many tokens as the corpus. Without, no
    rate exceeds 1, and the mixture is as large as the scarcest domain allows;
    that shrinks between steps, as the other domains' documents hold some of it.
    The weights at the places ``limited`` are upper limits: a domain that has
    less keeps its present share, so its scarcity shrinks no other domain.
    """
    size, shares, steps = len(weights), np.array(weights, float), []
    most = float("inf") if repeats else 1.0
    total, error = None, np.inf
    for _ in range(STEPS):
        rated = posteriors.withColumn("rate", _rate(steps, most))
        sums = [F.sum(F.col("rate") * F.col("tokens") * F.col("posteriors")[i]) for i in range(size)]
        sums += [
            F.sum(F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0) * F.col("posteriors")[i] * F.col("posteriors")[j])
            for i in range(size)
            for j in range(size)
        ]
        row = np.array([x or 0.0 for x in rated.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()])
        expected = row[:size]
        if total is None:
            shares = _within_limits(shares, expected, list(limited))
        if total is None or not repeats:
            total = expected.sum() if repeats else min(e / s for e, s in zip(expected, shares, strict=True) if s > 0)
        wanted = total * shares
        excess = expected - wanted
        before, error = error, np.abs(excess).max(initial=0)
        if min(error, abs(error - before)) <= TOLERANCE * wanted.sum():
            break
        steps.append(np.linalg.pinv(row[size:].reshape(size, size), rcond=1e-9) @ excess)
    return _rate(steps, most)


def mix_domains(
    docs: DataFrame,
    models: Mapping[str, LinearModel],
    weights: Mapping[str, float],
    repeats: bool = True,
    limited: Collection[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``tokens``, ``posteriors``, ``rate`` and ``copies`` so that domains get shares by ``weights``.

    Weights count in proportion to their sum. With ``repeats`` false no document
    is used twice, and the mixture shrinks instead (``fit_rates``). For domains
    in ``limited`` the weight is an upper limit. ``copies`` is the rate rounded
    up or down by a hash of the id, so that its mean is the rate. Domains
    without a weight get none.
    Null and empty texts have no tokens and keep the rate of their posteriors.
    Repeated rows get equal rates; existing columns of these names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    known = domain_posteriors(docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")), models, "_text")
    totals = known.select("tokens", "posteriors").checkpoint()
    whole = sum(weights.get(name, 0) for name in models)
    places = [place for place, name in enumerate(models) if name in limited]
    rate = fit_rates(totals, [weights.get(name, 0) / whole for name in models], repeats, places) if whole else F.lit(0.0)
    chance = F.pmod(F.xxhash64(id_column, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    rated = domain_posteriors(docs, models, text_column).withColumn("rate", rate)
    return rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
