"""Quality scores learned from preferences between documents (Bradley-Terry).

Among labelled documents, each good one is preferred to each bad one.  The
chance of a preference is the logistic function of the difference of two scores,
and a score is a weighted sum of a text's ``SHARES`` and their squares; so the
weights are those of a logistic regression on differences.  Every labelled document
is compared with several of the other kind.  The threshold is the quantile of the scores
that leaves as many labelled documents below as are bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.columns import free_name
from linkrank.llm.numbering import number_rows
from linkrank.llm.text_stats import SHARES, labelled_shares, shares, with_text_stats
from linkrank.session import Scratch

#: Each document of the more frequent kind is compared with so many of the other, and with more while there are few pairs in all.
TURNS = 3
PAIRS = 100_000
ACCEPTED = 0.3


@dataclass(frozen=True)
class Ranking:
    """Weights of a fitted score; ``accepted`` is the score at the threshold."""

    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    threshold: float

    def score(self, x: list[Column]) -> Column:
        """A score from 0 to 1 that is ``ACCEPTED`` at the threshold."""
        total = F.lit(-self.threshold)
        for z, w in zip(_features(x, self.mean, self.scale), self.weights):
            total += z * F.lit(w)
        return 1 / (1 + F.exp(-total) * F.lit((1 - ACCEPTED) / ACCEPTED))


def _features(x: list[Column], mean: Sequence[float], scale: Sequence[float]) -> list[Column]:
    """Shares in units of their spread, and their squares."""
    scaled = [F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (c - m) / s)) for c, m, s in zip(x, mean, scale)]
    return [*scaled, *(z * z for z in scaled)]


def fit_ranking(rows: DataFrame) -> Ranking:
    """Fit a ranking to all ``rows``: ``doc_id``, ``label`` (1 is good) and shares ``x``.

    Without both kinds of labels no pair exists; then all documents score alike
    and are accepted.
    """
    scratch = Scratch()
    rows = scratch.cut(rows.select("doc_id", (F.col("label") == 1).alias("good"), "x"))
    x = [F.col("x")[i] for i in range(len(SHARES))]
    good, bad, *spread = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.mean, x), *map(F.stddev_pop, x)).first()
    if not good or not bad:
        scratch.close()
        zeros = (0.0,) * len(SHARES)
        return Ranking(zeros, (1.0,) * len(SHARES), zeros * 2, 0.0)
    mean, scale = tuple(spread[: len(x)]), tuple(s + 1e-6 for s in spread[len(x) :])
    features = rows.select("good", F.xxhash64("doc_id").alias("hash"), F.array(*_features(x, mean, scale)).alias("z"))
    mixed = number_rows(features, ["good"], ["hash"], scratch)
    many, few = max(good, bad), min(good, bad)
    turns = min(few, max(TURNS, -(-PAIRS // many)))
    often = F.col("good") == F.lit(good >= bad)
    turn = F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))
    ones = mixed.where(often).select("at", F.col("z").alias("one"), turn.alias("turn")).select(((F.col("at") + F.col("turn")) % few).alias("at"), "one")
    pairs = ones.join(mixed.where(~often).select("at", F.col("z").alias("other")), "at")
    # Each pair is taken both ways round, as a regression needs both outcomes.
    ways = pairs.select("one", "other", F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("way"))
    apart = F.zip_with("one", "other", lambda a, b: (a - b) * F.col("way")).alias("apart")
    better = (F.col("way") == F.lit(1.0 if good >= bad else -1.0)).cast("double").alias("label")
    data = scratch.cut(ways.select(apart, better))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3, tol=1e-8).fit(data.select("label", array_to_vector("apart").alias("features")))
    weights = tuple(float(w) for w in model.coefficients)
    total = sum((F.col("z")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
    placed = number_rows(features.select(total.alias("total")), [], ["total"], scratch)
    threshold = placed.where(F.col("at").isin(bad - 1, bad)).agg(F.mean("total")).first()[0]
    scratch.close()
    return Ranking(mean, scale, weights, threshold)


def learn_ranking(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Ranking:
    """Fit on all labelled documents (label 1 is good)."""
    return fit_ranking(labelled_shares(docs, labels, label))


def score_documents(docs: DataFrame, ranking: Ranking, into: str = "score") -> DataFrame:
    """All columns of ``docs`` and the score in ``into``; a null text is scored as an empty one.

    A column of that name in ``docs`` is replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() != into.lower()]
    stats = free_name(docs, "stats")
    return with_text_stats(docs.select(*kept), into=stats).select(*kept, ranking.score(shares(stats)).alias(into))
