"""Quality rules learned as a decision list, in DataFrame operations only.

Rules to reject a document are learned one after the other (sequential covering).
A rule is a conjunction of thresholds on a text's ``SHARES``: it grows by the
condition that best separates the bad documents still uncovered, and is then
pruned to the part that does best on rows held back from growing.  Learning reads
statistics of a table of binned shares; its result is an ordered ``CASE``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text_stats import SHARES, labelled_shares
from linkrank.session import Scratch

#: Labelled documents that rules are learned from, at most.
SAMPLE = 20_000
BINS = 64
RULES, CONDITIONS = 12, 3
#: A rule must be right this often, and cover this share of the bad documents.
PRECISION, COVER = 0.95, 0.005

Condition = tuple[int, bool, float]  # share, whether it must be above the threshold, threshold
Rule = list[Condition]


def matches(rule: Rule, x: list[Column]) -> Column:
    """Whether a text with these shares meets all conditions of the rule."""
    out = F.lit(True)
    for share, above, threshold in rule:
        out &= (x[share] > threshold) if above else (x[share] <= threshold)
    return out


def first_match(rules: list[Rule], x: list[Column]) -> Column:
    """The 1-based number of the first rule that rejects the text; null if none does."""
    out = F.lit(None).cast("int")
    for i in reversed(range(len(rules))):
        out = F.when(matches(rules[i], x), i + 1).otherwise(out)
    return out


def describe(rule: Rule) -> str:
    """The rule as text, for reports."""
    return " and ".join(f"{SHARES[s]} {'>' if above else '<='} {t:.4g}" for s, above, t in rule)


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """FOIL's information gain of going on with fewer rows."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _grow(rows: DataFrame, x: list[Column]) -> Rule:
    rule: Rule = []
    while len(rule) < CONDITIONS:
        held = rows.where(matches(rule, x))
        bins = held.select("label", F.posexplode("bins").alias("share", "bin"))
        counts = bins.groupBy("share", "bin").agg(F.sum(1 - F.col("label")).alias("bad"), F.sum("label").alias("good"), F.max("bin.top").alias("top"))
        table: dict[int, list] = {}
        for r in counts.orderBy("share", "top").collect():  # at most BINS rows for each share
            table.setdefault(r["share"], []).append((r["top"], r["bad"], r["good"]))
        best, choice, left = 0.0, None, (0, 0)
        for share, own in table.items():
            bad_all, good_all = sum(b for _, b, _ in own), sum(g for _, _, g in own)
            bad = good = 0
            for top, b, g in own[:-1]:
                bad, good = bad + b, good + g
                for above, p, n in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                    if (gain := _gain(p, n, bad_all, good_all)) > best:
                        best, choice, left = gain, (share, above, top), (p, n)
        if choice is None:
            break
        rule.append(choice)
        if not left[1]:
            break
    return rule


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality") -> list[Rule]:
    """Rules that reject documents as label 0 marks them, in the order they apply.

    At most ``SAMPLE`` labelled documents count.  Without bad or good ones, or if
    nothing separates them, there are no rules.
    """
    scratch = Scratch()
    rows = scratch.cut(labelled_shares(docs, labels, label, SAMPLE))
    marks = [i / BINS for i in range(1, BINS)]
    edges = rows.agg(*(F.percentile_approx(F.col("x")[i], marks, 10_000).alias(str(i)) for i in range(len(SHARES)))).first()
    x = [F.col("x")[i] for i in range(len(SHARES))]
    if edges[0] is None:
        scratch.close()
        return []

    def binned(i: int) -> Column:
        tops = sorted(set(edges[i]))
        # A bin ends at the first edge that is not below the value.
        above = F.array(*(F.lit(float(t)) for t in tops))
        top = F.coalesce(F.array_min(F.filter(above, lambda t: t >= x[i])), F.lit(float("inf")))
        return F.struct(top.alias("top"))

    table = scratch.cut(rows.select("label", "x", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("held"), F.array(*(binned(i) for i in range(len(SHARES)))).alias("bins")))
    total = table.where("label = 0").count()
    rules: list[Rule] = []
    while total and len(rules) < RULES:
        open_rows = table.where(first_match(rules, x).isNull())
        rule = _grow(open_rows.where("not held"), x)
        if not rule:
            break
        heads = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = [F.sum(F.when(matches(h, x) & (F.col("label") == y) & part, 1).otherwise(0)) for h in heads for y in (0, 1) for part in (F.col("held"), F.lit(True))]
        found = [v or 0 for v in open_rows.agg(*(s.alias(str(i)) for i, s in enumerate(sums))).first()]
        tried = [(found[4 * k : 4 * k + 4], h) for k, h in enumerate(heads)]
        (_, bad, _, good), rule = max(tried, key=lambda t: ((t[0][0] - t[0][2]) / max(1, t[0][0] + t[0][2]), -len(t[1])))
        if bad < max(1, COVER * total) or bad < PRECISION * (bad + good):
            break
        rules.append(rule)
    scratch.close()
    return rules
