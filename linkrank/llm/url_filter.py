"""A filter for web addresses: rules for known hosts and paths, a language model for all others.

The rules' own verdicts are the examples: one character model learns from the addresses that
they allow, one from those that they block.  Both are Markov models of variable order: the
chance of a character after up to ``ORDER`` others is mixed from those after fewer of them,
the more so the less often and the more variedly the longer context was continued.
An address is judged by the difference of its two log-likelihoods per character.  Where
the line runs is set by examples that were kept from learning.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import free_name
from linkrank.operators.sizing import sized
from linkrank.session import Scratch

#: Characters that the models look back, and the mark that stands before an address and after it.
ORDER = 4
EDGE = "\x02"
#: Steps in which the line between the verdicts is sought.
STEP = 0.01
#: The most grams of a model that are sent to every task, some hundred megabytes.
BROADCAST_GRAMS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """What to do with a host, its subdomains and all paths that start with ``path``."""

    allow: bool
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of an address; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.char_length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """``(rule, allow)`` of the longest rule that fits, null if none does.  Meant for some hundred rules."""
    found = F.lit(None).cast("struct<rule: string, allow: boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(texts: DataFrame, keep: Column) -> DataFrame:
    """``keep`` and ``gram`` for each character of ``text`` and its end: it and the ``ORDER`` characters before."""
    around = F.split(F.concat(F.lit(EDGE * ORDER), F.col("text"), F.lit(EDGE)), "")
    gram = lambda i: F.concat(*(F.get("around", i + k) for k in range(ORDER + 1)))
    grams = F.transform(F.sequence(F.lit(0), F.size("around") - ORDER - 1), gram)
    return texts.select(keep, around.alias("around")).select(keep, F.explode(grams).alias("gram"))


def learn_models(texts: DataFrame) -> DataFrame:
    """``(gram, gain)``: how much likelier, as a logarithm, allowed addresses continue so than blocked ones.

    ``texts`` has distinct ``text`` and ``allow``, which is null where nothing is to be learned.  The
    result has every gram of these texts, learned from or not, so its size follows their number.
    """
    scratch = Scratch()
    kinds = {"good": F.col("allow"), "bad": ~F.col("allow")}
    counts = scratch.cut(_grams(texts, F.col("allow")).groupBy("gram").agg(*(F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in kinds.items())))
    levels = [counts]
    for _ in range(ORDER):
        levels.append(scratch.cut(levels[-1].groupBy(F.substring("gram", 2, ORDER).alias("gram")).agg(*(F.sum(k).alias(k) for k in kinds))))
    characters = levels[-1].count() or 1
    chances = None
    for level in reversed(levels):
        # As many rows as there are characters at most.
        context = Window.partitionBy(F.expr("substring(gram, 1, char_length(gram) - 1)"))
        seen = {k: (F.sum(k).over(context), F.sum((F.col(k) > 0).cast("long")).over(context)) for k in kinds}
        rows = level.select("gram", *kinds, *(c.alias(f"{k}_{n}") for k, cs in seen.items() for n, c in zip(("all", "kinds"), cs)))
        if chances is None:
            rows = rows.select("*", *(F.lit(1 / characters).alias(f"{k}_before") for k in kinds))
        else:
            before = chances.select(F.col("gram").alias("shorter"), *(F.col(f"{k}_chance").alias(f"{k}_before") for k in kinds))
            rows = rows.join(before, F.expr("substring(gram, 2)") == F.col("shorter")).drop("shorter")
        # One more kind than was seen leaves a chance for what never was.
        mixed = lambda k: (F.col(k) + (F.col(f"{k}_kinds") + 1) * F.col(f"{k}_before")) / (F.col(f"{k}_all") + F.col(f"{k}_kinds") + 1)
        chances = rows.select("gram", *(mixed(k).alias(f"{k}_chance") for k in kinds))
    gains = scratch.cut(chances.select("gram", (F.log("good_chance") - F.log("bad_chance")).alias("gain")))
    scratch.close(gains)
    return gains


def score_texts(texts: DataFrame, gains: DataFrame) -> DataFrame:
    """``text_id`` and ``score`` of ``texts``: the mean gain of their characters."""
    total = F.sum(F.round(F.col("gain") * 1e9).cast("long"))  # whole numbers add up alike in any order
    return _grams(texts, F.col("text_id")).join(gains, "gram").groupBy("text_id").agg((total / F.count("*") / 1e9).alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score from which addresses are allowed: errors of both kinds, each as a share, are fewest there.

    ``scored`` has ``score`` and ``allow``.  Without examples of both kinds the line is 0.
    """
    # One row for each step that holds a score; a line runs half-way between one and the next.
    steps = scored.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad"))
    every, order = Window.partitionBy(), Window.orderBy("step")
    share = lambda k: F.sum(k).over(order.rowsBetween(Window.unboundedPreceding, -1)) / F.sum(k).over(every)
    line = (F.lag("step").over(order) + 1 + F.col("step")) / 2 * STEP
    kinds = steps.select("*", *(F.sum(k).over(every).alias(f"all_{k}") for k in ("good", "bad"))).where("all_good > 0 AND all_bad > 0")
    best = kinds.select(line.alias("line"), (share("bad") - share("good")).alias("gain")).where("line IS NOT NULL").orderBy(F.desc("gain"), F.abs("line")).first()
    return best["line"] if best else 0.0


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``), and the model's ``score``.

    The longest rule that fits decides; where none does, ``rule`` is null and the score decides.
    Addresses are compared with all characters of host and path, however long, and repeated ones
    count once in learning.  Null ones and those without ``://`` have an empty host and path and
    are judged as an empty address.  All rows and columns stay; an underscore is added to a new
    column's name where ``pages`` has it already.
    """
    scratch = Scratch()
    name = {}
    for c in ("host", "path", "rule", "verdict", "score", "allowed", "text"):
        name[c] = free_name(pages, c)
    host, path = host_and_path(F.col(url))
    split = pages.withColumns({name["host"]: host, name["path"]: path})
    found = matching_rule(rules, F.col(name["host"]), F.col(name["path"]))
    ruled = split.withColumn(name["rule"], found).withColumn(name["text"], F.concat(name["host"], name["path"]))
    distinct = ruled.groupBy(F.col(name["text"]).alias("text")).agg(F.first(F.col(name["rule"]).allow).alias("allow"))
    texts = scratch.cut(distinct.withColumn("text_id", F.monotonically_increasing_id()))
    held_out = F.crc32("text") % 5 == 0
    gains = sized(learn_models(texts.select("text", F.when(~held_out, F.col("allow")).alias("allow")))).for_join(BROADCAST_GRAMS)
    scores = scratch.cut(texts.join(score_texts(texts, gains), "text_id"))
    line = calibrate(scores.where(held_out & F.col("allow").isNotNull()))
    scratch.close(scores)
    judged = ruled.join(scores.select(F.col("text").alias(name["allowed"]), F.col("score").alias(name["score"])), F.col(name["text"]) == F.col(name["allowed"]), "left")
    allow = F.coalesce(F.col(name["rule"]).allow, F.col(name["score"]) >= line)
    verdict = F.when(allow, "allow").otherwise("block")
    return judged.select(
        *(F.col(f"`{c}`") for c in pages.columns), name["host"], name["path"], F.col(name["rule"]).rule.alias(name["rule"]), verdict.alias(name["verdict"]), name["score"]
    )
