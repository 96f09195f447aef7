"""Link source: adjacency lines into adjacency rows plus a quarantine.

Every line is classified once, in one projection over the scan.  Well-formed
lines become adjacency rows ``(file, line_no, src, dsts)``; malformed lines go
to a quarantine ``(file, line_no, line, reason)`` instead of failing the job;
blank lines produce nothing.  The three kinds together are exactly the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.parsing import BLANK, MALFORMED, PARSED, classify_lines
from linkrank.operators.sizing import sized
from linkrank.sources.lines import LINE_COLUMNS, load_lines

ADJACENCY_COLUMNS = ("file", "line_no", "src", "dsts")
QUARANTINE_COLUMNS = ("file", "line_no", "line", "reason")
# Most changed lines whose keys (a file name and a number) are broadcast.
BROADCAST_KEYS = 1_000_000


def classify_link_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, ``src`` and ``dsts`` to ``(file, line_no, line)`` rows."""
    return classify_lines(lines.select(*LINE_COLUMNS))


@dataclass(frozen=True)
class ParsedLinks:
    """The classified link lines and the two views a job reads from them."""

    classified: DataFrame

    @property
    def adjacency(self) -> DataFrame:
        """One row per well-formed line: ``file, line_no, src, dsts``."""
        return self.classified.where(F.col("status") == PARSED).select(*ADJACENCY_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """One row per malformed line: ``file, line_no, line, reason``."""
        return self.classified.where(F.col("status") == MALFORMED).select(*QUARANTINE_COLUMNS)

    @property
    def link_ends(self) -> DataFrame:
        """``src, dst`` per link, plus a ``dst = null`` row per line without targets.

        Built by one projection and one explode with no filter: blank and
        malformed lines explode to nothing.  A filter on the line's status
        would be pushed into the scan and evaluate the parse twice.
        """
        parsed = F.col("status") == PARSED
        targets = F.when(
            parsed,
            F.when(F.size("dsts") == 0, F.array(F.lit(None).cast("bigint"))).otherwise(F.col("dsts")),
        )
        return self.classified.select(F.col("src"), F.explode(targets).alias("dst"))

    @property
    def blank(self) -> DataFrame:
        """The blank lines, which carry no data."""
        return self.classified.where(F.col("status") == BLANK).select("file", "line_no")


def parse_link_lines(lines: DataFrame) -> ParsedLinks:
    """Parse ``(file, line_no, line)`` rows of adjacency text."""
    return ParsedLinks(classify_link_lines(lines))


def read_adjacency(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> ParsedLinks:
    """Read link files (text or a Parquet line table) and parse them."""
    return parse_link_lines(load_lines(spark, path, fmt))


def updated_lines(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """The link lines once all ``updates`` (``file, line_no, version, line``) are applied.

    The highest version of a line replaces the one in ``lines``, whatever the order
    of arrival; copies of an update change nothing.  A null line is removed.  Only the
    updates are grouped: the text of unchanged lines stays where it was read.
    """
    key = ["file", "line_no"]
    newest = sized(updates.groupBy(key).agg(F.max(F.struct("version", "line")).alias("last")).select(*key, "last.line"))
    unchanged = lines.join(newest.for_join(BROADCAST_KEYS).select(key), key, "left_anti")
    return unchanged.select(*LINE_COLUMNS).unionByName(newest.frame.where(F.col("line").isNotNull()))
