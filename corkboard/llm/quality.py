"""Quality rules for documents and for the hosts that they come from.

Each document is measured and held against a few rules. The failures are then counted by host. A
host's failure rate is shrunk towards that of hosts in general, under a beta prior that is fitted to
all hosts, so that a host with two bad pages is not judged like one with two thousand. A host whose
shrunk rate is still too high loses all its documents.

Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.corpus import WORD, let, index_range, text_or_empty
from corkboard.llm.joins import salted_left_join
from corkboard.session import staged

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The prior counts for at least and at most this many documents.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits of a good document, and the highest shrunk share of bad ones that a host may have."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 25
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Each rule's condition for failing, over the columns of :func:`measure_documents`."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * F.col("n_words"),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbol_percent * F.col("n_words"),
        }


def _count_duplicates(values: Column) -> Column:
    """How many elements of an array equal an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting brings equal windows side by side."""

    def window_at(start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + step] for step in range(REPEAT_WINDOW)))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, place - 1)["window"], F.get(ordered, place + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        widths = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def count(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        return F.when(
            _count_duplicates(windows) > 0,
            let(let(F.sort_array(entries), repeated_starts), covered),
        ).otherwise(0)

    return let(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), window_at), count
    )


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add five counts to every row, in place of any columns of the same names. A null text has none of anything.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` markup characters,
    ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words`` the words of
    five-word windows that the text has more than once.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size,
        "word_chars": lambda words: F.length(F.concat_ws("", words)),
        "n_symbols": lambda words: F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": lambda words: let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words,
    }

    def measure(words: Column) -> Column:
        return F.struct(
            *(count(words).cast("bigint").alias(name) for name, count in counts.items())
        )

    measured = F.inline(
        F.array(let(F.regexp_extract_all(text, F.lit(WORD), 0), measure))
    )
    return documents.drop(*counts).select("*", measured)


def extract_host(address: Column) -> Column:
    """The host name in a URL or a bare name, in lower case and without ``www.``; empty if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.coalesce(F.trim(F.regexp_extract(F.lower(address), pattern, 1)), F.lit(""))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The ``alpha`` and ``beta`` that fit the hosts' ``n_failed`` of ``n_documents``, by the method of moments.

    Hosts weigh alike, so a huge one does not set the prior. What chance alone adds to the spread of
    their rates is taken off first.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean, variance, chance = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    weakest, strongest = PRIOR_STRENGTH
    strength = strongest
    if 0 < mean < 1 and chance < 1:
        correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
        if correlation > 0:
            strength = min(max(1 / correlation - 1, weakest), strongest)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per ``host``: ``n_documents``, ``n_failed``, the shrunk ``failure_rate`` and whether it is ``rejected``.

    ``outcomes`` has a ``host`` and the ``failed_rules`` of each document. The empty name is no host.
    """
    failed = F.count_if(F.size("failed_rules") > 0).alias("n_failed")
    counts = (
        outcomes.filter(F.col("host") != "")
        .groupBy("host")
        .agg(F.count("*").alias("n_documents"), failed)
    )
    hosts = staged(counts, "hosts")
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return hosts.withColumns(
        {"failure_rate": rate, "rejected": rate > rules.max_host_failure_rate}
    )


def apply_quality_rules(
    measured: DataFrame, rules: QualityRules = QualityRules(), address: str = "source"
) -> DataFrame:
    """Add ``host``, ``failed_rules``, ``host_rejected`` and ``kept`` to measured rows, in place of any such columns.

    A row is kept if it fails no rule and its host, the domain in the column ``address``, is not
    rejected. A row without an address is judged on its own. Repeated rows each count and each get a
    result. The rows are stored on the way, so leave out the columns that are not needed.
    """
    broken = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in rules.failures().items()))
    )
    added = {"host": extract_host(F.col(address)), "failed_rules": broken}
    outcomes = staged(
        measured.drop("host_rejected", "kept").withColumns(added), "rule-outcomes"
    )
    rejected = (
        evaluate_hosts(outcomes, rules).filter("rejected").select("host", "n_documents")
    )
    rows = outcomes.select(F.struct("*").alias("row"), "host", "doc_id")
    is_rejected = F.col("n_documents").isNotNull()
    return salted_left_join(rows, rejected, "host", "n_documents", "doc_id").select(
        "row.*",
        is_rejected.alias("host_rejected"),
        (~is_rejected & (F.size("row.failed_rules") == 0)).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), address: str = "source"
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns as they were."""
    rows = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        "text",
        F.col(address).alias("address"),
    )
    return (
        apply_quality_rules(add_quality_metrics(rows).drop("text"), rules, "address")
        .filter("kept")
        .select("document.*")
    )
