"""Quality rules per document, judged again per host.

A document fails the base rules when it has very few words or when much of it
is repeated five-word passages. Single failures say little about a site, so
failures are added up per host and the rates are shrunk towards the rate of
all hosts with a beta prior fitted to the spread between them. A host whose
shrunk rate is high loses all its documents.

Everything is built from SQL functions: one pass over the texts without a
shuffle, a small aggregation per host, and a join of verdicts to rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavtide.llm.storage import stored

_SPACES = " \t\n\x0b\f\r"
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
MAX_HOST_RATE = 0.5
REPEAT_WINDOW = 5


def words(text: Column) -> Column:
    """The runs of characters between ASCII whitespace, as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, also where lambdas inside refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(found: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the array ``found``.

    Windows are hashed; where all hashes differ nothing more is done.
    Otherwise they are sorted with their places, equal neighbours give the
    places of repeated windows, and each adds the words up to the next one.
    """

    def covered(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last")),
            lambda done, at: F.struct(
                (done["n"] + F.least(at - done["last"], F.lit(width))).cast("long").alias("n"), at.alias("last")
            ),
            lambda done: done["n"],
        )

    def repeated(pairs: Column) -> Column:
        same = lambda i, j: F.get(pairs, i)["h"] == F.get(pairs, j)["h"]
        kept = F.filter(pairs, lambda pair, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        return F.sort_array(F.transform(kept, lambda pair: pair["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            covered(_let(pairs, repeated))
        )

    def windows(all_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_words) - (width - 1))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(-1, width - 1)]))

    return F.when(F.size(found) <= width, F.lit(0).cast("long")).otherwise(
        _let(found, lambda all_words: _let(windows(all_words), count))
    )


def document_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``host``, word and symbol counts, and whether the base rules fail."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACES))) > 0)
    read = docs.select("doc_id", F.col(host).alias("host"), text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    counts = read.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return counts.withColumn("base_failed", failed)


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per ``host``: documents, failures, the shrunk failure rate, and whether the host is rejected.

    The beta prior takes its mean from all documents and its strength from
    how much the hosts' rates spread beyond chance; hosts that differ no more
    than chance share one rate. A null host is one host.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("base_failed"), 1)).alias("failures")
    )
    rate = F.col("failures") / F.col("n")
    total = hosts.agg(F.sum("n").alias("all_n"), (F.sum("failures") / F.sum("n")).alias("mean"))
    spread = (
        hosts.crossJoin(F.broadcast(total))
        .groupBy("all_n", "mean")
        .agg(
            (F.sum(F.col("n") * (rate - F.col("mean")) ** 2) / F.first("all_n")).alias("between"),
            (F.count(F.lit(1)) * F.first(F.col("mean") * (1 - F.col("mean"))) / F.first("all_n")).alias("chance"),
        )
    )
    excess = F.col("between") - F.col("chance")
    strength = F.when(excess > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / excess - 1, F.lit(1.0))).otherwise(1e9)
    prior = spread.select("mean", strength.alias("strength"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n", "failures", shrunk.alias("host_rate"), (shrunk > max_rate).alias("host_rejected")
    )


def apply_host_rules(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``document_rules`` with the host's rate and ``kept``: neither the document nor its host fails.

    A null or empty text has no words, so it fails. Repeated rows are judged
    and counted each. The counts are stored once, as both the hosts' rates and
    the result need them.
    """
    judged = stored(document_rules(docs, host), "host-rules")
    verdicts = host_verdicts(judged, max_rate).select(F.col("host").alias("_host"), "host_rate", "host_rejected")
    joined = judged.join(verdicts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
