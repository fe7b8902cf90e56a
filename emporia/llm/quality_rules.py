"""Quality rules that look at a document and at the host it came from.

Rules about a single text are only hints: a page full of symbols may be a
table of prices. They become decisive where a host breaks them as a habit. Rule
failures are therefore counted by host, each host's failure rate is shrunk
towards the rate of all hosts with an empirical beta prior (so that a host
with three documents is not condemned for one), and the hosts' verdicts go
back to their documents. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import GAP, bind, pin, read, small_side

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# A document fails a host rule when its condition holds.
HOST_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}
# A host breaks a rule as a habit when its shrunk failure rate is so many times the rate of all hosts,
EXCESS = 1.5
# or when it is this high, whatever the others do.
HABIT = 0.5


def _repeated_words(words: Column, width: int) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in ``words``.

    Hashes of the windows tell texts without any repeat apart; only texts that
    may have one sort their windows, by the words themselves.
    """
    last = F.size(words) - width
    starts = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))

    def at(i: Column) -> list[Column]:
        return [F.get(words, i + k) for k in range(width)]

    def covered(ordered: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["text"] == F.get(ordered, j)["text"], F.lit(False))

        twice = F.filter(
            F.transform(ordered, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["at"])),
            lambda x: x.isNotNull(),
        )
        step = F.aggregate(
            F.sort_array(twice),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, x: F.struct(
                (acc["n"] + x + width - F.greatest(x, acc["end"])).alias("n"), (x + width).alias("end")
            ),
        )
        return step["n"]

    hashes = F.transform(starts, lambda i: F.xxhash64(*at(i)))
    may_repeat = bind(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))
    ordered = F.sort_array(
        F.transform(starts, lambda i: F.struct(F.concat_ws(" ", *at(i)).alias("text"), i.alias("at")))
    )
    return F.when((last > 0) & may_repeat, bind(ordered, covered)).otherwise(0)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules read; a null text counts as empty.

    ``__once`` is a row number. An expression that depends on one is never
    copied, so filters on the measures do not compute them again.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.regexp_replace(x, GAP, "")) > 0)
    return (
        docs.withColumn("__words", F.array_remove(F.split(body, GAP), ""))
        .withColumn("__lines", lines)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("__lines")))
        .withColumn("n_repeat_words", bind(F.col("__words"), lambda w: _repeated_words(w, WINDOW)).cast("long"))
        .withColumn("__once", F.monotonically_increasing_id())
        .drop("__words", "__lines")
    )


def host_habits(measured: DataFrame, host: str) -> DataFrame:
    """Hosts that break at least one rule as a habit: ``__host`` and a boolean per rule.

    Only counts per host are shuffled. The beta prior of a rule is fitted to
    the hosts' rates by their mean and their spread beyond what chance gives.
    Where hosts differ by no more than chance, none stands out.
    """
    counts = [F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()]
    hosts = pin(
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("__host"))
        .agg(F.count(F.lit(1)).alias("__n"), *counts)
    )
    total = hosts.agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("hosts"), *[F.sum(r).alias(r) for r in HOST_RULES])
    total = total.first()
    means = {r: (total[r] or 0) / (total["n"] or 1) for r in HOST_RULES}
    spread = hosts.agg(
        *[F.sum(F.col("__n") * F.pow(F.col(r) / F.col("__n") - F.lit(m), 2)).alias(r) for r, m in means.items()]
    ).first()
    verdicts = []
    for rule, mean in means.items():
        chance = mean * (1 - mean)
        between = ((spread[rule] or 0.0) - chance * total["hosts"]) / (total["n"] or 1)
        weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
        rate = (F.col(rule) + mean * weight) / (F.col("__n") + weight)
        verdicts.append(((rate >= min(EXCESS * mean, HABIT)) & (F.col(rule) > 0)).alias(rule))
    habits = hosts.select("__host", *verdicts)
    return habits.where(" or ".join(HOST_RULES))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document.

    A document goes when it fails the base rule (too few words, or too many
    within repeated windows), or when it breaks a rule that its host breaks as
    a habit, more often than hosts do at large. One that breaks no rule always stays, whatever its host; one
    without a host is judged by the base rule alone. Columns of the input with
    the names of the measures are replaced.
    """
    measured = text_measures(docs, text)
    # the first pass over the texts computes only what the host rules read
    habits = small_side(pin(host_habits(measured, host)))
    renamed = habits.select("__host", *[F.col(r).alias(f"__{r}") for r in HOST_RULES])
    broken = F.lit(False)
    for name, rule in HOST_RULES.items():
        broken = broken | (F.coalesce(F.col(f"__{name}"), F.lit(False)) & F.expr(rule))
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.join(renamed, F.col(host) == F.col("__host"), "left")
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.col("base_failed") & ~broken & (F.col("__once") >= 0))
        .drop("__once", "__host", *[f"__{r}" for r in HOST_RULES])
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns.

    Null and empty texts have too few words, so they go. Equal rows are judged alike.
    """
    whole = docs.select(F.struct("*").alias("__doc"), "text", "source")
    return judge_documents(whole).where("kept").select("__doc.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return judge_documents(docs).drop("text", "source")
