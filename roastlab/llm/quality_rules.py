"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a text when one of its measures exceeds a cutoff. Cutoffs
are tried from the laxest to the strictest: one is certified for a stratum (a
language) while an exact binomial test shows that the rule rejects at most its
share of good documents there. Testing in a fixed order needs no correction
within a rule; the confidence is divided among all rules and strata.

Everything here is DataFrame expressions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastlab.llm.scratch import Scratch

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Good documents that all rules together may reject in a stratum, and the
# chance that any certified cutoff rejects more than its part of them.
FALSE_REJECTION = 0.03
ERROR_RATE = 0.05

# Per word: symbols, repeated lines and repeated words. Laxest cutoff first.
RULES = {
    "n_symbols": [2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02],
    "n_dup_lines": [0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02],
    "n_repeat_words": [0.28, 0.26, 0.24, 0.22, 0.2, 0.17, 0.14, 0.1],
}

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more, the first occurrence included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - REPEAT_WINDOW),
        lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(REPEAT_WINDOW))),
    ))

    def covered(window: Column) -> Column:
        places = F.array_sort(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(places, lambda p: F.filter(
            p, lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))
        ))
        return F.aggregate(
            F.array_sort(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + REPEAT_WINDOW - F.greatest(s["end"], i)).alias("n"), (i + REPEAT_WINDOW).alias("end")),
            lambda s: s["n"],
        )

    return F.when(F.size(words) < REPEAT_WINDOW, 0).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    )


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text by its measures: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (longs) and ``base_failed``.

    Null texts have no words and fail.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in docs.columns if c != text_column]
    split = docs.select(*kept, text.alias("_text"), F.array_remove(F.split(text, _SPACE), "").alias("_words"), lines.alias("_lines"))
    return split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    ).withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
    )


def at_most(rejected: Column, n: Column, share: float) -> Column:
    """Exact chance of ``rejected`` or fewer among ``n`` if each is rejected with the chance ``share``.

    Sums binomial terms from none upwards, each relative to the next, so that
    nothing underflows; 1 where the observed share isn't below ``share``.
    """
    term = F.aggregate(
        F.sequence(F.lit(1).cast("long"), rejected.cast("long")),
        F.struct((n * F.log1p(F.lit(-share))).alias("log"), F.lit(1.0).alias("sum")),
        lambda s, i: _let((n - i + 1) / i * (share / (1 - share)), lambda step: F.struct(
            (s["log"] + F.log(step)).alias("log"), (1 + s["sum"] / step).alias("sum"))),
        lambda s: F.exp(s["log"] + F.log(s["sum"])),
    )
    none = F.exp(n * F.log1p(F.lit(-share)))
    return F.when(rejected >= share * n, 1.0).when(rejected == 0, none).otherwise(term)


def certified_cutoffs(
    good: DataFrame, stratum_column: str, false_rejection: float = FALSE_REJECTION, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Per stratum and rule, the strictest certified cutoff: (stratum, cutoffs).

    ``good`` holds the measures of documents labelled good that pass the base
    rules. ``cutoffs`` maps a rule to its cutoff and lacks rules of which none
    is certified, as where a stratum has too few labels.
    """
    share = false_rejection / len(RULES)
    rejected = [
        F.struct(F.lit(rule).alias("rule"), F.lit(step).alias("step"), F.lit(cutoff).alias("cutoff"),
                 F.count_if(F.col(rule) > cutoff * F.col("n_words")).alias("rejected"))
        for rule, cutoffs in RULES.items() for step, cutoff in enumerate(cutoffs)
    ]
    counted = good.groupBy(F.col(stratum_column).alias("stratum")).agg(F.count("*").alias("n"), F.array(*rejected).alias("tests"))
    strata = counted.agg(F.count("*").alias("strata"))
    tested = (
        counted.join(F.broadcast(strata))  # one row
        .select("stratum", "n", "strata", F.explode("tests").alias("test")).select("stratum", "n", "strata", "test.*")
        .withColumn("passed", at_most(F.col("rejected"), F.col("n"), share) <= error_rate / (len(RULES) * F.col("strata")))
    )
    stop = F.coalesce(F.min(F.when(~F.col("passed"), F.col("step"))), F.lit(1 << 30))
    chosen = F.filter(F.collect_list(F.struct("step", "cutoff")), lambda x: x["step"] < stop)
    return (
        tested.groupBy("stratum", "rule").agg(F.array_max(chosen)["cutoff"].alias("cutoff"))
        .where("cutoff IS NOT NULL")
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
) -> DataFrame:
    """Judge every document by the base rules and the certified cutoffs of its stratum.

    ``labels`` has the id column and ``quality``, 1 for good documents.
    Returns the id column, the measures, ``base_failed`` and ``kept``. Rows
    with a null stratum form one; where no cutoff is certified only the base
    rules count. Repeated rows stay repeated.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measures = scratch.keep(text_measures(docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
        F.col(text_column).alias("text"),
    )))
    good = labels.where("quality = 1").select(F.col(id_column).alias("id")).distinct()
    # one row per language
    cutoffs = F.broadcast(certified_cutoffs(measures.where("NOT base_failed").join(good, "id"), "stratum"))
    passed = F.lit(True)
    for rule in RULES:
        cutoff = F.element_at("cutoffs", F.lit(rule))
        passed &= F.coalesce(F.col(rule) <= cutoff * F.col("n_words"), F.lit(True))
    return measures.join(cutoffs, "stratum", "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", *RULES, "base_failed", (~F.col("base_failed") & passed).alias("kept")
    )
