"""Rule-based quality filtering whose cutoffs come with a guarantee.

Two *base rules* are fixed: a text needs 20 words, and at most 30% of them may lie in repeated
passages. Each further rule rejects the texts whose *signal* exceeds a cutoff. Cutoffs are chosen
per stratum on labelled documents, by exact binomial tests, so that few good documents are lost
(Angelopoulos and others, "Learn then Test", 2021). Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import col, let
from billfold.llm.documents import clean_quality_labels
from billfold.operators.joins import join_lookup
from billfold.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule's signal is a ratio of two measures. Rules are listed by priority.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_LEVELS_PER_UNIT = 200
_TERMS_PER_BLOCK = 4096


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """A stored row per input row, with ``doc_id``, ``stratum`` and the measures of its whole text.

    Words are the runs between ASCII white space; a null text has none. The measures are
    ``n_words``, their code points ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_capitals``
    (A to Z), ``n_lines`` with a word, ``n_dup_lines`` of those that equal an earlier one, and
    ``n_repeat_words`` in runs of eight words that the text has more than once. ``base_failed``
    tells whether a base rule rejects the text.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        "doc_id",
        col(stratum).alias("stratum"),
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    measured = parts.select(
        "doc_id",
        "stratum",
        *(value.cast("bigint").alias(name) for name, value in measures.items())
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | repetitive
    return materialize(measured, "measures").withColumn("base_failed", base_failed)


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    error_chance: float = 0.05,
) -> DataFrame:
    """Choose a ``cutoff`` for each ``stratum`` and ``rule`` from a holdout of ``labels``.

    Except with ``error_chance``, the rules together reject at most the share ``risk`` of the good
    documents that pass the base rules, in all strata at once. This holds if labelled documents are
    a random sample of their stratum. A null stratum is one like any other.

    The error chance is divided among all strata and rules, and the risk among a stratum's rules.
    A rule's cutoffs are nested, so testing them from loose to strict needs no further correction.
    Of those that pass, the ones that misjudge the fewest labels are taken, and of these the middle
    of the loosest gap. A stratum has only as many rules as its good labels can vouch for, and a
    rule that does no good gets no row. Null and contradictory labels are ignored.

    Each row also has the stratum's ``good_labels``, and how many of them the cutoff ``rejects``
    and the test ``allows``.
    """
    if not (0 < risk < 1 and 0 < error_chance < 0.5):
        raise ValueError("risk must lie in (0, 1), and error_chance in (0, 0.5)")
    holdout = measured.filter(~col("base_failed")).join(
        clean_quality_labels(labels), "doc_id"
    )
    signals = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule).alias("rule"),
            _quantize_signal(rule).alias("level"),
        )
        for rank, rule in enumerate(RULES, 1)
    ]
    histogram = (
        holdout.select(
            F.struct("stratum").alias("group"), "quality", F.inline(F.array(*signals))
        )
        .groupBy("group", "rank", "rule", "level")
        .agg(F.sum("quality").alias("good"), F.sum(1 - col("quality")).alias("bad"))
    )
    histogram = materialize(histogram, "histogram")

    falling = Window.partitionBy("group", "rule").orderBy(F.desc("level"))
    higher = falling.rowsBetween(Window.unboundedPreceding, -1)
    gap_middle = F.floor((col("level") + F.lag("level").over(falling)) / 2)
    candidates = histogram.select(
        "group",
        "rank",
        "rule",
        gap_middle.alias("level"),
        F.sum("good").over(higher).alias("rejects"),
        F.sum(col("bad") - col("good")).over(higher).alias("gain"),
    )
    return (
        candidates.join(
            _compute_failure_budgets(histogram, risk, error_chance), "group"
        )
        .filter((col("rank") <= col("rules")) & (col("rejects") <= col("allows")))
        .filter(col("gain") > 0)
        .groupBy("group", "rule", "good_labels", "allows")
        .agg(F.max(F.struct("gain", "level", "rejects")).alias("best"))
        .select(
            "group.stratum",
            "rule",
            F.expm1(F.col("best.level") / _LEVELS_PER_UNIT).alias("cutoff"),
            "good_labels",
            "best.rejects",
            "allows",
        )
    )


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the sorted ``broken_rules``, and ``kept``: whether no rule rejects, base rules included.

    In a stratum without cutoffs only the base rules apply.
    """
    limits = cutoffs.groupBy(F.struct("stratum").alias("group")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")
    )
    exceeded = [
        F.when(
            _rule_signal(rule) > F.try_element_at("limits", F.lit(rule)), F.lit(rule)
        )
        for rule in sorted(RULES)
    ]
    return (
        join_lookup(
            measured.withColumn("group", F.struct("stratum")), limits, ["group"]
        )
        .select(
            *measured.columns, F.array_compact(F.array(*exceeded)).alias("broken_rules")
        )
        .withColumn("kept", ~col("base_failed") & (F.size("broken_rules") == 0))
    )


def max_allowed_failures(trials: Column, risk: Column, error_chance: Column) -> Column:
    """The most failures that still show a failure rate under ``risk``, or -1 if not even none do.

    That is the greatest ``k`` with P(Binomial(trials, risk) <= k) <= ``error_chance``, which must
    be under one half. The exact terms are summed as logarithms, in blocks that keep arrays small.
    """

    def add_term(state: Column, _: Column) -> Column:
        failures = state["failures"]
        total = state["total"]
        term = state["term"] + F.log(
            (trials - failures) / (failures + 1) * risk / (1 - risk)
        )
        longer = F.greatest(total, term) + F.log1p(F.exp(-F.abs(total - term)))
        advanced = _accumulate_binomial_log_cdf(failures + 1, term, longer)
        return F.when(total <= F.log(error_chance), advanced).otherwise(state)

    def add_block(state: Column, _: Column) -> Column:
        return F.aggregate(F.array_repeat(F.lit(0), _TERMS_PER_BLOCK), state, add_term)

    none_fail = trials * F.log1p(-risk)
    start = _accumulate_binomial_log_cdf(F.lit(0).cast("bigint"), none_fail, none_fail)
    blocks = F.sequence(F.lit(0), F.floor((trials * risk + 1) / _TERMS_PER_BLOCK))
    return F.aggregate(blocks, start, add_block)["failures"] - 1


def _accumulate_binomial_log_cdf(
    failures: Column, term: Column, total: Column
) -> Column:
    """The logarithms of the chances of exactly, and of at most, that many failures."""
    return F.struct(
        failures.alias("failures"), term.alias("term"), total.alias("total")
    )


def _compute_failure_budgets(
    histogram: DataFrame, risk: float, error_chance: float
) -> DataFrame:
    """Per stratum: its ``good_labels``, how many ``rules`` it has, and what each ``allows``."""
    strata = (
        histogram.filter((col("rank") == 1) & (col("good") > 0))
        .groupBy("group")
        .agg(F.sum("good").alias("good_labels"))
    )
    tests = strata.agg(F.count("*") * len(RULES)).scalar()
    # The least risk that can be shown at all, which takes a rule that rejects no good label.
    least_risk = -F.expm1(F.log("chance") / col("good_labels"))
    return (
        strata.withColumn("chance", error_chance / tests)
        .withColumn("rules", F.least(F.floor(risk / least_risk), F.lit(len(RULES))))
        .withColumn("risk", risk / F.greatest("rules", F.lit(1)))
        .withColumn(
            "allows",
            max_allowed_failures(col("good_labels"), col("risk"), col("chance")),
        )
    )


def _rule_signal(rule: str) -> Column:
    part, whole = RULES[rule]
    return col(part) / F.greatest(col(whole), F.lit(1))


def _quantize_signal(rule: str) -> Column:
    """The least step of a fixed logarithmic grid that the signal does not exceed."""
    return F.ceil(F.log1p(_rule_signal(rule)) * _LEVELS_PER_UNIT)


def _count_repeated_words(words: Column) -> Column:
    """The number of words that lie in a window which the text has more than once."""

    def windows_of(bound: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(bound) - (REPEAT_WINDOW - 1))
        return F.transform(
            starts, lambda at: F.concat_ws(" ", F.slice(bound, at, REPEAT_WINDOW))
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["text"] for step in (-1, 1))
            return (window["text"] == before) | (window["text"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def words_covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, place: start - F.get(starts, place - 1)
        )
        fresh = F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
        return F.aggregate(fresh, F.lit(0), lambda total, count: total + count)

    def covered(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda text, place: F.struct(text.alias("text"), place.alias("start")),
        )
        # Most texts have no repeat, and hashing tells so without a sort.
        has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeat, let(let(F.sort_array(placed), repeated_starts), words_covered)
        )

    long_enough = F.size(words) > REPEAT_WINDOW
    return F.zeroifnull(F.when(long_enough, let(let(words, windows_of), covered)))
