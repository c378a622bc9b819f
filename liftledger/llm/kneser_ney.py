"""A pair of interpolated Kneser-Ney bigram models, one per class, that back off to shared continuation counts.

Each class discounts its own counts and normalizes by its own totals, so each model sums to one:

    P(w | v) = discounted(v w) / count(v)  +  backoff(v)  *  lower(w)
    lower(w) = discounted(w) / total continuations  +  unigram backoff  *  shared(w)

The backoff weights are the probability mass removed by discounting, and ``shared`` is the continuation distribution of
both classes combined. With a constant discount, two separately estimated models differ mostly by noise, topic and
language. So the discount grows with the count expected from the other class, and a bigram's count is capped at its
number of distinct preceding words, so that a thousand duplicates of a passage count as one. Rare or non-discriminative
n-grams thus back off to the shared counts and cancel out between the classes.

The same pass also estimates one pair of models per held-out fold, for cross-validation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.word_pairs import ANY, extract_occurrences, build_pair_filter
from liftledger.llm.workspace import store
from liftledger.operators.joins import skew_join, union_all

NUM_FOLDS = 3
# Models are indexed by their held-out fold; this one is trained on all folds.
FULL_MODEL = NUM_FOLDS

_MODELS = range(NUM_FOLDS + 1)
_CLASSES = (0, 1)
_PAIR = ("context", "word")


@dataclass(frozen=True)
class SmoothingParams:
    """Discount parameters, with cross-validated defaults. A ``tolerance`` of 0 gives standard constant discounts.

    Attributes:
        tolerance: the frequency ratio to the other class up to which an n-gram's count is discounted to zero.
    """

    bigram_discount: float = 4.0
    word_discount: float = 2.0
    shared_discount: float = 0.75
    tolerance: float = 5.0

    def __post_init__(self) -> None:
        if (
            min(self.bigram_discount, self.word_discount) <= 0
            or not 0 < self.shared_discount <= 1
        ):
            raise ValueError("discounts must be positive, and the shared one at most 1")
        if self.tolerance < 0:
            raise ValueError("the tolerance must not be negative")


def compute_class_factors(examples: DataFrame, smoothing: SmoothingParams) -> DataFrame:
    """Fit the models on a materialized table of ``text``, ``label`` and ``fold``, as factors on the shared distribution.

    Returns ``model``, ``context``, ``word`` and an array of per-class ``factors``. P(w | v) is shared(w) times the
    factors of (ANY, ANY), (ANY, w), (v, ANY) and (v, w). A missing factor defaults to 1.
    """
    # Id pairs are several times the size of their source text. Counting them in two shards halves peak disk usage.
    shards = (
        extract_occurrences(examples).filter(f"(context ^ word) & 1 = {half}")
        for half in (0, 1)
    )
    bigrams = union_all(
        store(_count_by_class_and_fold(shard, _PAIR)) for shard in shards
    )
    words = store(_count_continuations(bigrams, ["word"]))
    class_sums = (F.sum(F.col("counts")[label]) for label in _CLASSES)
    *class_totals, n_bigrams, n_words = (
        F.greatest(n, F.lit(1))
        for n in _compute_model_totals(
            words, *class_sums, F.sum("shared"), F.count("*")
        )
    )

    def excess_count(label: int) -> Column:
        expected = (
            (F.col("counts")[1 - label] + 1)
            * class_totals[label]
            / class_totals[1 - label]
        )
        return F.col("counts")[label] - smoothing.tolerance * expected

    discount = smoothing.shared_discount
    shared_prob = (
        F.col("shared") - discount + discount * n_words / (n_words + 1)
    ) / n_bigrams
    words = words.withColumn(
        "kept",
        _per_class_array(
            lambda label: _apply_discount(excess_count(label), smoothing.word_discount)
        ),
    )
    informative_words = store(words.filter(F.array_max("kept") > 0))
    discounted_totals = _compute_model_totals(
        informative_words, *(F.sum(F.col("kept")[label]) for label in _CLASSES)
    )
    unigram_backoff = _per_class_array(
        lambda label: 1 - discounted_totals[label] / class_totals[label]
    )
    lower_order_prob = _per_class_array(
        lambda label: F.col("kept")[label] / class_totals[label]
        + unigram_backoff[label] * shared_prob
    )

    informative_bigrams = _select_informative_bigrams(
        examples, bigrams, excess_count, smoothing.bigram_discount
    )
    contexts = _compute_context_stats(bigrams, informative_bigrams)
    informative_bigrams = skew_join(informative_bigrams, contexts, ["model", "context"])
    informative_bigrams = skew_join(
        informative_bigrams,
        words.select("model", "word", lower_order_prob.alias("lower")),
        ["model", "word"],
        "inner",
    )

    def select_factors(
        rows: DataFrame, keys: Sequence[str], factor_fn: Callable[[int], Column]
    ) -> DataFrame:
        key_columns = (
            (F.col(name) if name in keys else F.lit(ANY).cast("long")).alias(name)
            for name in _PAIR
        )
        return rows.select(
            "model", *key_columns, _per_class_array(factor_fn).alias("factors")
        )

    def bigram_to_backoff_ratio(label: int) -> Column:
        return F.col("kept")[label] / (
            F.col("totals")[label] * F.col("backoff")[label] * F.col("lower")[label]
        )

    models = examples.sparkSession.range(len(_MODELS), numPartitions=1).select(
        F.col("id").cast("int").alias("model")
    )
    return union_all(
        [
            select_factors(models, [], lambda label: unigram_backoff[label]),
            select_factors(
                informative_words,
                ["word"],
                lambda label: lower_order_prob[label]
                / (unigram_backoff[label] * shared_prob),
            ),
            select_factors(
                contexts, ["context"], lambda label: F.col("backoff")[label]
            ),
            select_factors(
                informative_bigrams,
                _PAIR,
                lambda label: 1 + bigram_to_backoff_ratio(label),
            ),
        ]
    )


def _select_informative_bigrams(
    examples: DataFrame,
    bigrams: DataFrame,
    excess_count: Callable[[int], Column],
    discount: float,
) -> DataFrame:
    """Return the bigrams with a positive discounted count (``kept``) in at least one class.

    Distinct preceding words are counted only for bigrams whose excess count is above the discount.
    """
    frequent = bigrams.filter(
        F.greatest(*_class_counts_for_model(FULL_MODEL)) > discount
    )
    by_model = frequent.select(
        *_PAIR,
        F.inline(_per_model_array(lambda counts: [F.array(*counts).alias("counts")])),
    )
    candidates = store(
        by_model.filter(F.greatest(*map(excess_count, _CLASSES)) > discount)
    )

    trigrams = _count_by_class_and_fold(
        extract_occurrences(examples, build_pair_filter(candidates)), [*_PAIR, "before"]
    )
    predecessor_counts = _count_continuations(trigrams, _PAIR).select(
        "model", *_PAIR, F.col("counts").alias("forerunners")
    )
    discounted_counts = _per_class_array(
        lambda label: _apply_discount(
            F.least(excess_count(label), F.col("forerunners")[label]), discount
        )
    )
    discounted_bigrams = candidates.join(predecessor_counts, ["model", *_PAIR]).select(
        "model", *_PAIR, discounted_counts.alias("kept")
    )
    return store(discounted_bigrams.filter(F.array_max("kept") > 0))


def _compute_context_stats(
    bigrams: DataFrame, informative_bigrams: DataFrame
) -> DataFrame:
    """Return the per-class ``totals`` and ``backoff`` weights for each context in ``informative_bigrams``."""
    context_bigrams = skew_join(
        bigrams,
        informative_bigrams.select("context").distinct(),
        "context",
        "left_semi",
    )
    sums = _per_model_array(
        lambda counts: [
            F.array(*(F.greatest(F.sum(n), F.lit(1)) for n in counts)).alias("totals")
        ]
    )
    totals = (
        context_bigrams.groupBy("context")
        .agg(sums.alias("models"))
        .select("context", F.inline("models"))
    )
    discounted_totals = informative_bigrams.groupBy("model", "context").agg(
        _per_class_array(lambda label: F.sum(F.col("kept")[label])).alias("spent")
    )
    backoff = _per_class_array(
        lambda label: 1 - F.col("spent")[label] / F.col("totals")[label]
    )
    return store(
        discounted_totals.join(totals, ["model", "context"])
        .withColumn("backoff", backoff)
        .drop("spent")
    )


def _count_by_class_and_fold(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each key, with one column per class and fold."""
    predicates = {
        f"n_{label}_{fold}": f"label = {label} AND fold = {fold}"
        for label in _CLASSES
        for fold in range(NUM_FOLDS)
    }
    return occurrences.groupBy(*keys).agg(
        *(
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in predicates.items()
        )
    )


def _count_continuations(ngram_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the distinct n-grams ending in each key by model: per class (``counts``) and in either class (``shared``)."""

    def count_distinct(counts: Sequence[Column]) -> list[Column]:
        per_class = F.array(*(F.count_if(count > 0) for count in counts))
        return [
            per_class.alias("counts"),
            F.count_if(F.greatest(*counts) > 0).alias("shared"),
        ]

    grouped = ngram_counts.groupBy(*keys).agg(
        _per_model_array(count_distinct).alias("models")
    )
    return grouped.select(*keys, F.inline("models")).filter(F.col("shared") > 0)


def _class_counts_for_model(model: int) -> list[Column]:
    return [
        reduce(
            add,
            (F.col(f"n_{label}_{fold}") for fold in range(NUM_FOLDS) if fold != model),
        )
        for label in _CLASSES
    ]


def _per_model_array(fields_fn: Callable[[Sequence[Column]], list[Column]]) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(model).alias("model"), *fields_fn(_class_counts_for_model(model))
            )
            for model in _MODELS
        )
    )


def _per_class_array(value_fn: Callable[[int], Column]) -> Column:
    return F.array(*map(value_fn, _CLASSES))


def _apply_discount(count: Column, discount: float) -> Column:
    return F.greatest(count - discount, F.lit(0.0))


def _compute_model_totals(rows: DataFrame, *aggregates: Column) -> list[Column]:
    """Collect the aggregates per model and return them as literal lookups indexed by the ``model`` column."""
    totals_by_model = {
        model: values
        for model, *values in rows.groupBy("model").agg(*aggregates).collect()
    }
    totals_by_aggregate = zip(
        *(totals_by_model.get(model, [0] * len(aggregates)) for model in _MODELS),
        strict=True,
    )
    return [
        F.lit(list(map(float, values)))[F.col("model")]
        for values in totals_by_aggregate
    ]
