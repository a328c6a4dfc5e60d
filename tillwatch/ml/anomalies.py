"""How unusual a transaction is for its card and terminal, learnt without labels.

Each aspect gets a *surprise*: roughly the negative logarithm of how often the card or the terminal
shows such a value. A row is compared with the others of its card or terminal, not with itself, and
short records are pulled toward the population, so a card's first purchase does not look alarming.

The surprises rest on rough models and can be far too high: bursts are much commoner than a Poisson
process allows. An aspect's *rarity* is therefore its surprise, but at most the negative logarithm
of the share of all rows that are as surprising. The score is the sum of the rarities.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    unix_seconds,
    var_pop,
    when,
)

from tillwatch.functions.numbers import (
    finite,
    floor_div,
    null_to_false,
    integer_array,
    null_to_zero,
    signed_log,
)
from tillwatch.functions.times import SECONDS_PER_DAY, second_of_day
from tillwatch.operators.joins import lookup
from tillwatch.operators.keys import deduplicate_transactions
from tillwatch.operators.ordering import with_row_index
from tillwatch.operators.spatial import HOME_RADIUS, with_home_distance
from tillwatch.workspace import stash

# The population counts for as much as this many of a card's or a terminal's own rows.
_PRIOR_ROWS = 5

# Log amounts are taken to follow a t-distribution with this many degrees of freedom.
_TAIL_DEGREES_OF_FREEDOM = 4

# Their variance is at least this, so that a fixed price plus a cent is not infinitely surprising.
_MIN_VARIANCE = 0.01

# An unusually small amount counts for this share of an unusually large one.
_SMALL_AMOUNT_WEIGHT = 0.25

_DAYPART_COUNT = 6
_BURST_WINDOW_SECONDS = 600

# Surprises are counted in levels, each this much wider than the one below.
_SCORE_BUCKET_RATIO = 1.02

ANOMALY_SIGNALS = ("card_amount", "terminal_amount", "place", "hour", "burst")

_BASE_COLUMNS = ("trx_id", "client_id", "terminal_id", "trx_amount")


def compute_anomaly_scores(
    transactions: DataFrame, cardholders: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Every transaction with its rarities, their sum, its rank from 1 and the ``main_reason``."""
    surprises = stash(_compute_signal_levels(transactions, cardholders, terminals))
    rarities = {aspect: col(f"{aspect}_rarity") for aspect in ANOMALY_SIGNALS}
    strongest = greatest(*rarities.values())
    reasons = [when(rarity == strongest, aspect) for aspect, rarity in rarities.items()]
    scored = _compute_rarity_scores(surprises).withColumns(
        {
            "anomaly_score": sum(rarities.values()),
            "main_reason": when(strongest > 0, coalesce(*reasons)).otherwise("none"),
        }
    )
    ranked = with_row_index(
        scored.orderBy(desc("anomaly_score"), "trx_id"), "anomaly_rank"
    )
    return ranked.withColumn("anomaly_rank", col("anomaly_rank") + 1)


def _compute_rarity_scores(surprises: DataFrame) -> DataFrame:
    levels = surprises.select(
        posexplode(array(*ANOMALY_SIGNALS)).alias("aspect", "level")
    )
    # Levels are logarithms, so even a burst of a trillion rows stays below 2,000.
    found = levels.groupBy("aspect", "level").count().collect()
    counts = [
        [0] * (max((row.level for row in found), default=0) + 1)
        for _ in ANOMALY_SIGNALS
    ]
    for aspect, level, rows in found:
        counts[aspect][level] = rows

    def rarity(aspect: str, per_level: list[int]) -> Column:
        at_least = integer_array(
            reversed(list(accumulate(reversed(per_level)))), "bigint"
        )
        observed = log(sum(per_level) / get(at_least, aspect))
        modelled = F.pow(lit(_SCORE_BUCKET_RATIO), aspect) - 1
        return least(observed, modelled).alias(f"{aspect}_rarity")

    return surprises.select(*_BASE_COLUMNS, *map(rarity, ANOMALY_SIGNALS, counts))


def _compute_signal_levels(
    transactions: DataFrame, cardholders: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Each transaction with the level of its surprise in every aspect; 0 where it is unknown."""
    unique = deduplicate_transactions(
        transactions, "client_id", "terminal_id", "trx_datetime", "trx_amount"
    )
    rows = stash(
        with_home_distance(unique, cardholders, terminals).select(
            "trx_id",
            "client_id",
            "terminal_id",
            finite("trx_amount").alias("trx_amount"),
            signed_log(finite("trx_amount")).alias("size"),
            null_to_false(col("distance") >= HOME_RADIUS).alias("far"),
            floor_div(
                second_of_day("trx_datetime"), SECONDS_PER_DAY // _DAYPART_COUNT
            ).alias("part"),
            floor_div(unix_seconds("trx_datetime"), _BURST_WINDOW_SECONDS).alias(
                "slot"
            ),
        )
    )
    population = rows.agg(
        null_to_zero(avg("size")).alias("mean"),
        null_to_zero(var_pop("size")).alias("variance"),
        ((count_if("far") + 1) / (F.count("*") + 1)).alias("far_share"),
        (null_to_zero(F.max("slot") - F.min("slot")) + 1).alias("slots"),
    ).first()

    surprises = {
        "card_amount": _amount_anomaly_score(col("card"), population),
        "terminal_amount": _amount_anomaly_score(col("terminal"), population),
        "place": _location_anomaly_score(population),
        "hour": _hour_anomaly_score(),
        "burst": _burst_anomaly_score(population),
    }

    def level(surprise: Column) -> Column:
        steps = log1p(greatest(surprise, lit(0.0))) / math.log(_SCORE_BUCKET_RATIO)
        return floor(steps).cast("int")

    levels = [level(surprises[aspect]).alias(aspect) for aspect in ANOMALY_SIGNALS]
    return _with_usage_stats(rows).select(*_BASE_COLUMNS, *levels)


def _with_usage_stats(rows: DataFrame) -> DataFrame:
    """Add the totals of the row's ``card`` and ``terminal``, and the card's ``uses`` in a slot."""
    size = col("size")
    totals = [
        F.count("*").alias("rows"),
        F.count(size).alias("sizes"),
        F.sum(size).alias("sum"),
        F.sum(size * size).alias("squares"),
    ]
    parts = array(*[count_if(col("part") == part) for part in range(_DAYPART_COUNT)])
    cards = rows.groupBy("client_id").agg(
        struct(*totals, parts.alias("parts")).alias("card")
    )
    terminals = rows.groupBy("terminal_id").agg(
        struct(*totals, count_if("far").alias("far")).alias("terminal")
    )
    slots = rows.groupBy("client_id", "slot").agg(F.count("*").alias("uses"))
    # Stashed, the totals have a known size, and if they are small the rows need not be shuffled.
    joined = lookup(rows, stash(cards), ["client_id"])
    joined = lookup(joined, stash(terminals), ["terminal_id"])
    return lookup(joined, stash(slots.where(col("uses") > 1)), ["client_id", "slot"])


def _amount_anomaly_score(record: Column, population: Row) -> Column:
    size = col("size")
    count = record["sizes"] - 1 + _PRIOR_ROWS
    prior_square = population.variance + population.mean**2
    mean = (record["sum"] - size + _PRIOR_ROWS * population.mean) / count
    square = (record["squares"] - size * size + _PRIOR_ROWS * prior_square) / count
    variance = greatest(square - mean * mean, lit(_MIN_VARIANCE))
    surprise = (
        (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((size - mean) ** 2 / variance / _TAIL_DEGREES_OF_FREEDOM)
    )
    return surprise * when(size > mean, 1.0).otherwise(_SMALL_AMOUNT_WEIGHT)


def _location_anomaly_score(population: Row) -> Column:
    """Paying far from home is no surprise where everybody does, such as at a web shop."""
    terminal = col("terminal")
    others_far = terminal["far"] - 1 + _PRIOR_ROWS * population.far_share
    return when(col("far"), -log(others_far / (terminal["rows"] - 1 + _PRIOR_ROWS)))


def _hour_anomaly_score() -> Column:
    """Relative to the card's favourite part of the day."""
    parts = col("card")["parts"]
    own = get(parts, col("part").cast("int"))
    return log((array_max(parts) + _PRIOR_ROWS) / (own + _PRIOR_ROWS))


def _burst_anomaly_score(population: Row) -> Column:
    """The Poisson deviance of the card's other uses in the slot, given its usual rate."""
    expected = col("card")["rows"] / population.slots
    others = col("uses") - 1
    return when(others > expected, others * log(others / expected) - others + expected)
