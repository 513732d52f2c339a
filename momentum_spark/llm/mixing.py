"""Sampling documents towards target shares of source, language and topic.

Iterative proportional fitting scales the token weight of every (source,
language, topic) cell until each marginal meets its target.  A cell cannot give
more than it holds, so weights are capped there in every round and the other
cells make up for it.  A cell's weight over its tokens is the probability with
which its documents are taken.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momentum_spark.llm.storage import broadcast_if_small, keeps_columns, read_table, saved

SHARE = 0.5  # of all tokens, to be taken
SMOOTHING = 0.5  # target shares are natural shares to this power
TOLERANCE = 0.002
ROUNDS = 20
FEW_CELLS = 100_000  # so many are fitted in one task; more are spread over the cluster
MARGINALS = ("source", "lang", "topic")

# Words that tell a text's topic, in English, French and German.
TOPIC_WORDS = {
    "health": "patient patients disease treatment hospital doctor symptoms medicine "
    "maladie traitement hôpital médecin santé krankheit behandlung krankenhaus arzt gesundheit",
    "law": "court judge law defendant plaintiff attorney contract statute "
    "tribunal juge loi avocat contrat gericht richter gesetz anwalt vertrag",
    "finance": "bank market investment shares profit inflation stock loan "
    "banque marché bourse bénéfice crédit aktien börse gewinn kredit zinsen",
    "technology": "software computer server code data network algorithm internet "
    "logiciel ordinateur réseau données serveur rechner netzwerk daten programm datei",
    "sport": "team match season player coach league goal championship "
    "équipe joueur saison entraîneur championnat mannschaft spieler trainer liga meisterschaft",
    "science": "research experiment theory species energy molecule physics biology "
    "recherche expérience théorie espèce énergie forschung theorie energie molekül physik",
    "politics": "government election parliament minister president vote senate policy "
    "gouvernement élection parlement ministre politique regierung wahl bundestag partei politik",
}
LEAST_TOPIC_WORDS = 2  # different ones in a text; with fewer, its layout decides


def word_count(text: Column | str) -> Column:
    """Words of a text between white space, the token weight used here; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_topic(text: Column | str, topic_words: dict[str, str] = TOPIC_WORDS) -> Column:
    """The topic of which a text has the most different words, the first in ``topic_words`` on ties.

    ``topic_words`` maps each topic to its lower-case words, between spaces.  Case does not
    matter, and words end at white space and ASCII punctuation.  Texts with fewer than
    ``LEAST_TOPIC_WORDS`` words of every topic, null and empty ones too, have the form of
    their layout as topic.
    """
    lists = {topic: F.array(*map(F.lit, dict.fromkeys(words.split()))) for topic, words in topic_words.items()}
    every = F.array(*map(F.lit, dict.fromkeys(" ".join(topic_words.values()).split())))
    words = F.split(F.lower(text), r"[\s\p{Punct}]+")

    def best(found: Column) -> Column:
        scores = [(F.size(F.array_intersect(found, own)), F.lit(-n), F.lit(topic)) for n, (topic, own) in enumerate(lists.items())]
        return F.array_max(F.array(*(F.struct(a.alias("words"), b.alias("place"), c.alias("topic")) for a, b, c in scores)))

    # As a one-element array, the few topical words are looked for once and not again for every topic.
    top = F.transform(F.array(F.array_intersect(words, every)), best)[0]
    told = F.transform(F.array(top), lambda t: F.when(t["words"] >= LEAST_TOPIC_WORDS, t["topic"]))[0]
    return F.coalesce(told, text_form(text))


def text_form(text: Column | str) -> Column:
    """The form of a text, told from its layout: table, list, note, article or long read."""
    text = F.coalesce(text, F.lit("")) if isinstance(text, Column) else F.coalesce(F.col(text), F.lit(""))
    size, lines = F.length(text), F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    bars = size - F.length(F.translate(text, "|", ""))
    return (
        F.when(bars * 50 > size, "table")
        .when(size < 80 * lines, "list")
        .when(size < 1000, "note")
        .when(size < 10_000, "article")
        .otherwise("long read")
    )


def smoothed_targets(cells: DataFrame, column: str, power: float = SMOOTHING) -> DataFrame:
    """Target shares of one marginal that lift small values: natural shares to ``power``, scaled to 1."""
    sums = saved(cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("target")), "targets")
    total = sums.agg(F.sum("target")).first()[0] or 1.0
    return sums.withColumn("target", F.col("target") / total)


def _with_sums(cells: DataFrame, column: str, few: bool) -> DataFrame:
    """Add ``_sum``, the weight of all cells that share a value of ``column``."""
    if few:  # one task holds all cells, so a window needs no shuffle
        return cells.withColumn("_sum", F.sum("weight").over(Window.partitionBy(column)))
    return cells.join(cells.groupBy(column).agg(F.sum("weight").alias("_sum")), column)


def rake(cells: DataFrame, targets: dict[str, DataFrame], share: float = SHARE) -> DataFrame:
    """Add ``weight``, the tokens to take from each cell.

    ``cells`` has the marginals' columns, without nulls, and ``tokens``; ``targets``
    maps each of those columns to a table (column, target) whose targets sum to 1.
    Values without a target get weight 0.  Fitting ends when a round
    moves less than ``TOLERANCE`` of the weight, or after ``ROUNDS`` rounds with a warning.  Where a value
    holds fewer tokens than its target asks for, all of them are taken.
    """
    columns = [*cells.columns, "weight"]
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    few = cells.limit(FEW_CELLS + 1).count() <= FEW_CELLS
    for column, target in targets.items():
        goal = (F.col("target") * share * total).alias(f"_goal_{column}")
        cells = cells.join(target.select(column, goal), column, "left")
    cells = saved(cells.withColumn("weight", F.col("tokens") * F.lit(share)), "cells")
    for _ in range(ROUNDS):
        new = (cells.coalesce(1) if few else cells).withColumn("_old", F.col("weight"))
        for column in targets:
            factor = F.coalesce(f"_goal_{column}", F.lit(0.0)) / F.greatest("_sum", F.lit(1e-9))
            scaled = F.least(F.col("tokens").cast("double"), F.col("weight") * factor)
            new = _with_sums(new, column, few).withColumn("weight", scaled).drop("_sum")
        new = saved(new, "cells")
        cells = new.drop("_old")
        moved, held = new.agg(F.sum(F.abs(F.col("weight") - F.col("_old"))), F.sum("weight")).first()
        if (moved or 0) <= TOLERANCE * (held or 0):
            break
    else:
        warnings.warn(f"Target shares are not met: the last of {ROUNDS} rounds still moved {moved / held:.1%} of the weight", stacklevel=2)
    return cells.select(columns)


def _key(value: Column) -> Column:
    """A marginal's value as a string that is never null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def given_targets(spark: SparkSession, column: str, shares: dict[str | None, float]) -> DataFrame:
    """Target shares of one marginal from a caller's numbers, scaled to 1."""
    total = sum(shares.values())
    rows = spark.createDataFrame([(value, share / total) for value, share in shares.items()], "value string, target double")
    return rows.select(_key(F.col("value")).alias(column), "target")


def sampling_weights(
    docs: DataFrame,
    tokens: Column,
    topic: Column,
    share: float = SHARE,
    seed: int = 0,
    targets: dict[str, dict[str | None, float]] | None = None,
) -> DataFrame:
    """``docs`` with ``tokens``, ``topic``, ``probability`` and ``sampled``; such columns are replaced.

    A document is sampled if a hash of its doc_id and ``seed`` falls below its
    cell's probability, so a rerun takes the same ones and repeated rows share
    their fate.  A null source, language or topic is a value of its own.  Documents
    without tokens weigh nothing and are taken with probability ``share``.

    ``targets`` maps ``source``, ``lang`` or ``topic`` to the wanted share of each value, such as
    ``{"lang": {"en": 0.7, "fr": 0.3}}``; values left out are not sampled.  A marginal without targets gets
    its natural shares, smoothed.
    """
    unknown = set(targets or {}) - set(MARGINALS)
    if unknown:
        raise ValueError(f"no such marginals: {sorted(unknown)}; there are {MARGINALS}")
    docs = docs.withColumns({"tokens": F.coalesce(tokens, F.lit(0)).cast("long"), "topic": topic})
    return _sampled(docs.drop("probability", "sampled"), share, seed, targets or {})


@keeps_columns
def _sampled(docs: DataFrame, share: float, seed: int, targets: dict[str, dict[str | None, float]]) -> DataFrame:
    keys = {f"_{c}_key": _key(F.col(c)) for c in MARGINALS}
    cells = saved(docs.groupBy(*(v.alias(k) for k, v in keys.items())).agg(F.sum("tokens").alias("tokens")), "token-counts")
    filled = cells.filter("tokens > 0")
    wanted = {f"_{c}_key": given_targets(docs.sparkSession, f"_{c}_key", shares) for c, shares in targets.items()}
    weights = rake(filled, {k: wanted.get(k) or smoothed_targets(filled, k) for k in keys}, share)
    chances = weights.select(*keys, (F.col("weight") / F.col("tokens")).alias("probability"))
    joined = docs.withColumns(keys).join(broadcast_if_small(chances, FEW_CELLS), list(keys), "left").drop(*keys)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    joined = joined.withColumn("probability", F.when(F.col("tokens") > 0, F.col("probability")).otherwise(F.lit(share)))
    return joined.withColumn("sampled", chance < F.col("probability"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling probability and fate of every document."""
    docs = read_table(spark, data_dir, "documents")
    # Saved without the texts, so their words are counted once.
    docs = saved(docs.select("doc_id", "source", "lang", word_count("text").alias("tokens"), text_topic("text").alias("topic")), "weighed-texts")
    weighed = sampling_weights(docs, F.col("tokens"), F.col("topic"))
    return weighed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")
