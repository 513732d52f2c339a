"""Licence statements in documents, recognised sentence by sentence.

A text is split into sentences, and each is normalised and looked up among the
known licence sentences.  What remains of a document is a short sequence of
identifiers, which ordered rules turn into licences.  All of this is one
expression over the text column: the scan needs no shuffle, whatever documents
or sources are frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.llm.licence_rules import RULES, SENTENCES
from momentum_spark.llm.storage import read_table

# Identifiers of one rule may have so many other sentences between neighbours, such as a copyright line.
GAP = 3


# A line without letters or digits also ends one.
SENTENCE_END = r"(?<=[.!?:])\s+|[\r\n][^\p{L}\p{N}\r\n]*[\r\n]"
# Every known sentence has one of these words, so a text without them needs no closer look.
ANY_KNOWN = r"(?i)licen|permission|redistribution|software|warranty"

# A tag line names its licences itself, as identifiers that may be joined by AND, OR and WITH.
_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"
TAGGED = "tag:"  # starts the identifier of a tag line; the licences follow


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of characters other than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _known() -> Column:
    """A map from normalised sentences to identifiers."""
    pairs = [(form, name) for name, forms in SENTENCES.items() for form in forms]
    return F.map_from_arrays(F.array(*(normalised(F.lit(s)) for s, _ in pairs)), F.array(*(F.lit(i) for _, i in pairs)))


def sentence_identifiers(text: Column) -> Column:
    """The known sentences of a text: an array of (place, id), with places counted over all sentences.

    A sentence may run over several lines.  One that is unknown as a whole is looked
    up line by line, since a heading or note often ends without a full stop.
    """
    known = _known()
    tag = lambda line: F.regexp_extract(line, rf"^[^\p{{L}}\p{{N}}\r\n]*{TAG}\s*$", 1)
    tagged = lambda line: F.when(F.contains(line, F.lit("SPDX-License-Identifier:")) & (tag(line) != ""), F.concat(F.lit(TAGGED), tag(line)))
    look_up = lambda sentence: F.coalesce(F.element_at(known, normalised(sentence)), tagged(sentence))
    text = F.when(F.rlike(text, F.lit(ANY_KNOWN)), text)
    # Without white space after its colon and with a blank line after it, a tag is not split and ends its sentence.
    text = F.when(F.rlike(text, F.lit(TAG)), F.regexp_replace(text, TAG, "SPDX-License-Identifier:$1\n\n")).otherwise(text)
    whole = F.transform(F.split(text, SENTENCE_END), lambda s: F.struct(s.alias("text"), look_up(s).alias("id")))
    lines = lambda s: F.transform(F.split(s["text"], r"[\r\n]+"), look_up)
    parts = F.transform(whole, lambda s: F.when(s["id"].isNotNull() | (F.instr(s["text"], "\n") == 0), F.array(s["id"])).otherwise(lines(s)))
    places = F.transform(F.flatten(parts), lambda i, n: F.struct(n.alias("place"), i.alias("id")))
    return F.filter(places, lambda x: x["id"].isNotNull())


def _longest_rule(ids: Column, at: Column) -> Column:
    """The longest rule whose identifiers stand in order from index ``at`` on: (licence, sentences)."""
    own = F.get(ids, at)["id"]
    named = F.struct(F.substring(own, len(TAGGED) + 1, 1 << 30).alias("licence"), F.lit(1).alias("sentences"))
    found = F.when(F.startswith(own, F.lit(TAGGED)), named)
    for licence, names in sorted(RULES, key=lambda r: len(r[1])):
        part = F.slice(ids, at + 1, len(names))
        order = F.transform(part, lambda x: x["id"]) == F.array(*map(F.lit, names))
        near = F.element_at(part, -1)["place"] - F.element_at(part, 1)["place"] <= (len(names) - 1) * (GAP + 1)
        found = F.when(order & near, F.struct(F.lit(licence).alias("licence"), F.lit(len(names)).alias("sentences"))).otherwise(found)
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """The licence statements of ``docs``, one row each.

    Returns doc_id, licence (SPDX identifier, or a tag line's whole expression), first_sentence and last_sentence
    (places from 0 over the text's sentences) and sentences (how many the rule
    names).  A document with several statements has several rows, and one without
    any, an empty or a null text has none.  A statement inside a longer one does not
    count.  Repeated rows are each reported; a null doc_id stays null.
    """
    longest = max(len(names) for _, names in RULES)
    rows = docs.select("doc_id", sentence_identifiers(F.col("text")).alias("ids"))
    rows = rows.select("doc_id", "ids", F.transform("ids", lambda x, n: _longest_rule(F.col("ids"), n)).alias("rules"))
    places = F.transform("rules", lambda r, n: F.struct(n.alias("at"), r["licence"].alias("licence"), r["sentences"].alias("sentences")))
    rows = rows.select("doc_id", "ids", "rules", F.filter(places, lambda m: m["licence"].isNotNull()).alias("matches"))

    def covered(match: Column) -> Column:
        before = F.slice("rules", F.greatest(match["at"] - longest + 2, F.lit(1)), F.least(match["at"], F.lit(longest - 1)))
        return F.exists(F.transform(before, lambda r, n: r["sentences"] > F.size(before) - n), lambda x: x)

    kept = F.filter("matches", lambda m: ~F.coalesce(covered(m), F.lit(False)))
    found = rows.select("doc_id", "ids", F.explode_outer(kept).alias("m")).filter("m.at is not null")
    first, last = (F.element_at("ids", F.col("m.at") + n)["place"] for n in (F.lit(1), F.col("m.sentences")))
    return found.select("doc_id", "m.licence", first.alias("first_sentence"), last.alias("last_sentence"), "m.sentences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence statements in the documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
