"""Licence notices in texts: lines, whole texts and passages inside them, against known wordings.

Texts and templates are reduced to lower-case words and compared by the Dice
coefficient of their word pairs, ``2 * common / (pairs in one + pairs in the
other)``. It cannot reach the threshold unless a fixed share of a template's pairs
is in the text, so only texts with that share are looked at in detail. Everything
is column expressions, joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.licence_templates import TEMPLATES
from sensorflow.llm.tables import join_side, materialized

WORD = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _pairs(words: Column) -> Column:
    """Word pairs in order, repeats included."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def find_licences(docs: DataFrame, threshold: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, line, licence, similarity``: one row for every line, whole text or passage like a template.

    ``line`` counts from 0 and is null for a text of several lines that matches
    as a whole. Of several templates the most similar one is named, then the
    first of the list. A passage is a run of words as long as a template,
    within a line or over several; it is given with the line it starts in, unless
    it overlaps a line or text that matches or a passage that has more in common
    with a template.
    ``templates`` are names and wordings of two words or more. Null and empty
    texts and texts of one word match nothing; a repeated row gives its matches again.
    """
    known = docs.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, wording string")
    wordings = (known.withColumn("words", _words(F.col("wording"))).withColumn("wording_size", F.size("words") - 1)
                .select("template", "licence", "wording_size", F.explode(_pairs(F.col("words"))).alias("pair"))
                .groupBy("template", "licence", "wording_size", "pair").agg(F.count("*").alias("wording_n")))
    ratio = threshold / (2 - threshold) - 1e-9  # rounding must not cut off a similarity of exactly the threshold

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    words = (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "digest", _words(F.col("text")).alias("words"))
             .where(F.size("words") > 1))
    pairs = words.select("row", "doc_id", "digest", F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
    of_text = [F.first(c).alias(c) for c in ("doc_id", "digest")]
    # The templates are a short list that the caller passes as an argument, so they fit every task.
    found = (pairs.join(F.broadcast(wordings.select("pair").distinct()), "pair").groupBy("row")
             .agg(*of_text, F.collect_list(F.struct("pair", "at")).alias("found")))
    places = (found.select("row", "doc_id", "digest", F.inline("found")).groupBy("row", "pair")
              .agg(*of_text, F.sort_array(F.collect_list("at")).alias("places")).join(F.broadcast(wordings), "pair"))
    # A pair counts as often as the template has it: not if that many equal ones lie between it and the start.
    counted = F.transform("places", lambda at, i: F.struct(at.alias("at"), F.when(
        i >= F.col("wording_n"), F.get("places", (i - F.col("wording_n")).cast("int"))).otherwise(-1).alias("before")))
    likely = (places.groupBy("row", "template", "licence", "wording_size")
              .agg(*of_text, F.sum(F.least(F.size("places"), "wording_n")).alias("most"), F.sort_array(F.flatten(F.collect_list(counted))).alias("hits"))
              .where(F.col("most") >= F.col("wording_size") * ratio))
    likely = materialized(_with_lines(materialized(likely), texts))

    owner = ["row", "doc_id", "template", "licence"]
    in_line = F.count_if((F.col("at") <= F.col("last")) & (F.col("before") < F.col("first")))
    by_line = (likely.select(*owner, "wording_size", F.inline("hits")).groupBy(*owner, "wording_size", "line", "first", "last")
               .agg(in_line.alias("common")).select(*owner, _match(True, *map(F.col, ("line", "first", "last", "common"))).alias("m")))
    longer = likely.select(*owner, F.explode(F.concat(_whole_text(), _passages())).alias("m"))
    matches = by_line.unionByName(longer).select(*owner, "m.*").where(F.col("similarity") >= threshold)
    best = F.max_by(F.struct("unit", "line", "first", "last", "common", "similarity", "template", "licence"),
                    F.struct("similarity", -F.col("template")))
    single = matches.groupBy("row", "doc_id", "unit", "line", "first", "last").agg(best.alias("m"))
    rank = F.struct((~F.col("m.unit")).alias("passage"), (-F.col("m.common") * F.col("m.similarity")).alias("weight"), "m.template", "m.first", "m")
    chosen = F.aggregate("ranked", F.filter("ranked", lambda r: ~r["passage"]), lambda kept, r: F.when(
        r["passage"] & ~F.exists(kept, lambda k: (k["m"]["first"] <= r["m"]["last"]) & (r["m"]["first"] <= k["m"]["last"])),
        F.concat(kept, F.array(r))).otherwise(kept))
    return (single.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(rank)).alias("ranked"))
            .select("doc_id", F.explode(chosen).alias("r")).select("doc_id", "r.m.line", "r.m.licence", "r.m.similarity"))


def _with_lines(likely: DataFrame, texts: DataFrame) -> DataFrame:
    """``likely`` with the line of every hit, and where that begins and ends; only the lines of likely texts are counted."""
    sizes = F.transform(F.split("text", "\n", -1), lambda line: F.size(_words(line)))
    lines = (texts.join(join_side(likely.select("digest").distinct()), "digest", "left_semi").groupBy("digest")
             .agg(F.first("text").alias("text")).select("digest", sizes.alias("sizes")))
    in_line = lambda n, i: F.transform(F.slice(F.sequence(F.lit(0), n), F.lit(1), n), lambda at: F.struct(
        i.alias("line"), at.alias("from_first"), (n - 2 - at).alias("to_last")))
    # A table function in between keeps Spark from numbering the words again for every hit.
    rows = likely.join(lines, "digest").select(F.inline(F.array(F.struct(
        "row", "doc_id", "template", "licence", "wording_size", "hits", F.size("sizes").alias("lines"),
        F.flatten(F.transform("sizes", in_line)).alias("placed")))))
    at = lambda h: F.get("placed", h["at"])
    hits = F.transform("hits", lambda h: F.struct(
        h["at"].alias("at"), h["before"].alias("before"), at(h)["line"].alias("line"),
        (h["at"] - at(h)["from_first"]).alias("first"), (h["at"] + at(h)["to_last"]).alias("last")))
    return rows.select("row", "doc_id", "template", "licence", "wording_size", "lines", F.size("placed").alias("n_words"), hits.alias("hits"))


def _match(unit: bool, line: Column, first: Column, last: Column, common: Column) -> Column:
    """A run of word pairs from ``first`` to ``last`` with ``common`` of them in the template."""
    similarity = 2 * common / (last - first + 1 + F.col("wording_size"))
    return F.struct(F.lit(unit).alias("unit"), line.cast("int").alias("line"), first.cast("int").alias("first"),
                    last.cast("int").alias("last"), common.cast("int").alias("common"), similarity.alias("similarity"))


def _whole_text() -> Column:
    """A text of several lines as a whole."""
    last = F.col("n_words") - 2
    whole = F.array(_match(True, F.lit(None), F.lit(0), last, F.size(F.filter("hits", lambda h: h["before"] < 0))))
    return F.when(F.col("lines") > 1, whole).otherwise(F.slice(whole, 1, 0))


def _passages() -> Column:
    """Runs as long as the template from every pair of it in the text."""
    size = F.col("wording_size")

    def run(h: Column, i: Column) -> Column:
        last = h["at"] + size - 1
        common = F.size(F.filter(F.slice("hits", i + 1, size), lambda o: (o["at"] <= last) & (o["before"] < h["at"])))
        return _match(False, h["line"], h["at"], last, common)

    return F.transform("hits", run)
