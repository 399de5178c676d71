"""Removal of documents that hold benchmark questions, also with other numbers or names.

Texts are turned into templates: a number becomes ``<number>``, a unit of measure
``<unit>``, and a run of capitalised words ``<name>``; other words are lower-cased and lose
the punctuation around them. So 1,200 or New York is one placeholder, just as 4 or Paris. A question copied with other values keeps its
template. A second reading ignores case and takes names literally, so that copies in upper
or lower case are found as well. Windows of ``WINDOW`` template words are hash-joined
against the benchmark, and the windows that meet are checked for slot consistency: within one
copy of the question, a value must always be replaced by the same value. Everything runs as
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import stored
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.session import read_table

# A power of two: window hashes are built by doubling.
WINDOW = 8
MIN_COVERAGE = 0.6
# The readings of a text: capitalised words are names; case is ignored; nothing is a placeholder.
NAMES, CASELESS, LITERAL = 0, 1, 2
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
    "mg g kg t oz lb lbs gram grams pound pounds ton tons ml l litre litres liter liters "
    "s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "kmh mph percent dollar dollars euro euros cent cents degree degrees"
).split()


# A number keeps its separators: 3.5, 1,200, 10:30. Nothing here backtracks, so texts can be long.
NUMBER = r"\p{N}[\p{L}\p{N}]*+(?:[-.,:/'’\u00a0\u202f]\p{N}[\p{L}\p{N}]*+)*+"
WORD = r"[\p{L}\p{N}]++"
CAPITALISED = r"\p{Ll}*+[\p{Lu}\p{Lt}][\p{L}\p{N}]*+"
NAME = rf"{CAPITALISED}(?:[^\p{{L}}\p{{N}}]++{CAPITALISED})*+"


def words_of(text: Column, *kinds: str) -> Column:
    """The stretches of a text that match one of the patterns, in order."""
    return F.regexp_extract_all(text, F.lit("|".join(kinds)), F.lit(0))


def with_template(source: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Adds the words of a text and their template, as the column ``reading`` says.

    In a template numbers, units after a number, and capitalised words are placeholders.
    The caseless reading has lower-case words only, so none of them is a name; the template of
    the literal reading is these words. Each step is a projection of its own, so that its
    result is computed once.
    """
    words, template = f"{prefix}words", f"{prefix}template"
    caseless = words_of(F.lower(text), NUMBER, WORD)
    read = F.when(F.col("reading") == NAMES, words_of(F.col(text), NAME, NUMBER, WORD)).otherwise(caseless)
    out = source.withColumn(words, read).withColumn(template, F.transform(words, F.lower))
    out = out.withColumn(template, F.zip_with(
        words, template,
        lambda word, small: F.when((word < ":") & (F.col("reading") != LITERAL), "<number>").when(word != small, "<name>").otherwise(small),
    ))
    return out.withColumn(template, F.zip_with(
        template, F.slice(F.concat(F.array(F.lit("")), template), 1, F.size(words)),
        lambda word, last: F.when((last == "<number>") & word.isin(UNITS), "<unit>").otherwise(word),
    ))


def _with_windows(templates: DataFrame) -> DataFrame:
    """Adds ``windows``: for each template word, a hash of the ``width`` words from there on.

    Hashes of runs are joined in pairs, to runs of two, four and eight words; for other widths
    the last pair overlaps. The last hashes cover fewer words, so they never equal one of a
    whole window.
    """
    out = templates.withColumn("windows", F.transform("template", lambda w: F.xxhash64("reading", "width", w)))
    length = 1
    while length < WINDOW:
        more = F.col("width") - length
        later = F.slice("windows", 1 + F.least(F.lit(length), more), F.size("template"))
        longer = F.zip_with("windows", later, lambda a, b: F.xxhash64(a, b))
        out = out.withColumn("windows", F.when(more > 0, longer).otherwise(F.col("windows")))
        length *= 2
    return out


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_text, reading, width, length, n_windows, item_at, window) of the windows that can identify a question.

    Windows with fewer than WINDOW / 2 literal words say too little. A question whose template
    is shorter than WINDOW, as names and numbers of several parts are one word there, is one window.
    Questions with less than WINDOW words, or without a telling window, are matched word by word.
    """
    items = benchmark.select("item_id", F.col("text").alias("item_text")).where("item_text is not null").distinct()
    items = items.withColumn("reading", F.explode(F.array(F.lit(NAMES), F.lit(CASELESS), F.lit(LITERAL))))
    items = items.where((F.col("reading") == LITERAL) | (F.size(words_of(F.col("item_text"), WORD)) >= WINDOW))
    telling = F.expr(
        "filter(transform(windows, (w, i) -> struct(i as item_at, w as window)), x -> "
        f"x.item_at + width <= size(template) and (reading = {LITERAL} or 2 * size(filter(slice(template, x.item_at + 1, width), t -> t not like '<%')) >= {WINDOW}))"
    )
    templates = with_template(items, "item_text").withColumn("width", F.least(F.lit(WINDOW), F.size("template")))
    windows = _with_windows(templates).withColumn("telling", telling)
    others = F.max(F.when(F.col("reading") != LITERAL, F.size("telling"))).over(Window.partitionBy("item_id", "item_text"))
    windows = windows.withColumn("others", F.coalesce(others, F.lit(0))).where((F.col("reading") != LITERAL) | (F.col("others") == 0))
    return windows.select(
        "item_id", "item_text", "reading", "width", F.size("template").alias("length"), F.size("telling").alias("n_windows"),
        F.inline_outer("telling"),
    )


def _occurrences(matches: DataFrame, min_coverage: float) -> DataFrame:
    """Groups the matches of a question in a document into places where it may stand.

    A match tells where the question would start: ``at - item_at``. Starts less than a
    question's length apart belong together, so words may be missing or added. As ranges of
    that length can cut a copy in two, they are laid twice, shifted by half. The whole
    document counts as one more place, for a question that is scattered over it. Within a
    place, each window of the question is matched once, by the start that most windows share.
    """
    question = ["doc_id", "text_key", "item_id", "reading"]
    start, length = F.col("at") - F.col("item_at"), F.col("length")
    places = F.array(
        F.struct(F.lit(0).alias("grid"), F.floor(start / length).alias("cell")),
        F.struct(F.lit(1).alias("grid"), F.floor(start / length + 0.5).alias("cell")),
        F.struct(F.lit(2).alias("grid"), F.lit(0).cast("long").alias("cell")),
    )
    each = matches.select(*question, "n_windows", "length", F.inline("matches"))
    placed = each.select("*", start.alias("start"), F.explode(places).alias("place"))
    support = F.count("*").over(Window.partitionBy(*question, "place", "start"))
    return (
        placed.withColumn("support", support)
        .groupBy(*question, "place", "item_at")
        .agg(F.first("n_windows").alias("n_windows"), F.max_by("at", F.struct("support", -F.col("start"))).alias("at"))
        .groupBy(*question, "place")
        .agg(
            (F.count("*") / F.first("n_windows")).alias("coverage"),
            F.sort_array(F.collect_list(F.struct("item_at", "at"))).alias("matches"),
        )
        .where(F.col("coverage") >= min_coverage)
        .groupBy(*question)
        .agg(F.collect_set(F.struct("coverage", "matches")).alias("occurrences"))
    )


def _slot_pairs() -> Column:
    """For each occurrence, the distinct (question value, document value) pairs of all placeholders that met.

    A name at either end of the question is ``open``: in the document, capitalised words around
    the question may have joined it.
    """
    pair = (
        f"filter(transform(sequence(0, least({WINDOW}, size(item_template)) - 1), k -> struct("
        "get(item_words, m.item_at + k) as asked, get(words, m.at + k) as found,"
        " get(item_template, m.item_at + k) as kind,"
        " get(item_template, m.item_at + k) = '<name>' and m.item_at + k in (0, size(item_template) - 1) as open"
        ")), p -> p.kind like '<%')"
    )
    return F.expr(
        "transform(occurrences, o -> struct(o.coverage as coverage,"
        f" array_distinct(flatten(transform(o.matches, m -> {pair}))) as pairs))"
    )


def leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Benchmark questions found in documents: one row per (doc_id, item_id).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``coverage`` is the share
    of the question's windows found in the document, at least ``min_coverage``; ``exact``
    tells whether all numbers, units and names are the question's own, in any case. At most one slot
    value in five may be replaced inconsistently; of several copies, one that holds is enough. Questions of
    less than WINDOW words, or with hardly any word but values and names, are found as verbatim
    copies in any case; a question of one word is found wherever that word stands. Null texts
    and null ids have no result; rows that share an id are judged one by one and give one row.
    """
    questions = stored(_question_windows(benchmark.where("item_id is not null")), "question-windows")
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), "text"
    )
    # Few rows: a reading and a width are worth a pass only if some question needs them.
    needed = questions.where("window is not null").select("reading", "width").distinct()
    readings = texts.crossJoin(F.broadcast(needed))
    matches = (
        _with_windows(with_template(readings, "text"))
        # The outer form: for an inner explode Spark also evaluates its input in a filter.
        .select("doc_id", "text_key", F.posexplode_outer("windows").alias("at", "window"))
        .join(broadcast_if_small(questions.drop("item_text", "width")), "window")
        .groupBy("doc_id", "text_key", "item_id", "reading")
        .agg(
            F.first("n_windows").alias("n_windows"),
            F.first("length").alias("length"),
            F.count_distinct("item_at").alias("n_found"),
            F.collect_list(F.struct("at", "item_at")).alias("matches"),
        )
        .where(F.col("n_found") / F.col("n_windows") >= min_coverage)
    )
    found = stored(_occurrences(matches, min_coverage), "benchmark-matches")
    items = questions.select("item_id", "item_text").distinct()
    near = found.join(broadcast_if_small(items), "item_id")
    met = with_template(texts.join(broadcast_if_small(near), ["doc_id", "text_key"]), "text")
    slots = with_template(met, "item_text", "item_").select(
        "doc_id", "item_id", "reading", F.explode(_slot_pairs()).alias("copy")
    ).select("doc_id", "item_id", "reading", "copy.*").withColumn("inner", F.filter("pairs", lambda p: ~p["open"]))
    # Names are no slots of the caseless reading; one that was changed shows in the coverage.
    own = F.forall("pairs", lambda p: p["asked"] == p["found"]) & ((F.col("reading") == NAMES) | (F.col("coverage") == 1))
    return (
        slots.where(F.size("inner") <= 1.2 * F.size(F.array_distinct("inner.asked")))
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.max(own).alias("exact"))
    )


def leaked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark questions that each document leaks."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
