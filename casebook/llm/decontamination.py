"""Benchmark questions in a corpus, also with other numbers, names or units.

A text becomes a template: numbers and units turn into placeholders for their kind, all other
words into hashes.  Where a question has a name, any word matches, whatever its case or
place in the sentence.  Every window of five template words of every document is
looked up among the benchmark's windows.  Where one is found, the passage around it is
compared with the whole question: four fifths of the question's windows must be there, and
the slots must agree.  That is, wherever the question repeats a value the passage repeats
one too.

Everything runs as DataFrame expressions.  Not all of a question's windows need looking up:
a passage with four fifths of them has at least one of any fifth and one more, so the rarest
windows of each question stand for it, and phrases that many questions share are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored

WINDOW = 5
SIMILARITY = 0.8
# Windows with fewer ordinary words than this are no evidence.
LEAST_WORDS = 3
# Benchmark windows are broadcast up to this number (some 100 MB), and joined by a shuffle
# beyond it.
BROADCAST_WINDOWS = 4_000_000

NUMBER, NAME, UNIT = 1, 2, 3
# Units of measure and money, and words for numbers.
UNITS = """mm cm m km mg g kg lb lbs oz ml l litre litres liter liters inch inches foot feet yard yards mile miles
    second seconds minute minutes hour hours day days week weeks month months year years percent
    cent cents dollar dollars euro euros pound pounds metre metres meter meters gram grams
    kilogram kilograms kilometre kilometres kilometer kilometers degree degrees""".split()
NUMBER_WORDS = """two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred
    thousand million""".split()

# Capitalized words, and those inside a sentence.
_CAPITALIZED = r"(?<![\p{L}\p{M}])\p{Lu}\p{Ll}+(?![\p{L}\p{M}])"
_INSIDE = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+"
_WORD = r"\p{N}+(?:[.,:/]\p{N}+)*|[\p{L}\p{M}]+"


def words(text: Column) -> Column:
    """The lower-case words and numbers of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def template(words: Column) -> Column:
    """One ``long`` per word: the kind of a number or unit, or the hash of another word."""
    return F.transform(words, lambda w: F.when((w >= "0") & (w < ":") | w.isin(NUMBER_WORDS), F.lit(NUMBER))
                       .when(w.isin(UNITS), F.lit(UNIT))
                       .otherwise(F.xxhash64(w)))


def question_names(benchmark: DataFrame) -> DataFrame:
    """``item_id, names``: the lower-case names in each question that has any.

    A capitalized word is a name if it stands inside a sentence, or if no question has it in
    lower case.
    """
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    common = benchmark.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![\p{L}\p{M}])\p{Ll}+"), F.lit(0))).alias("name")).distinct()
    inside = benchmark.select("item_id", F.explode(found(_INSIDE)).alias("name")).withColumn("name", F.lower("name"))
    opening = benchmark.select("item_id", F.explode(found(_CAPITALIZED)).alias("name")).withColumn("name", F.lower("name"))
    return inside.union(opening.join(common, "name", "left_anti").select("item_id", "name")).groupBy("item_id").agg(F.collect_set("name").alias("names"))


def _window_at(codes: Column, at: Column, mask: Column | int) -> Column:
    """Hash of a window in which the places of the mask's bits match any word."""
    if isinstance(mask, int):
        return F.xxhash64(F.lit(mask), *[F.lit(0).cast("long") if mask >> i & 1 else F.get(codes, at + i) for i in range(WINDOW)])
    return F.xxhash64(mask, *[F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit(0).cast("long")).otherwise(F.get(codes, at + i)) for i in range(WINDOW)])


def _name_mask(codes: Column, at: Column) -> Column:
    return sum((F.when(F.get(codes, at + i) == NAME, F.lit(1 << i)).otherwise(F.lit(0)) for i in range(WINDOW)), F.lit(0))


def _places(codes: Column) -> Column:
    """Where the windows of a template start; none when it is too short."""
    last = F.size(codes) - WINDOW
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _is_slot(code: Column) -> Column:
    return code.between(NUMBER, UNIT)


def question_windows(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct questions, and the windows by which to find them.

    Questions with the same template that repeat their slot values in the same places are
    one; its ``item_id`` is the smallest.  Questions without a window of enough ordinary
    words, such as those under five words, can't be told from other text and are left out.
    """
    asked = (benchmark.join(question_names(benchmark), "item_id", "left").select("item_id", "names", words(F.col("text")).alias("words"))
             .withColumn("codes", F.zip_with("words", template(F.col("words")), lambda w, c: F.when(
                 ~_is_slot(c) & F.coalesce(F.array_contains("names", w), F.lit(False)), F.lit(NAME).cast("long")).otherwise(c)))
             .withColumn("pattern", F.transform("codes", lambda c, i: F.when(
                 _is_slot(c), F.array_position(F.col("words"), F.get("words", i))).otherwise(F.lit(0))))
             .groupBy("codes", "pattern").agg(F.min_by("words", "item_id").alias("words"), F.min("item_id").alias("item_id")))
    placed = asked.select("item_id", F.explode(_places(F.col("codes"))).alias("at"), "codes").where(
        F.size(F.filter(F.slice("codes", F.col("at") + 1, WINDOW), lambda c: ~_is_slot(c))) >= LEAST_WORDS)
    placed = placed.withColumn("mask", _name_mask(F.col("codes"), F.col("at")))
    placed = placed.withColumn("hash", _window_at(F.col("codes"), F.col("at"), F.col("mask")))
    placed = stored(placed.groupBy("item_id", "hash", "mask").agg(F.min("at").alias("at")), "question-windows")
    shared = placed.groupBy("hash").agg(F.count("*").alias("questions"))
    own = Window.partitionBy("item_id")
    anchors = (placed.join(shared, "hash")
               .withColumn("rank", F.row_number().over(own.orderBy("questions", F.bit_count("mask"), "at")))
               .withColumn("windows", F.count("*").over(own))
               .where(F.col("rank") <= F.floor((1 - SIMILARITY) * F.col("windows") + 1e-9) + 1)
               .select("hash", "item_id", "at", "mask"))
    hashes = placed.groupBy("item_id").agg(F.collect_set("hash").alias("hashes"), F.collect_set("mask").alias("masks"))
    return stored(asked.join(hashes, "item_id"), "questions"), stored(anchors, "anchors")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question, as ``doc_id, item_id, similarity``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.  There is one row
    per document and distinct question; ``similarity`` is the share of the question's windows
    found in its best passage.  Empty and NULL texts match nothing, and rows without an id
    take no part.
    """
    questions, anchors = question_windows(benchmark.where("item_id IS NOT NULL AND text IS NOT NULL"))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    masks = [r["mask"] for r in anchors.select("mask").distinct().collect()]  # 16 at most
    anchors = anchors.drop("mask")
    if anchors.count() <= BROADCAST_WINDOWS:
        anchors = F.broadcast(anchors)
    looked_up = (docs.select("doc_id", template(words(F.col("text"))).alias("codes"))
                 .where(F.size("codes") >= WINDOW)
                 .select("doc_id", "codes", F.explode(F.sequence(F.lit(0), F.size("codes") - WINDOW)).alias("found_at"))
                 .select("doc_id", "found_at", F.explode(F.array(*[_window_at(F.col("codes"), F.col("found_at"), m) for m in masks]).cast("array<long>")).alias("hash")))
    passages = stored(looked_up.join(anchors, "hash").select("doc_id", "item_id", (F.col("found_at") - F.col("at")).alias("start")).distinct(),
                      "passages")

    # The passage has room for some words more than the question.
    room = F.ceil(F.size("codes") * (1 - SIMILARITY)).cast("int")
    begin = F.greatest(F.col("start") - room, F.lit(0))
    there = F.slice("doc_codes", begin + 1, F.size("codes") + 2 * room)
    windows = F.flatten(F.transform("masks", lambda m: F.transform(_places(there), lambda i: _window_at(there, i, m))))
    # A name is paired with a word only between words that match, as the passage may be shifted.
    told = lambda i: F.when(F.col("start") + i >= 0, F.get("doc_codes", F.col("start") + i))
    alike = lambda i: F.coalesce((F.get("codes", i) == NAME) | (F.get("codes", i) == told(i)), F.get("codes", i).isNull())
    pairs = F.filter(
        F.transform("codes", lambda c, i: F.when(
            _is_slot(c) & ((told(i) == c) | (c == NAME) & told(i).isNotNull() & alike(i - 1) & alike(i + 1)),
            F.struct(F.get("words", i).alias("asked"), F.get("doc_words", F.col("start") + i).alias("told")))),
        lambda p: p.isNotNull())
    compared = (docs.join(passages.select("doc_id").distinct(), "doc_id", "left_semi")
                .select("doc_id", words(F.col("text")).alias("doc_words"))
                .withColumn("doc_codes", template(F.col("doc_words")))
                .join(passages, "doc_id").join(questions, "item_id")
                .select("doc_id", "item_id", F.array_distinct(pairs).alias("pairs"),
                        (F.size(F.array_intersect("hashes", windows)) / F.size("hashes")).alias("similarity")))
    agree = F.size(F.array_distinct("pairs.asked")) == F.size("pairs")
    return (compared.where((F.col("similarity") >= SIMILARITY - 1e-9) & agree)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question, with all their columns."""
    found = stored(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a question of the benchmark, and which."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
