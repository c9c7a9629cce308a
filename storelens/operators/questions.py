"""Text jobs over tables of chat questions: cleaning, keyword tags, greetings, entities, column and
value matching, and topic trends.

Each job labels a whole column of questions with column expressions and higher-order
array functions. Dictionaries that come from the data (product names, category and
region values) are joined, never looped over on the driver; fuzzy product matching
joins only words and names whose lengths can still reach the similarity cut-off.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Question intents found by substring, tried in order; the first group that matches wins.
INTENT_PHRASES = [
    ("schema", ["what columns", "which columns", "list columns", "dataset columns", "fields"]),
    ("aggregation", ["how many records", "how many rows", "row count", "number of records", "number of rows"]),
    ("quality", ["missing", "null", "duplicate", "quality", "outlier"]),
    ("profiling", ["profile", "summary", "summarize", "describe", "statistics", "data types"]),
]

# Operations named by whole words, tried in order.
OPERATION_WORDS = [
    ("average", ["average", "avg", "mean"]),
    ("sum", ["sum", "total"]),
    ("max", ["max", "highest", "largest"]),
    ("min", ["min", "lowest", "smallest"]),
    ("count", ["count"]),
]

# Metrics named by whole words, tried in order, and the column each one means.
METRIC_WORDS = [
    ("Sales", ["sales", "revenue", "income"]),
    ("Profit", ["profit", "earnings", "margin"]),
    ("Order ID", ["orders", "order"]),
    ("Region", ["region", "area", "location"]),
    ("Category", ["category", "segment", "type"]),
    ("Order Date", ["date"]),
    ("Quantity", ["quantity", "units"]),
    ("Discount", ["discount"]),
    ("Customer ID", ["customer"]),
]

# Region words recognised in questions, in priority order.
REGION_WORDS = ["north", "south", "east", "west", "usa", "europe", "asia", "uk", "india"]

# Greetings that mark a message as small talk.
GREETINGS = ["hi", "hello", "hey", "thanks", "thank you", "bye", "good morning", "good afternoon",
             "good evening", "how are you"]

# Substrings that mark a message as a question about the data.
DATA_TERMS = ["total", "sum", "average", "avg", "mean", "count", "max", "min", "top", "bottom", "highest",
              "lowest", "trend", "compare", "by region", "by category", "profit", "sales", "revenue", "order",
              "quantity", "discount", "month", "year", "over time", "performance", "product", "customer", "row",
              "record", "column", "field", "schema", "missing", "duplicate", "quality", "outlier", "forecast",
              "predict", "growth", "how many", "what is the", "show me", "list", "find"]

# Compass regions matched as substrings by entity extraction, and the metrics it knows.
ENTITY_REGIONS = ["north", "south", "east", "west"]
ENTITY_METRICS = ["sales", "revenue", "profit"]

# Openings that make a message a follow-up of the previous answer.
FOLLOW_UP_PREFIXES = ["what about", "how about", "and for", "and the", "what of", "now for", "same for",
                      "also for", "for the"]
# Openings that make a short message a new question rather than a follow-up.
NEW_QUESTION_OPENINGS = ["hi", "hello", "hey", "help", "who", "what", "show", "list", "top", "total",
                         "how many", "compare", "trend"]


def user_questions(turns: DataFrame) -> DataFrame:
    """User turns, one row per (conv_id, turn): logged copies collapse."""
    return turns.where(F.col("role") == "user").dropDuplicates(["conv_id", "turn"])


def _whole_word(q: Column, words: list[str]) -> Column:
    return q.rlike(r"\b(" + "|".join(words) + r")\b")


def _first_match(pairs: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for label, cond in reversed(pairs):
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def clean_questions(turns: DataFrame) -> DataFrame:
    stop = StopWordsRemover.loadDefaultStopWords("english")
    q = user_questions(turns)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    kept = F.filter(words, lambda w: ~F.array_contains(F.array(*[F.lit(s) for s in stop]), w))
    return q.select("conv_id", "turn",
                    F.when(F.col("text").isNotNull(), F.array_join(kept, " ")).alias("cleaned"),
                    F.when(F.col("text").isNotNull(), F.size(kept)).cast("int").alias("n_words"))


def norm_alnum(col: Column) -> Column:
    return F.regexp_replace(F.lower(col), "[^a-z0-9]", "")


def column_match(text: Column, columns: list[str]) -> Column:
    """Struct (column_name, how) of the column a text names: containment first, else a prefix match."""
    q = norm_alnum(text)
    cands = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("name"),
                               F.lit("".join(ch for ch in c.lower() if ch.isalnum() and ch.isascii())).alias("n"))
                      for i, c in enumerate(columns)])
    contained = F.filter(cands, lambda c: (F.length(c["n"]) > 0) & F.instr(q, c["n"]).cast("boolean"))
    best = F.array_max(F.transform(contained, lambda c: F.struct(F.length(c["n"]).alias("l"),
                                                                 c["name"].alias("name"))))

    def prefix(c):
        lc = F.greatest(F.lit(3), F.length(c["n"]) - 1)
        lq = F.greatest(F.lit(3), F.length(q) - 1)
        return q.startswith(c["n"].substr(F.lit(1), lc)) | c["n"].startswith(q.substr(F.lit(1), lq))
    pre = F.try_element_at(F.filter(cands, prefix), F.lit(1))
    name = F.when(F.length(q) == 0, F.lit(None)).otherwise(F.coalesce(best["name"], pre["name"]))
    how = (F.when(F.length(q) == 0, F.lit(None)).when(best.isNotNull(), F.lit("contains"))
           .when(pre.isNotNull(), F.lit("prefix")))
    return F.struct(name.alias("column_name"), how.alias("how"))


def match_columns(turns: DataFrame, columns: list[str]) -> DataFrame:
    m = column_match(F.col("text"), columns)
    return user_questions(turns).select("conv_id", "turn", m["column_name"].alias("column_name"),
                                        m["how"].alias("how"))


def tag_columns(text: Column, columns: list[str]) -> dict[str, Column]:
    q = F.lower(text)
    intent = _first_match([(name, F.exists(F.array(*[F.lit(p) for p in phrases]),
                                           lambda p: F.instr(q, p) > 0))
                           for name, phrases in INTENT_PHRASES])
    operation = _first_match([(name, _whole_word(q, words)) for name, words in OPERATION_WORDS])
    metric = _first_match([(name, _whole_word(q, words)) for name, words in METRIC_WORDS])
    metric = F.coalesce(metric, column_match(text, columns)["column_name"])
    aggregation = intent == "aggregation"
    region = _first_match([(r, _whole_word(q, [r])) for r in REGION_WORDS])
    year = F.regexp_extract(q, r"\b(20\d\d)\b", 1)
    return {"intent": intent,
            "operation": F.when(aggregation, F.lit("count")).otherwise(operation),
            "metric": F.when(aggregation, F.lit("records")).otherwise(metric),
            "region": region, "year": F.when(year != "", year)}


def tag_questions(turns: DataFrame, columns: list[str]) -> DataFrame:
    tags = tag_columns(F.col("text"), columns)
    return user_questions(turns).select("conv_id", "turn", *[c.alias(n) for n, c in tags.items()])


def flag_chat_messages(turns: DataFrame, columns: list[str]) -> DataFrame:
    q = F.trim(F.lower("text"))
    greet = F.exists(F.array(*[F.lit(g) for g in GREETINGS]),
                     lambda g: (q == g) | q.startswith(F.concat(g, F.lit(" "))) | q.startswith(F.concat(g, F.lit("!")))
                     | q.startswith(F.concat(g, F.lit(","))))
    terms = DATA_TERMS + [c.lower() for c in columns]
    data = F.exists(F.array(*[F.lit(t) for t in terms]), lambda t: F.instr(q, t) > 0)
    return user_questions(turns).select("conv_id", "turn", F.coalesce(greet, F.lit(False)).alias("is_greeting"),
                                        F.coalesce(data, F.lit(False)).alias("has_data_terms"))


def similarity(a: Column, b: Column) -> Column:
    """100 x (1 - edit distance / length of the longer string)."""
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(longer == 0, F.lit(100.0)).otherwise(
        (F.lit(1.0) - F.levenshtein(a, b) / longer) * 100.0)


def extract_entities(turns: DataFrame, products: DataFrame, metric_cut: float = 80.0,
                     product_cut: float = 85.0) -> DataFrame:
    """Years, top-N, regions, metrics and fuzzy-matched product names per user question.

    ``products`` holds one column ``product_name``. A name is cut into one piece more than
    the edits the cut-off allows, so a matching word holds one of them unchanged and near its
    place. Words meet only the names they share such a piece with.
    """
    qs = user_questions(turns).select("conv_id", "turn", F.coalesce(F.lower("text"), F.lit("")).alias("q"))
    words = F.filter(F.split(F.col("q"), r"\s+"), lambda w: w != "")
    years = F.filter(F.regexp_extract_all("q", F.lit(r"\b(20\d\d)\b"), 1),
                     lambda y: (y.cast("int") >= 2015) & (y.cast("int") <= 2026))
    after = F.when(F.instr("q", "top") > 0, F.expr("substring(q, instr(q, 'top') + 3)"))
    top_n = F.regexp_extract(after, r"^ ?(\d+)", 1)
    regions = F.filter(F.array(*[F.lit(r) for r in ENTITY_REGIONS]), lambda r: F.instr(F.col("q"), r) > 0)

    def best_metric(w):
        scored = F.array(*[F.struct(similarity(w, F.lit(m)).alias("s"), F.lit(-i).alias("o"), F.lit(m).alias("m"))
                           for i, m in enumerate(ENTITY_METRICS)])
        return F.array_max(scored)
    long_words = F.filter(words, lambda w: F.length(w) > 2)
    best = F.transform(long_words, best_metric)
    found_metrics = F.transform(F.filter(best, lambda b: b["s"] > metric_cut), lambda b: b["m"])
    metrics = F.filter(F.array(*[F.lit(m) for m in ENTITY_METRICS]), lambda m: F.array_contains(found_metrics, m))

    base = qs.select("conv_id", "turn", "q", words.alias("words"), years.alias("years"),
                     F.when(top_n != "", top_n.try_cast("int")).alias("top_n"), regions.alias("regions"),
                     metrics.alias("metrics"))
    # Fuzzy product matches: distinct long words against names of compatible length.
    qwords = base.select("conv_id", "turn", F.explode(F.array_distinct(
        F.filter("words", lambda w: F.length(w) > 3))).alias("word"))
    distinct_words = qwords.select("word").distinct()
    ratio = 1.0 - (100.0 - product_cut) / 100.0
    lens = F.sequence(F.ceil(F.length("word") * ratio).cast("int"),
                      F.floor(F.length("word") / ratio).cast("int"))
    edits = F.floor(F.floor(F.col("len") / ratio) * (100.0 - product_cut) / 100.0 + 1e-9).cast("int")

    def piece(text: str, i: Column, shift: Column) -> Column:
        start, end = (F.floor(k * F.col("len") / (F.col("edits") + 1)).cast("int") for k in (i, i + 1))
        return F.struct(i.alias("piece"), F.substring(F.col(text), F.greatest(start + shift + 1, F.lit(1)), end - start)
                        .alias("part"))
    numbers, shifts = F.sequence(F.lit(0), F.col("edits")), F.sequence(-F.col("edits"), F.col("edits"))
    word_pieces = (distinct_words.select("word", F.explode(lens).alias("len")).withColumn("edits", edits)
                   .select("word", "len", F.inline(F.array_distinct(F.flatten(F.transform(
                       numbers, lambda i: F.transform(shifts, lambda shift: piece("word", i, shift))))))))
    names = (products.where(F.col("product_name").isNotNull()).select("product_name").distinct()
             .withColumn("lname", F.lower("product_name")).withColumn("len", F.length("lname")).withColumn("edits", edits)
             .select("product_name", "lname", "len", F.inline(F.transform(numbers, lambda i: piece("lname", i, F.lit(0))))))
    pairs = word_pieces.join(names, ["len", "piece", "part"]).select(
        "word", "product_name", similarity(F.col("word"), F.col("lname")).alias("s"))
    best_product = pairs.groupBy("word").agg(
        F.min(F.struct((-F.col("s")).alias("k"), F.col("product_name").alias("p"))).alias("b"))
    matched = best_product.where(-F.col("b.k") > product_cut).select("word", F.col("b.p").alias("product"))
    per_q = (qwords.join(matched, "word").groupBy("conv_id", "turn")
             .agg(F.array_sort(F.collect_set("product")).alias("products")))
    out = base.join(per_q, ["conv_id", "turn"], "left")
    products_col = F.coalesce("products", F.array().cast("array<string>"))
    found = (F.size("years") > 0) | (F.size("metrics") > 0) | (F.size("regions") > 0) | (F.size(products_col) > 0)
    return out.select("conv_id", "turn", "years", "top_n", "regions", "metrics", products_col.alias("products"),
                      found.alias("found"))


def _strip_prefix(q: Column) -> tuple[Column, Column]:
    """(is_prefixed, text after the follow-up prefix)."""
    hit = F.lit(None).cast("string")
    for p in reversed(FOLLOW_UP_PREFIXES):
        hit = F.when(q.startswith(p), F.lit(p)).otherwise(hit)
    rest = F.when(hit.isNotNull(), F.substr(q, F.length(hit) + 1))
    return hit.isNotNull(), rest


def dimension_values(lines: DataFrame) -> DataFrame:
    """Distinct lower-cased category and region values: (dimension, v, o) with o the dimension order."""
    return (lines.select(F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.lower("category").alias("v"), F.lit(0).alias("o")),
        F.struct(F.lit("region").alias("dimension"), F.lower("region").alias("v"), F.lit(1).alias("o")))).alias("x"))
        .select("x.*").where(F.col("v").isNotNull() & (F.length("v") > 0)).distinct())


def question_frame(turns: DataFrame, columns: list[str]) -> DataFrame:
    """User turns with follow-up flag, follow-up text f, question text q and the measure meant."""
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    dedup = turns.dropDuplicates(["conv_id", "turn"])
    prev_answer = F.last(F.when(F.col("role") == "assistant", F.col("text")), ignorenulls=True).over(w)
    q = F.trim(F.lower("text"))
    prefixed, rest = _strip_prefix(q)
    n_words = F.size(F.filter(F.split(q, r"\s+"), lambda x: x != ""))
    opens_new = F.exists(F.array(*[F.lit(o) for o in NEW_QUESTION_OPENINGS]), lambda o: q.startswith(o))
    follow = prefixed | ((n_words <= 4) & ~opens_new)
    f = F.regexp_replace(F.trim(F.coalesce(rest, q)), r"\?+$", "")
    connector = (F.instr(q, " for ") > 0) | (F.instr(q, " in ") > 0) | (F.instr(q, " of ") > 0)
    tags = tag_columns(F.col("text"), columns)
    measure = (F.when(follow, F.when(F.lower(F.coalesce("_prev", F.lit(""))).contains("profit"), "profit")
                      .otherwise("sales"))
               .when(connector, F.when(tags["metric"] == "Profit", "profit").otherwise("sales")))
    return (dedup.withColumn("_prev", prev_answer).where(F.col("role") == "user")
            .select("conv_id", "turn", q.alias("q"), f.alias("f"), follow.alias("follow_up"),
                    connector.alias("connector"), measure.alias("measure")))


def _substrings(text: str, lengths: str) -> Column:
    """Every substring of ``text`` whose length is in the array column ``lengths``."""
    return F.flatten(F.transform(F.col(lengths), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(F.col(text)) - n + 1, F.lit(0))),
        lambda p: F.substring(F.col(text), p, n))))


def match_values(qs: DataFrame, values: DataFrame) -> DataFrame:
    """The value each question means, by equi-joins on substrings.

    "v inside the text" joins the text's substrings of each value length to the values;
    "follow-up text inside v" joins the follow-up text to the values' substrings. Both are
    exact, and the work grows with text and value lengths, never with all pairs.
    """
    # Distinct value lengths: bounded by the longest value, so collecting them is cheap.
    lens = [r[0] for r in values.select(F.length("v")).distinct().collect()]
    arr = F.array(*[F.lit(n) for n in sorted(lens)]) if lens else F.array().cast("array<int>")
    base = qs.select("conv_id", "turn", "q", "f", "follow_up", "connector").withColumn("_lens", arr)
    in_q = (base.where(~F.col("follow_up") & F.col("connector"))
            .select("conv_id", "turn", F.explode(F.array_distinct(_substrings("q", "_lens"))).alias("v")))
    in_f = (base.where(F.col("follow_up"))
            .select("conv_id", "turn", F.explode(F.array_distinct(_substrings("f", "_lens"))).alias("v")))
    value_parts = values.select("dimension", "o", "v", F.explode(F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("v")), lambda n: F.transform(
            F.sequence(F.lit(1), F.length("v") - n + 1), lambda p: F.substring("v", p, n)))))).alias("part"))
    f_in_v = (base.where(F.col("follow_up") & (F.length("f") > 0)).select("conv_id", "turn", F.col("f").alias("part"))
              .join(value_parts, "part").select("conv_id", "turn", "dimension", "o", "v"))
    hits = (in_q.unionByName(in_f).join(values, "v").select("conv_id", "turn", "dimension", "o", "v")
            .unionByName(f_in_v))
    # An empty follow-up text lies inside every value: it means the smallest value overall.
    first = values.agg(F.min(F.struct("o", "v", "dimension")).alias("m")).first()["m"]
    if first is not None:
        empty = (base.where(F.col("follow_up") & (F.length("f") == 0))
                 .select("conv_id", "turn", F.lit(first["dimension"]).alias("dimension"),
                         F.lit(first["o"]).alias("o"), F.lit(first["v"]).alias("v")))
        hits = hits.unionByName(empty)
    best = hits.groupBy("conv_id", "turn").agg(F.min(F.struct("o", "v", "dimension")).alias("b"))
    return (qs.join(best, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "follow_up",
                    F.when(F.col("follow_up") | F.col("connector"), F.col("b.dimension")).alias("dimension"),
                    F.when(F.col("follow_up") | F.col("connector"), F.col("b.v")).alias("matched"), "measure"))


def match_dimension_values(turns: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """Category or region value a question or follow-up means, with that slice's totals."""
    matched = match_values(question_frame(turns, columns), dimension_values(lines))
    sums = (lines.select(F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.lower("category").alias("matched")),
        F.struct(F.lit("region").alias("dimension"), F.lower("region").alias("matched")))).alias("x"),
        "sales", "profit").select("x.*", "sales", "profit")
        .where(F.col("matched").isNotNull()).groupBy("dimension", "matched")
        .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("ts"), F.avg("sales").alias("ms"),
             F.coalesce(F.sum("profit"), F.lit(0.0)).alias("tp"), F.avg("profit").alias("mp"),
             F.count(F.lit(1)).alias("n_rows")))
    j = matched.join(sums, ["dimension", "matched"], "left")
    return j.select("conv_id", "turn", "follow_up", "dimension", "matched", "measure",
                    F.when(F.col("measure") == "profit", F.col("tp")).otherwise(F.col("ts")).alias("total"),
                    F.when(F.col("measure") == "profit", F.col("mp")).otherwise(F.col("ms")).alias("mean"),
                    "n_rows")


def question_topics_by_month(turns: DataFrame, columns: list[str]) -> DataFrame:
    q = user_questions(turns)
    tags = tag_columns(F.col("text"), columns)
    g = (q.select(F.date_format("sent_at", "yyyy-MM").alias("month"),
                  F.coalesce(tags["intent"], F.lit("none")).alias("intent"))
         .groupBy("month", "intent").agg(F.count(F.lit(1)).alias("n_questions")))
    total = F.sum("n_questions").over(Window.partitionBy("month"))
    return g.select("month", "intent", "n_questions", (F.col("n_questions") * 100.0 / total).alias("share_pct"))
