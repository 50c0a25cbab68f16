"""Personal data: what patterns find, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  A word next to such an entity can disclose it as well, for example a
name that only ever occurs with one phone number.  How much it discloses is
estimated from the corpus: the pointwise mutual information of word and entity
over the information content of the entity (Sanchez and Batet, "C-sanitized",
2016).  1 means that the word always comes with the entity.  Words above a
threshold are generalised, those above a higher one are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.rows import row_key, same_row
from visitflow.operators.lookup import freeze

#: Patterns by kind.  They start where a run of their characters starts, or where
#: the last match ended; later starts within a run can't match if that one doesn't.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # whole runs of 16 to 19 digits with single separators; shorter and longer runs are no cards
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
CONTEXT = 80
"""Characters on either side of an entity in which words are looked at."""
MIN_CONTEXTS = 3
"""Different contexts in which a word must come with an entity to count at all."""
GENERALISE, REMOVE = 0.8, 0.95
"""Disclosure above which a word is generalised, and above which it is removed."""
_WORD = r"\p{L}{3,}"


def _matches(text: Column, pattern: str) -> Column:
    """Matches in order, each with the length of the text since the last one and
    the text on either side of it."""
    between = F.split(text, pattern, -1)
    # Zipped, as a split inside of the lambda would run again for each match.
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), between,
                          F.slice(between, F.lit(2), F.greatest(F.size(between), F.lit(0))))
    return F.transform(
        F.filter(zipped, lambda z: z.getField("0").isNotNull()),
        lambda z: F.struct(
            z.getField("0").alias("match"), F.length(z.getField("1")).alias("skipped"),
            F.right(z.getField("1"), F.lit(CONTEXT + 1)).alias("before"),
            F.left(z.getField("2"), F.lit(CONTEXT + 1)).alias("after")))


def _placed(rows: DataFrame, by: list[str]) -> DataFrame:
    """``start`` and ``end`` of the ``found`` matches, from what lies between them."""
    so_far = Window.partitionBy(*by).orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("found.match")
    return (rows.withColumn("end", F.sum(F.col("found.skipped") + size).over(so_far).cast("int"))
            .withColumn("start", F.col("end") - size))


def _is_valid() -> Column:
    """What patterns can't say: parts of addresses up to 255, check digits, numbers of digits."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    part = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (
        F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255)
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    luhn = F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(d.try_cast("int"), i)),
                       F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return (F.when(F.col("kind") == "ip", F.forall(F.split("match", r"\."), part))
            .when(F.col("kind") == "card", luhn % 10 == 0)
            .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
            .otherwise(True))


def find_entities(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (id and text hash), ``kind``, ``start``, ``end``, ``match`` and the
    text ``before`` and ``after`` it, for every entity.

    Matches of a kind are leftmost and don't overlap.  Places count characters;
    ``end`` is exclusive.  Rows with equal id and text are one document.
    """
    body = F.col("text")
    hints = {"email": body.contains("@"), "ip": body.rlike(r"[0-9]\.[0-9]"),
             "card": body.rlike("[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), "phone": body.contains("+")}
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.when(hints[kind], _matches(body, p)).alias("matches"))
                      for kind, p in PATTERNS.items()])
    matches = (docs.where(F.col(text).isNotNull()).select(row_key(key, text).alias("row"), F.col(text).alias("text"))
               .select("row", F.explode(found).alias("f"))
               .select("row", "f.kind", F.posexplode("f.matches").alias("n", "found")).distinct())
    return _placed(matches, ["row", "kind"]).select("row", "kind", "start", "end", "found.*").where(_is_valid()).drop("skipped")


def _nearby_words(entities: DataFrame) -> DataFrame:
    """Whole words next to entities that come up in several contexts."""
    shared = entities.groupBy("kind", "match").agg(
        F.count_distinct("row").alias("entity_docs"),
        F.count_distinct(F.xxhash64("before", "after")).alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS)
    cut = F.length("side.text") > CONTEXT
    side = (entities.join(shared.drop("contexts"), ["kind", "match"])
            .withColumn("context", F.xxhash64("before", "after"))
            .withColumn("side", F.explode(F.array(
                F.struct(F.lit(True).alias("left"), F.col("before").alias("text")),
                F.struct(F.lit(False).alias("left"), F.col("after").alias("text")))))
            .withColumn("near", F.when(cut & F.col("side.left"), F.regexp_replace("side.text", r"^\p{L}+", ""))
                        .when(cut, F.regexp_replace("side.text", r"\p{L}+$", "")).otherwise(F.col("side.text")))
            .select("row", "kind", "match", "entity_docs", "context",
                    F.explode(F.regexp_extract_all("near", F.lit(_WORD), F.lit(0))).alias("word")))
    return side.withColumn("word", F.lower("word"))


def _word_places(docs: DataFrame, rows: DataFrame, key: str, text: str) -> DataFrame:
    """All words of the documents in ``rows``, with their places."""
    wanted = rows.select(F.col("row").alias("wanted")).distinct()
    zipped = F.arrays_zip(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), F.split("text", _WORD, -1))
    found = F.transform(F.filter(zipped, lambda z: z.getField("0").isNotNull()), lambda z: F.struct(
        z.getField("0").alias("match"), F.length(z.getField("1")).alias("skipped")))
    words = (docs.select(row_key(key, text).alias("row"), F.col(text).alias("text"))
             .join(wanted, same_row("row", "wanted"), "left_semi")
             .select("row", F.posexplode(found).alias("n", "found")).distinct())
    return _placed(words, ["row"]).select("row", F.lower("found.match").alias("word"), "start", "end")


def disclosing_words(docs: DataFrame, entities: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row``, ``start``, ``end`` and ``disclosure`` of words that give an entity away.

    They count at all their places in the documents that have the entity.
    """
    words = freeze(_nearby_words(entities), "nearby-words")
    pairs = words.groupBy("kind", "match", "word").agg(
        F.first("entity_docs").alias("entity_docs"), F.count_distinct("row").alias("both"),
        F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS)
    seen = (docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"\P{L}+"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("word_docs")))
    total = F.lit(float(docs.count()))
    information = F.log(total / F.col("entity_docs"))
    shared = F.log(total * F.col("both") / (F.col("word_docs") * F.col("entity_docs")))
    strong = (pairs.join(seen, "word").where(information > 0)
              .withColumn("disclosure", shared / information).where(F.col("disclosure") >= GENERALISE)
              .select("kind", "match", "word", "disclosure"))
    terms = freeze(entities.select("row", "kind", "match").distinct().join(strong, ["kind", "match"])
                   .groupBy("row", "word").agg(F.max("disclosure").alias("disclosure")), "disclosing-words")
    return (_word_places(docs, terms, key, text).alias("p")
            .join(terms.alias("t"), same_row("p.row", "t.row") & (F.col("p.word") == F.col("t.word")))
            .select("p.row", "start", "end", "disclosure"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document with personal data: ``row`` and ``spans``.

    A span has ``order`` (of its kind in KINDS), ``start``, ``end``, ``kind`` and
    ``disclosure`` (1 for entities).  Spans are sorted by kind and place; those
    of different kinds may overlap.
    """
    entities = freeze(find_entities(docs, key, text), "entities")
    words = disclosing_words(docs, entities, key, text).withColumn("kind", F.lit("term"))
    spans = entities.select("row", "start", "end", "kind", F.lit(1.0).alias("disclosure")).unionByName(words)
    order = F.array_position(F.lit(KINDS), F.col("kind")).cast("int").alias("order")
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct(order, "start", "end", "kind", "disclosure"))).alias("spans"))


def _with_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    found = find_personal_data(docs, key, text)
    return docs.withColumn("_own", row_key(key, text)).join(
        found.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), same_row("_own", "_row"), "left")


def personal_data_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, the number of entities of each kind, and all
    places as ``kind:start:end``, of entities alone (``base_spans``) and with
    disclosing words (``spans``).  A NULL text has none."""
    spans = F.coalesce("_spans", F.array().cast(
        "array<struct<order:int,start:int,end:int,kind:string,disclosure:double>>"))
    count = lambda kind: F.size(F.filter("_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return _with_spans(docs, key, text).withColumn("_spans", spans).select(
        key, *map(count, PATTERNS),
        listed(F.filter("_spans", lambda s: s.kind != "term")).alias("base_spans"), listed(F.col("_spans")).alias("spans"))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with entities replaced by their kind, as in ``[email]``, disclosing
    words by ``[term]``, and the most disclosing ones removed.  Where spans
    overlap, the first counts."""
    by_place = F.array_sort(F.transform("_spans", lambda s: F.struct(
        s.start.alias("start"), (-s.end).alias("to"), s.kind.alias("kind"), s.disclosure.alias("disclosure"))))
    apart = F.filter("_placed", lambda s, i: (i == 0) | (s.start >= F.coalesce(
        F.array_max(F.transform(F.slice("_placed", 1, F.greatest(i, F.lit(1))), lambda p: -p.to)), F.lit(0))))
    label = lambda s: F.when((s.kind == "term") & (s.disclosure >= REMOVE), F.lit("")).otherwise(
        F.concat(F.lit("["), s.kind, F.lit("]")))
    piece = lambda s, i: F.concat(
        F.substring(F.col(text), F.coalesce(-F.get("_apart", i - 1).to, F.lit(0)) + 1,
                    s.start - F.coalesce(-F.get("_apart", i - 1).to, F.lit(0))), label(s))
    rest = F.substring(F.col(text), -F.element_at("_apart", -1).to + 1, F.length(text))
    marked = _with_spans(docs, key, text).withColumn("_placed", by_place).withColumn("_apart", apart)
    return marked.withColumn(text, F.when(F.size("_apart") > 0, F.concat(
        F.array_join(F.transform("_apart", piece), ""), rest)).otherwise(F.col(text))).select(*docs.columns)
