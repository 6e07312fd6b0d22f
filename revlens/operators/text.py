"""Token-level text operators for keyword work.

Token lists stay inside each row as arrays and are transformed with higher-order
functions; stop-word and lemma tables are small lookup tables turned into in-task
lookups (see :mod:`revlens.functions.lookup`). Keyword rankings explode tokens and
aggregate them by ``(bank, term)``; the partial aggregation inside each task keeps the
shuffle at one row per distinct term and task, and top-k ranks are taken over the
aggregated terms with a per-task limit before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.lookup import TokenTable
from revlens.session import fresh_work_path
from revlens.sources.files import write_parquet

# Whole tokens that the word tokenizer splits in two: can+not, gim+me, gon+na, got+ta, lem+me, wan+na.
SPLIT_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
_SPLIT_RE = "\\b(?=(?:" + "|".join(SPLIT_WORDS) + ")\\b)(can|gim|gon|got|lem|wan)"

BASIC_LIST = "basic"
EXTENDED_LIST = "extended"


# ---------------------------------------------------------------- lookup tables

def stop_word_table(stop_words: DataFrame, which: str = BASIC_LIST) -> TokenTable:
    """The words of one stop-word list."""
    return TokenTable.of(stop_words.where(F.col("list") == which), "word")


def noun_lemma_table(word_forms: DataFrame) -> TokenTable:
    """``form -> lemma`` of the forms listed as nouns."""
    nouns = (word_forms.where(F.col("pos") == "NOUN")
             .groupBy("form").agg(F.min("lemma").alias("lemma")))
    return TokenTable.of(nouns, "form", "lemma")


def noun_or_name_lemma_table(word_forms: DataFrame) -> TokenTable:
    """``form -> lemma`` of nouns and proper nouns; the noun lemma wins."""
    rows = (word_forms.where(F.col("pos").isin("NOUN", "PROPN"))
            .groupBy("form")
            .agg(F.coalesce(F.min(F.when(F.col("pos") == "NOUN", F.col("lemma"))),
                            F.min("lemma")).alias("lemma")))
    return TokenTable.of(rows, "form", "lemma")


# ---------------------------------------------------------------- per-row token lists

def tokenize(text: Column) -> Column:
    """Lower-case, keep only ASCII letters as word characters, split, then split fused words.

    A null text gives an empty list.
    """
    letters = F.regexp_replace(F.lower(text), "[^a-z]+", " ")
    split = F.regexp_replace(letters, _SPLIT_RE, "$1 ")
    tokens = F.split(F.trim(split), " +")
    return F.coalesce(F.filter(tokens, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def remove_stopwords(tokens: Column, stops: TokenTable) -> Column:
    """Drop stop words and tokens shorter than three characters; order and repeats stay."""
    return F.filter(tokens, lambda t: (F.length(t) >= 3) & ~stops.contains(t))


def lemmatize(tokens: Column, lemmas: TokenTable) -> Column:
    """Replace each token listed as a noun form by its lemma; other tokens stay."""
    return F.transform(tokens, lambda t: lemmas.get(t, t))


def drop_stop_words(df: DataFrame, tokens: str, stops: TokenTable, out: str,
                    row_key: str = "ingest_seq") -> DataFrame:
    """Add ``out``: ``tokens`` without stop words and tokens under three characters."""
    if stops.in_task:
        return df.withColumn(out, remove_stopwords(F.col(tokens), stops))
    flagged = stops.aligned(df, tokens, "_stop", row_key, present=True)
    pairs = F.zip_with(F.col(tokens), F.col("_stop"), lambda t, f: F.struct(t.alias("t"), f.alias("f")))
    kept = F.filter(pairs, lambda z: (F.length(z["t"]) >= 3) & ~F.coalesce(z["f"], F.lit(False)))
    return flagged.withColumn(out, F.transform(kept, lambda z: z["t"])).drop("_stop")


def lemmatize_tokens(df: DataFrame, tokens: str, lemmas: TokenTable, out: str,
                     row_key: str = "ingest_seq") -> DataFrame:
    """Add ``out``: ``tokens`` with listed noun forms replaced by their lemma."""
    if lemmas.in_task:
        return df.withColumn(out, lemmatize(F.col(tokens), lemmas))
    looked = lemmas.aligned(df, tokens, "_lemma", row_key)
    return looked.withColumn(out, F.zip_with(F.col(tokens), F.col("_lemma"),
                                             lambda t, m: F.coalesce(m, t))).drop("_lemma")


def with_lemma_tokens(df: DataFrame, stop_words: DataFrame, word_forms: DataFrame, text: str = "review",
                      out: str = "tokens", row_key: str = "ingest_seq") -> DataFrame:
    """Add ``out``: the tokens of ``text`` without stop words, lemmatised; each list computed once."""
    staged = df.withColumn("_tokens", tokenize(F.col(text)))
    staged = drop_stop_words(staged, "_tokens", stop_word_table(stop_words), "_kept", row_key)
    staged = lemmatize_tokens(staged, "_kept", noun_lemma_table(word_forms), out, row_key)
    return staged.drop("_tokens", "_kept")


def with_clean_text(df: DataFrame, stop_words: DataFrame, word_forms: DataFrame,
                    text: str = "review", row_key: str = "ingest_seq") -> DataFrame:
    """Add ``clean_text``: lemmatised tokens without stop words, joined by single spaces."""
    staged = with_lemma_tokens(df, stop_words, word_forms, text, "_lemmas", row_key)
    return staged.withColumn("clean_text", F.array_join(F.col("_lemmas"), " ")).drop("_lemmas")


# ---------------------------------------------------------------- TF-IDF keywords

VOCABULARY_MAPS = 128  # a group's vocabulary is dealt into so many small maps


def _once(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_words(df: DataFrame, text: str, extended: TokenTable, row_key: str) -> DataFrame:
    """Add ``words``: those left after the extended stop list."""
    words = F.regexp_extract_all(F.col(text), F.lit("[a-z0-9_]{2,}"), 0)
    if extended.in_task:
        return df.withColumn("words", F.filter(words, lambda w: ~extended.contains(w)))
    staged = extended.aligned(df.withColumn("_all", words), "_all", "_stop", row_key, present=True)
    pairs = F.zip_with(F.col("_all"), F.col("_stop"), lambda t, f: F.struct(t.alias("t"), f.alias("f")))
    kept = F.transform(F.filter(pairs, lambda z: ~F.coalesce(z["f"], F.lit(False))), lambda z: z["t"])
    return staged.withColumn("words", kept).drop("_all", "_stop")


def _terms(w: Column) -> Column:
    """Words and pairs of neighbours."""
    pairs = F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    return F.concat(w, F.array_compact(pairs))


def tfidf_keywords(docs: DataFrame, extended: TokenTable, features: int = 200, top_n: int = 30,
                   group: str = "bank", doc: str = "ingest_seq", text: str = "clean_text") -> DataFrame:
    """Rank each group's terms by mean L2-normalised TF-IDF weight over its documents.

    Per group: the vocabulary is the ``features`` terms of highest total count (ties by
    term); ``idf = ln((1 + n) / (1 + df)) + 1`` with ``n`` counting empty documents; each
    document is normalised over vocabulary terms; the score is the sum of weights over
    ``n``. Returns ``(group, rank, term, score)`` for ranks ``1..top_n``.

    The words of each document are written once and read twice: for the counts of terms per
    group, which give the vocabularies, and to weight each document inside its own row. So only
    sums per group and term are shuffled.
    """
    words = _with_words(docs.where(F.col(group).isNotNull()).select(group, doc, text), text, extended, doc).select(group, "words")
    words = write_parquet(words, fresh_work_path(docs.sparkSession, "staging", "document_words"))
    n_docs = words.groupBy(group).agg(F.count(F.lit(1)).alias("n"))

    # Behind all terms of a document stand its distinct ones, which count documents.
    # posexplode_outer: an inner explode makes the optimizer add a non-empty-array filter
    # that repeats the whole token pipeline below it.
    listed = words.select(group, _terms(F.col("words")).alias("terms")).select(
        group, F.size("terms").alias("size"), F.posexplode_outer(F.concat("terms", F.array_distinct("terms"))).alias("place", "term"))
    totals = (listed.where(F.col("term").isNotNull()).groupBy(group, "term")
              .agg(F.count_if(F.col("place") < F.col("size")).alias("total"), F.count_if(F.col("place") >= F.col("size")).alias("df")))
    by_total = Window.partitionBy(group).orderBy(F.col("total").desc(), F.col("term").asc())
    vocab = (totals.withColumn("_r", F.row_number().over(by_total)).where(F.col("_r") <= features).join(n_docs, group)
             .select(group, "n", "term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf")))
    place = lambda term: F.pmod(F.hash(term), F.lit(VOCABULARY_MAPS))
    maps = F.transform(F.sequence(F.lit(0), F.lit(VOCABULARY_MAPS - 1)),
                       lambda i: F.map_from_entries(F.filter("entries", lambda e: place(e["term"]) == i)))
    vocab = vocab.groupBy(group, "n").agg(F.collect_list(F.struct("term", "idf")).alias("entries")).select(group, "n", maps.alias("maps"))

    idf = lambda term: F.try_element_at(F.get(F.col("maps"), place(term)), term)
    weigh = lambda known: F.transform(F.array_distinct(known), lambda t: F.struct(
        t.alias("term"), (F.size(F.filter(known, lambda x: x == t)) * idf(t)).alias("w")))
    norm = lambda ws: F.sqrt(F.aggregate(ws, F.lit(0.0), lambda total, x: total + x["w"] * x["w"]))
    weights = _once(F.filter(_terms(F.col("words")), lambda t: idf(t).isNotNull()), lambda known: _once(weigh(known), lambda ws: _once(
        norm(ws), lambda size: F.transform(ws, lambda x: F.struct(x["term"].alias("term"), (x["w"] / size).alias("w"))))))
    scores = (words.join(vocab, group).select(group, "n", F.explode_outer(weights).alias("t")).where(F.col("t").isNotNull())
              .groupBy(group, "n", "t.term").agg((F.sum("t.w") / F.col("n")).alias("score")))
    by_score = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col("term").asc())
    return (scores.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top_n)
            .select(group, "rank", "term", "score"))


# ---------------------------------------------------------------- noun keywords

def noun_keywords(reviews: DataFrame, lemmas: TokenTable, stops: TokenTable, top_n: int = 30,
                  group: str = "bank", text: str = "review", order: str = "ingest_seq") -> DataFrame:
    """Most frequent noun and proper-noun lemmas per group, from the raw text.

    Words are maximal runs of ASCII letters, lower-cased; a word counts when it is a
    listed noun or proper-noun form longer than two letters and not a stop word. Ties go
    to the lemma seen first (smallest ``order``, then position in the text).
    """
    words = F.transform(F.regexp_extract_all(F.col(text), F.lit("[A-Za-z]+"), 0), lambda w: F.lower(w))
    exploded = (reviews.where(F.col(group).isNotNull())
                .select(group, order, F.posexplode_outer(words).alias("pos", "word"))
                .where(F.col("word").isNotNull() & (F.length("word") > 2)))
    if stops.in_task:
        exploded = exploded.where(~stops.contains(F.col("word")))
    else:
        exploded = exploded.join(stops.frame.select(F.col("_k").alias("word")), "word", "left_anti")
    if lemmas.in_task:
        hits = exploded.withColumn("lemma", lemmas.get(F.col("word")))
    else:
        hits = exploded.join(lemmas.frame.select(F.col("_k").alias("word"), F.col("_v").alias("lemma")), "word")
    hits = hits.where(F.col("lemma").isNotNull())
    counts = hits.groupBy(group, "lemma").agg(F.count(F.lit(1)).alias("count"),
                                              F.min(F.struct(order, "pos")).alias("_first"))
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("_first").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select(group, "rank", "lemma", "count"))


# ---------------------------------------------------------------- frequent terms

def frequent_terms(tokens: DataFrame, support: float = 0.01,
                   group: str = "bank", col: str = "tokens") -> DataFrame:
    """Terms whose share of a group's tokens reaches ``support``, with their counts.

    Counts come from a partial-then-final hash aggregation, so they are exact: the
    error is zero, inside any error bound. Every term with a count of at least
    ``support * T`` is returned, where ``T`` is the group's number of tokens. The table of
    per-group totals joins by group; adaptive execution broadcasts it when it is small.
    """
    exploded = (tokens.where(F.col(group).isNotNull()).select(group, F.explode_outer(col).alias("term"))
                .where(F.col("term").isNotNull()))
    counts = exploded.groupBy(group, "term").agg(F.count(F.lit(1)).alias("count"))
    totals = tokens.where(F.col(group).isNotNull()).groupBy(group).agg(F.sum(F.size(col)).alias("_t"))
    return (counts.join(totals, group)
            .where(F.col("count") >= F.lit(support) * F.col("_t"))
            .select(group, "term", "count"))


# ---------------------------------------------------------------- rising terms

def rising_terms(docs: DataFrame, last: Column, recent_days: int = 28, earlier_days: int = 84, top_n: int = 10,
                 group: str = "bank", date: str = "date", tokens: str = "tokens") -> DataFrame:
    """Terms that a larger share of each group's documents hold lately than before.

    The recent days end with ``last``, a column with the same date in every row; the earlier days
    lie right before them. A term's score is the log-likelihood ratio of its documents in both
    periods, rounded half to even to 6 places. Returns ranks ``1..top_n``; groups without
    documents in either period have none.
    """
    age = F.date_diff(last, F.col(date))
    dated = (docs.where(F.col(group).isNotNull() & (age >= 0) & (age < recent_days + earlier_days))
             .select(group, (age < recent_days).alias("new"), F.array_distinct(tokens).alias("terms")))
    sizes = dated.groupBy(group).agg(F.count_if("new").alias("n1"), F.count_if(~F.col("new")).alias("n0")).where("n1 > 0 and n0 > 0")
    counts = (dated.select(group, "new", F.explode_outer("terms").alias("term")).where(F.col("term").isNotNull())
              .groupBy(group, "term").agg(F.count_if("new").alias("recent"), F.count_if(~F.col("new")).alias("earlier"))
              .join(sizes, group).where(F.col("recent") * F.col("n0") > F.col("earlier") * F.col("n1")))
    recent, earlier, n1, n0 = map(F.col, ("recent", "earlier", "n1", "n0"))
    held = recent + earlier
    cells = ((recent, n1, held), (earlier, n0, held), (n1 - recent, n1, n1 + n0 - held), (n0 - earlier, n0, n1 + n0 - held))
    ratio = sum((F.when(o > 0, o * F.log(o * (n1 + n0) / (size * kind))).otherwise(0.0) for o, size, kind in cells), F.lit(0.0))
    scored = counts.withColumn("score", F.bround(2 * ratio, 6))
    order = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col("term").asc())
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
            .select(group, "rank", "term", "recent", "earlier", "score"))
