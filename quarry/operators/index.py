"""Inverted index operators.

The flat table ``(term, doc_id, tf)`` is the index. The texts are shuffled by
document, in parts of limited size, and each part is tokenized and counted where it
is, so neither tokens nor counts are shuffled. Nested and
formatted outputs regroup it by term; those rows hold one entry per document
of the term, so they grow with the corpus for common terms, and everything
that can be answered from the flat table is answered from it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import line_tokens, split_lines, split_tokens, whole_file_tokens
from quarry.session import materialize

LINE_MODE, WHOLE_FILE_MODE = "lines", "whole_file"


def tokens(docs: DataFrame, mode: str = LINE_MODE) -> DataFrame:
    """One ``(doc_id, term)`` row per token of each document."""
    if mode == LINE_MODE:
        arr = line_tokens("content")
    elif mode == WHOLE_FILE_MODE:
        arr = whole_file_tokens("content")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return docs.select("doc_id", F.explode(arr).alias("term"))


#: Bytes of text that one task counts, or whose postings it groups; both take up to a hundred times as much memory.
TASK_TEXT = 4 << 20


def text_tasks(texts: DataFrame, column: str = "content") -> int:
    """As many tasks as the texts in ``column`` need."""
    size = texts.agg(F.sum(F.octet_length(column).cast("bigint"))).first()[0] or 0
    return max(texts.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_TEXT))


def term_frequency(docs: DataFrame, mode: str = LINE_MODE, tasks: int | None = None) -> DataFrame:
    """Occurrences of each term in each document, summed over the document's files.

    The files of a document are counted in one task; ``tasks`` is found from the texts if it isn't given.
    """
    return tokens(docs.repartition(tasks or text_tasks(docs), "doc_id"), mode).groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def term_frequency_from_lines(lines: DataFrame) -> DataFrame:
    """The line-mode index from ``(doc_id, line)`` rows, as read from real files a line at a time."""
    toks = lines.select("doc_id", F.explode(split_tokens("line")).alias("term"))
    return toks.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


# Postings of one term are gathered in chunks keyed by the first characters of
# the doc_id. Chunk keys sort like the doc_ids they hold (a prefix order is
# consistent with the full byte order), so chunks are sorted in parallel and
# then concatenated in key order; a term found in most documents is not sorted
# in one task. Callers that know the texts give the number of tasks, so that the
# postings of a task don't grow with the corpus.
CHUNK_PREFIX = 2


def _chunked(tf: DataFrame, element, prefix: int, tasks: int | None) -> DataFrame:
    def dealt(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    keyed = dealt(tf.withColumn("_chunk", F.substring("doc_id", 1, prefix)), "term", "_chunk")
    parts = keyed.groupBy("term", "_chunk").agg(F.array_sort(F.collect_list(element)).alias("_part"))
    whole = dealt(parts, "term").groupBy("term").agg(F.array_sort(F.collect_list(F.struct("_chunk", "_part"))).alias("_parts"))
    return whole.select("term", F.flatten(F.transform("_parts", lambda x: x["_part"])).alias("_all"))


def nested_postings(tf: DataFrame, prefix: int = CHUNK_PREFIX, tasks: int | None = None) -> DataFrame:
    """One row per term with its ``(doc_id, tf)`` postings ordered by doc_id in byte order."""
    return _chunked(tf, F.struct("doc_id", "tf"), prefix, tasks).withColumnRenamed("_all", "postings")


def format_postings(nested: DataFrame) -> DataFrame:
    """Render ``"term":{(doc,tf), (doc,tf)}``, written as it is, without escaping."""
    entries = F.transform("postings", lambda p: F.concat(F.lit("("), p["doc_id"], F.lit(","),
                                                           p["tf"].cast("string"), F.lit(")")))
    line = F.concat(F.lit('"'), F.col("term"), F.lit('":{'), F.array_join(entries, ", "), F.lit("}"))
    return nested.select("term", line.alias("line"))


def doc_sets(tf: DataFrame, prefix: int = CHUNK_PREFIX, tasks: int | None = None) -> DataFrame:
    """One row per term with the sorted documents that contain it."""
    return _chunked(tf, F.col("doc_id"), prefix, tasks).withColumnRenamed("_all", "doc_ids")


def doc_id_collisions(docs: DataFrame) -> DataFrame:
    """doc_ids shared by two or more files, with their sorted paths."""
    return (docs.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("files") >= 2))


def term_stats(tf: DataFrame) -> DataFrame:
    """Per term: document frequency df and collection frequency cf."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def top_terms_by_df(tf: DataFrame, k: int = 100) -> DataFrame:
    """The k terms in the most documents (then most occurrences, then term), ranked 1..k."""
    order = [F.col("df").desc(), F.col("cf").desc(), F.col("term").asc()]
    top = term_stats(tf).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "df", "cf")


def lookup_all_terms(tf: DataFrame, terms: list[str]) -> DataFrame:
    """Documents containing every distinct query term, with the summed tf of those terms.

    The term list is a literal IN filter, so on a stored index it reaches the
    Parquet scan.
    """
    wanted = sorted(set(terms))
    if not wanted:
        raise ValueError("at least one query term is needed")
    hits = tf.where(F.col("term").isin(wanted)).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("matched"), F.sum("tf").alias("hits"))
    return hits.where(F.col("matched") == len(wanted)).select("doc_id", "hits")


def tfidf(tf: DataFrame, n_docs) -> DataFrame:
    """tf * ln(N / df) for every posting; ``n_docs`` is a number or a scalar column.

    The per-term df is a partial aggregate joined back on term; adaptive
    execution broadcasts it when the vocabulary is small and splits a skewed
    term otherwise.
    """
    n = F.lit(n_docs) if isinstance(n_docs, (int, float)) else n_docs
    # Both branches read the stored counts; otherwise each would tokenize the corpus.
    tf = materialize(tf, "term_frequency")
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    out = tf.join(df, "term")
    return out.select("term", "doc_id", "tf", "df", (F.col("tf") * F.log(n / F.col("df"))).alias("weight"))


def corpus_stats(docs: DataFrame, tf: DataFrame) -> DataFrame:
    """Per document: files, lines, tokens (empty ones included) and distinct terms.

    Tokens and terms come from the index itself (sum and count of its
    postings), so the text is tokenized once; files and lines need only the
    line split.
    """
    per_doc = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("files"),
                                         F.sum(F.size(split_lines("content"))).cast("bigint").alias("lines"))
    terms = tf.groupBy("doc_id").agg(F.sum("tf").alias("tokens"), F.count(F.lit(1)).alias("terms"))
    out = per_doc.join(terms, "doc_id", "left")
    return out.select("doc_id", "files", "lines", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                      F.coalesce("terms", F.lit(0)).alias("terms"))


def corpus_size_approx(docs: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row: distinct documents, tokens, and an HLL sketch estimate of distinct terms.

    One pass over the tokens gives both the token count and the sketch; the
    document count needs only the file rows.
    """
    toks = tokens(docs).agg(F.count(F.lit(1)).alias("tokens"),
                            F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k)).alias("terms_est"))
    n_docs = docs.agg(F.count_distinct("doc_id")).scalar()
    return toks.select(n_docs.cast("bigint").alias("documents"), F.col("tokens").cast("bigint"),
                       F.coalesce(F.col("terms_est"), F.lit(0)).cast("bigint").alias("terms_est"))


def heavy_hitters(tf: DataFrame, share: float = 0.001) -> DataFrame:
    """Terms whose count exceeds ``share`` of all tokens.

    Counts are exact: the per-term sum combines map-side, so the shuffle is
    vocabulary-sized, and the total comes from the same aggregate as a scalar
    subquery.
    """
    counts = tf.groupBy("term").agg(F.sum("tf").alias("count_est"))
    total = counts.agg(F.sum("count_est")).scalar()
    return counts.where(F.col("count_est") > total * F.lit(share)).select("term", "count_est")



def ranked_search(docs: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """The k best documents for each query of space-separated terms, scored by BM25 (k1 1.2, b 0.75).

    One pass over the texts counts each document's tokens and the occurrences of
    query terms; other tokens give no rows. Scores are rounded to 9 decimals before they are
    compared, and equal ones go to the smallest doc_id. A query listed twice counts once.
    """
    spark = docs.sparkSession
    terms = {q: sorted(set(q.split(" "))) for q in queries}
    wanted = sorted({t for of_query in terms.values() for t in of_query})
    asked = spark.createDataFrame([(q, t) for q, of_query in terms.items() for t in of_query], "query string, term string")
    counted = docs.select("doc_id", line_tokens("content").alias("tokens"))
    hits = F.transform(F.filter("tokens", lambda t: t.isin(wanted)), lambda t: F.struct(t.alias("term"), F.lit(1).alias("n")))
    length = F.struct(F.lit(None).cast("string").alias("term"), F.size("tokens").alias("n"))
    # The row without a term holds the document's length.
    sums = counted.select("doc_id", F.explode(F.concat(F.array(length), hits)).alias("hit")).groupBy("doc_id", "hit.term").agg(
        F.sum("hit.n").alias("n"))
    sums = materialize(sums.where("n > 0"), "search_counts")
    lengths = sums.where("term IS NULL").select("doc_id", F.col("n").alias("len"))
    size = lengths.agg(F.count(F.lit(1)).alias("docs"), F.avg("len").alias("avg_len"))
    tf = sums.where("term IS NOT NULL").select("term", "doc_id", F.col("n").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    matched = asked.join(df, "term").join(tf, "term").join(lengths, "doc_id").withColumns(
        {"docs": size.select("docs").scalar(), "avg_len": size.select("avg_len").scalar()})
    weight = F.expr("ln(1 + (docs - df + 0.5D) / (df + 0.5D)) * 2.2D * tf / (tf + 1.2D * (0.25D + 0.75D * len / avg_len))")
    scores = matched.groupBy("query", "doc_id").agg(F.round(F.sum(weight), 9).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "doc_id", "score")


def _follow(words: list[str]):
    """Whether ``words`` stand in the token array from a place on."""
    return lambda i: reduce(lambda a, b: a & b, [F.get("tokens", i + n) == w for n, w in enumerate(words)])


def phrase_search(docs: DataFrame, phrases: list[str]) -> DataFrame:
    """Documents in which the words of a phrase follow directly on each other, with the number of times.

    Tokens are read in order across line breaks, empty ones left out. Every
    starting token of a phrase is tested within its file's token array, so only hits
    are shuffled. Phrases are separated at spaces; one without words is an error.
    """
    found = []
    for phrase in sorted(set(phrases)):
        words = [w for w in phrase.split(" ") if w]
        if not words:
            raise ValueError("a phrase needs a word")
        starts = F.filter(F.sequence(F.lit(0), F.size("tokens") - len(words)), _follow(words))
        hits = F.when(F.size("tokens") >= len(words), F.size(starts)).otherwise(0)
        found.append(F.struct(F.lit(phrase).alias("phrase"), hits.alias("hits")))
    tokens = F.filter(line_tokens("content"), lambda t: t != "")
    files = docs.select("doc_id", tokens.alias("tokens")).where(F.size("tokens") > 0)
    hits = files.select("doc_id", F.explode(F.array(*found)).alias("found")).where("found.hits > 0")
    return hits.groupBy("found.phrase", "doc_id").agg(F.sum("found.hits").alias("hits"))
