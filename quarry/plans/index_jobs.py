"""Index jobs: each reads the ``corpus_files`` table (one row per file: path, modified_at, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import doc_id
from quarry.operators import index as I
from quarry.session import read_table, work_dir
from quarry.sources import corpus, file_tree, sinks


def corpus_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "corpus_files", spread_out=True)


def docs(spark: SparkSession, input_dir: str) -> DataFrame:
    return corpus.documents(corpus_files(spark, input_dir))


def term_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    # Not spread over the cores: the texts are shuffled by document anyway.
    return I.term_frequency(corpus.documents(read_table(spark, input_dir, "corpus_files")))


def write_formatted_index(files: DataFrame, out_dir: str, mode: str) -> DataFrame:
    """Formatted index lines written as text part files with a success marker; an existing folder fails."""
    texts = corpus.documents(files)
    tasks = I.text_tasks(texts)
    lines = I.format_postings(I.nested_postings(I.term_frequency(texts, mode, tasks), tasks=tasks))
    sinks.write_text(lines, out_dir)
    return lines


def inverted_index_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    out = work_dir(spark, "inverted_index_lines")
    write_formatted_index(read_table(spark, input_dir, "corpus_files"), out, I.LINE_MODE)
    return _read_back(spark, out)


def inverted_index_whole_files(spark: SparkSession, input_dir: str) -> DataFrame:
    out = work_dir(spark, "inverted_index_whole_files")
    write_formatted_index(read_table(spark, input_dir, "corpus_files"), out, I.WHOLE_FILE_MODE)
    return _read_back(spark, out)


def _read_back(spark: SparkSession, out: str) -> DataFrame:
    """Formatted lines as written; the term is the text between the first quote and the last '":{'."""
    text = spark.read.text(out, lineSep="\n")
    term = F.regexp_extract("value", r'(?s)^"(.*)":\{', 1)
    return text.select(term.alias("term"), F.col("value").alias("line"))


def inverted_index_docsets(spark: SparkSession, input_dir: str) -> DataFrame:
    texts = corpus.documents(read_table(spark, input_dir, "corpus_files"))
    tasks = I.text_tasks(texts)
    return I.doc_sets(I.term_frequency(texts, tasks=tasks), tasks=tasks)


def inverted_index_nested(spark: SparkSession, input_dir: str) -> DataFrame:
    texts = corpus.documents(read_table(spark, input_dir, "corpus_files"))
    tasks = I.text_tasks(texts)
    return I.nested_postings(I.term_frequency(texts, tasks=tasks), tasks=tasks)


def doc_id_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return I.doc_id_collisions(docs(spark, input_dir))


def top_terms_by_document_frequency(spark: SparkSession, input_dir: str, k: int = 100) -> DataFrame:
    return I.top_terms_by_df(term_frequency(spark, input_dir), k)


DEFAULT_QUERY_TERMS = ("xi", "so", "velvel")


def index_lookup_all_terms(spark: SparkSession, input_dir: str, terms=DEFAULT_QUERY_TERMS) -> DataFrame:
    return I.lookup_all_terms(term_frequency(spark, input_dir), list(terms))


DEFAULT_QUERIES = ("xi so velvel", "joko um", "yun no_such_term")


def index_ranked_search(spark: SparkSession, input_dir: str, queries=DEFAULT_QUERIES, k: int = 10) -> DataFrame:
    return I.ranked_search(docs(spark, input_dir), list(queries), k)


DEFAULT_PHRASES = ("xi so", "xi xi", "xi xi so", "so no_such_term")


def index_phrase_search(spark: SparkSession, input_dir: str, phrases=DEFAULT_PHRASES) -> DataFrame:
    return I.phrase_search(docs(spark, input_dir), list(phrases))


def tfidf_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    d = docs(spark, input_dir)
    n_docs = d.agg(F.count_distinct("doc_id")).scalar()
    return I.tfidf(I.term_frequency(d), n_docs)


def corpus_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    d = docs(spark, input_dir)
    return I.corpus_stats(d, I.term_frequency(d))


def corpus_distinct_terms_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return I.corpus_size_approx(docs(spark, input_dir))


def term_heavy_hitters_approx(spark: SparkSession, input_dir: str, share: float = 0.001) -> DataFrame:
    return I.heavy_hitters(I.tokens(docs(spark, input_dir)).withColumn("tf", F.lit(1)), share)


def list_corpus_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return corpus.list_files(corpus_files(spark, input_dir))


def folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file below a real folder, hidden ones included, with whether the index reads it."""
    return file_tree.inventory(file_tree.list_tree(spark, root))


def index_text_folder(spark: SparkSession, root: str, out_dir: str, mode: str = I.LINE_MODE) -> DataFrame:
    """Formatted index of the text files under ``root`` (subfolders included), written to ``out_dir``.

    Line mode reads the files a line at a time, so a large file is split
    across tasks; whole-file mode reads each file as one record.
    """
    if mode == I.LINE_MODE:
        lines = corpus.read_file_lines(spark, root).select(doc_id("path").alias("doc_id"), "line")
        tasks = I.text_tasks(lines, "line")
        tf = I.term_frequency_from_lines(lines)
    else:
        texts = corpus.documents(corpus.read_whole_files(spark, root))
        tasks = I.text_tasks(texts)
        tf = I.term_frequency(texts, mode, tasks)
    formatted = I.format_postings(I.nested_postings(tf, tasks=tasks))
    sinks.write_text(formatted, out_dir)
    return spark.read.text(out_dir, lineSep="\n")
