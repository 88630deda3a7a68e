"""Text expressions shared by the index and the loaders.

Tokenizing follows Java's ``String.split(" ")``: leading and inner empty
tokens are kept, trailing empty tokens are dropped, the empty string gives one
empty token and a string of spaces gives none. Lines follow Hadoop's line
reader: LF, CR or CRLF end a line and a final line break adds no line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c: Column | str) -> Column:
    """Array of space-separated tokens with Java split semantics."""
    c = _col(c)
    trimmed = F.rtrim(c)  # rtrim removes U+0020 only
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_lines(c: Column | str) -> Column:
    """Array of lines; LF, CR and CRLF end a line; a final line break adds no line."""
    c = _col(c)
    body = F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")
    return F.split(body, r"\r\n|\r|\n", -1)


def line_tokens(c: Column | str) -> Column:
    """All tokens of a text read line by line (each line tokenized on its own)."""
    return F.flatten(F.transform(split_lines(c), lambda line: split_tokens(line)))


def whole_file_tokens(c: Column | str) -> Column:
    """Tokens of a whole file whose line feeds become spaces; carriage returns stay."""
    return split_tokens(F.translate(_col(c), "\n", " "))


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def doc_id(path: Column | str) -> Column:
    """File name up to its first '.', or all of it when it has none."""
    return F.substring_index(file_name(path), ".", 1)


def is_document(path: Column | str, content: Column | str) -> Column:
    """A file is a document unless its name starts with '_' or '.' or its content is empty."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith(".")) & (_col(content) != "")


def utf8_length(c: Column | str) -> Column:
    """Length in bytes of the UTF-8 encoding."""
    return F.octet_length(_col(c)).cast("bigint")


def plain_path(uri_path: Column | str) -> Column:
    """A path as it is on disk from a file's metadata, which escapes spaces, '%' and letters beyond ASCII."""
    return F.url_decode(F.replace(_col(uri_path), F.lit("+"), F.lit("%2B")))
