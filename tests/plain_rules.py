"""Plain-Python statements of the rules, used as brute-force answers by the tests."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

BIGINT_MIN, BIGINT_MAX = -(2 ** 63), 2 ** 63 - 1


def rows(sf_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{table}.parquet").to_pylist()


def java_split(s: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty strings removed."""
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    if not parts and s == "":
        return [""]
    return parts


def strict_long(s: str | None):
    if s is None or not re.fullmatch(r"[+-]?\d+", s):
        return None
    v = int(s)
    return v if BIGINT_MIN <= v <= BIGINT_MAX else None


def traffic_parse(line: str):
    """(phone, upload, download, event_ms, category, reason)."""
    kept = java_split(line, "\t")
    f = line.split("\t")
    if len(kept) < 10:
        return None, None, None, None, None, "too_few_fields"
    up, down = strict_long(f[8]), strict_long(f[9])
    if up is None:
        return f[1], None, None, None, f[5], "bad_upload"
    if down is None:
        return f[1], None, None, None, f[5], "bad_download"
    return f[1], up, down, strict_long(f[0]), f[5], None


def lenient(s: str | None, lo: int, hi: int):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


RANGES = {"tinyint": (-128, 127), "int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (BIGINT_MIN, BIGINT_MAX)}


def parse_fields(line: str, spec: list[tuple[str, str, int | None]]) -> dict:
    parts = line.split("::")
    out = {}
    for i, (name, typ, n) in enumerate(spec):
        raw = parts[i] if i < len(parts) else None
        if typ == "string":
            out[name] = None if raw is None or raw == "\\N" else (raw if n is None else raw[:n])
        else:
            out[name] = lenient(raw, *RANGES[typ])
    return out


USER = [("user_id", "bigint", None), ("sex", "string", 1), ("age", "tinyint", None),
        ("occupation", "tinyint", None), ("zipcode", "string", 5)]
MOVIE = [("movie_id", "int", None), ("movie_name", "string", 1024), ("movie_type", "string", None)]
RATING = [("user_id", "bigint", None), ("movie_id", "int", None), ("rate", "tinyint", None), ("times", "int", None)]


def java_tokens(s: str) -> list[str]:
    return java_split(s, " ") if s != "" else [""]


def split_lines(content: str) -> list[str]:
    body = re.sub(r"(\r\n|\r|\n)\Z", "", content)
    return re.split(r"\r\n|\r|\n", body)


def line_tokens(content: str) -> list[str]:
    out = []
    for line in split_lines(content):
        out.extend(java_tokens(line))
    return out


def doc_id_of(path: str) -> str:
    return path.rsplit("/", 1)[-1].split(".", 1)[0]


def is_document(path: str, content: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return not (name.startswith("_") or name.startswith(".")) and content != ""


def term_frequency(files: list[dict], whole: bool = False) -> dict[tuple[str, str], int]:
    tf: dict[tuple[str, str], int] = {}
    for f in files:
        if not is_document(f["path"], f["content"]):
            continue
        d = doc_id_of(f["path"])
        toks = java_tokens(f["content"].replace("\n", " ")) if whole else line_tokens(f["content"])
        for t in toks:
            tf[(t, d)] = tf.get((t, d), 0) + 1
    return tf


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
