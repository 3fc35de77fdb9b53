"""Plain-Python readings of the operators' rules, for checking the Spark results.

Everything here works file by file on pandas frames, the slow obvious way;
the tests compare it with the distributed operators on small tables.
"""

from __future__ import annotations

import hashlib
import io
import re
import unicodedata
import zipfile
from collections import Counter

import pandas as pd

DELIMS = [";", ",", "\t", "|"]
MONTHS = ["janeiro", "fevereiro", "marco", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro",
          "novembro", "dezembro"]
ABBR = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]


def file_bytes(files: pd.DataFrame, lines: pd.DataFrame) -> dict[str, bytes]:
    out = {p: b"" for p in files["path"]}
    for p, g in lines.sort_values(["path", "line_no"]).groupby("path"):
        if p in out:
            out[p] = b"".join(g["content"])
    return out


def sniff(data: bytes) -> str:
    if not data:
        return "EMPTY"
    if data[:4] == b"PK\x03\x04":
        try:
            names = zipfile.ZipFile(io.BytesIO(data)).namelist()
        except zipfile.BadZipFile:
            names = []
        return "XLSX" if "xl/workbook.xml" in names else "ZIP"
    if data[:8] == b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1":
        return "XLS"
    return "CSV"


def encoding(data: bytes) -> str:
    for enc in ("utf-8-sig", "cp1252", "latin-1"):
        try:
            data.decode(enc)
            return enc
        except UnicodeDecodeError:
            continue
    raise AssertionError("latin-1 decodes everything")


def physical_lines(data: bytes, enc: str) -> list[str]:
    text = data.decode(enc)
    parts = text.split("\n")
    out = [p[:-1] if p.endswith("\r") else p for p in parts[:-1]]
    if parts[-1] != "":
        out.append(parts[-1])
    return out


def split_outside(line: str, d: str) -> list[str]:
    fields, cur, inq = [], [], False
    for ch in line:
        if ch == '"':
            inq = not inq
            cur.append(ch)
        elif ch == d and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def delimiter(first: str) -> str:
    bare = re.sub(r'"[^"]*("|$)', "", first)
    counts = [bare.count(d) for d in DELIMS]
    best = max(counts)
    return DELIMS[counts.index(best)]


def dialect(data: bytes) -> dict | None:
    if not data:
        return None
    enc = encoding(data)
    lines = physical_lines(data, enc)
    if not lines:
        return None
    head = lines[:20]
    d = delimiter(head[0])
    counts = [len(split_outside(x, d)) for x in head]
    freq = Counter(counts)
    c = max(freq.items(), key=lambda kv: (kv[1], kv[0]))[0]
    idx = next(i for i, n in enumerate(counts) if n >= c)
    header = [unquote(f) for f in split_outside(head[idx], d)]
    has_header = any(any(unquote(f) != "" for f in split_outside(x, d)) for x in head)
    return {"encoding": enc, "delimiter": d, "header_line": idx + 1, "header": header,
            "header_fields": len(header), "lines": lines, "has_header": has_header}


def records(info: dict) -> list[str]:
    lines = info["lines"][info["header_line"]:]
    out: list[str] = []
    cur: list[str] | None = None
    for line in lines:
        if cur is None:
            if line.count('"') % 2 == 0:
                if line != "":
                    out.append(line)
            else:
                cur = [line]
        else:
            cur.append(line)
            if "\n".join(cur).count('"') % 2 == 0:
                out.append("\n".join(cur))
                cur = None
    if cur is not None:
        out.append("\n".join(cur))
    return out


def lossless(info: dict) -> dict:
    recs = records(info)
    ns = [len(split_outside(r, info["delimiter"])) for r in recs]
    hf = info["header_fields"]
    reason = None
    if ns and max(ns) > hf:
        reason = "extra_fields"
    elif hf > 1 and ns and all(n == 1 for n in ns):
        reason = "single_field"
    return {"records": len(recs), "max_fields": max(ns) if ns else None, "lossless": reason is None,
            "reason": reason}


def cells(info: dict) -> list[list[str | None]]:
    out = []
    for r in records(info):
        fields = [unquote(f) for f in split_outside(r, info["delimiter"])]
        row = [(fields[i] if i < len(fields) else None) for i in range(info["header_fields"])]
        out.append([None if v == "" else v for v in row])
    return out


def sha(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def column_names(header: list[str]) -> list[str]:
    out = []
    for i, raw in enumerate(header):
        if raw == "":
            out.append(f"Unnamed: {i}")
            continue
        k = header[:i].count(raw)
        out.append(f"{raw}.{k}" if k else raw)
    return out


def normalize_period(raw: str | None) -> str | None:
    if raw is None:
        return None
    s = raw.strip()
    m = re.fullmatch(r"(\d{4})[-/](\d{1,2})", s)
    if m:
        y, mo = m.group(1), int(m.group(2))
        return f"{y}-{mo:02d}" if 1 <= mo <= 12 else None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s)
    if m:
        import datetime

        try:
            datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return None
        return f"{m.group(1)}-{int(m.group(2)):02d}"
    return None


def period_from_name(name: str) -> str | None:
    s = unicodedata.normalize("NFKD", name.lower())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    tokens = "|".join(MONTHS + ABBR)
    m = re.search(rf"(?<![^\W_])({tokens})[ /-](\d{{4}})(?!\d)", s)
    if m:
        tok = m.group(1)
        num = (MONTHS.index(tok) if tok in MONTHS else ABBR.index(tok)) + 1
        return f"{m.group(2)}-{num:02d}"
    for m in re.finditer(r"(?<![\w/-])(\d{4})-(\d{1,2})(?![\w/-])", s):
        if 1 <= int(m.group(2)) <= 12:
            return f"{m.group(1)}-{int(m.group(2)):02d}"
    return None
